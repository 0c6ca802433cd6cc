"""The rain forecast against a fit on single rows, and what it may and may not learn from."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationframe import jobs
from stationframe.operators.logistic import count_combinations, fit_categories
from stationframe.plans import forecast
from stationframe.plans.features import FEATURE_COLUMNS

from . import feeds as raw

SCHEMA = ("station_id long, day date, rainy int, temp_band string, humidity_band string, wind_sector string, thunder int, "
          "season string, lunar_phase string, rain_tomorrow int")


def invented_days(n=3000, seed=3):
    """Days made up for the tests, on which rain tends to last."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        rainy = int(rng.random() < 0.3)
        row = [k % 5, dt.date(2020, 1, 1) + dt.timedelta(days=k // 5), rainy, rng.choice(["Baja", "Media", "Alta"]), rng.choice(["Baja", "Alta"]),
               rng.choice(["N", "E", "SW"]), int(rng.random() < 0.1), rng.choice(["Verano", "Otoño"]), "Luna Llena", int(rng.random() < 0.2 + 0.4 * rainy)]
        if k % 11 == 0:
            row[3 + k % 4] = None
        rows.append(tuple(row))
    return rows


def gradient_fit(rows, penalty=0.005, steps=30_000):
    """An independent fit: plain gradient descent with momentum on one line per row."""
    values = sorted({(k, r[k]) for r in rows for k in range(2, 9)}, key=str)
    x = np.array([[r[k] == v for k, v in values] for r in rows], float)
    y, w, b, dw, db = np.array([r[9] for r in rows]), np.zeros(len(values)), 0.0, 0.0, 0.0
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(x @ w + b))) - y
        dw, db = 0.9 * dw - 0.1 * (x.T @ off / len(x) + 2 * penalty * w), 0.9 * db - 0.1 * off.mean()
        w, b = w + dw, b + db
        if max(np.abs(dw).max(), abs(db)) < 1e-12:
            break
    weights = dict(zip(values, w))
    return lambda r: 1 / (1 + math.exp(-(b + sum(weights.get((k, r[k]), 0.0) for k in range(2, 9)))))


def test_forecast_skill_matches_an_independent_fit(spark):
    rows = [r for r in invented_days() if None not in r]
    days = sorted(r[1] for r in rows)
    split = next(d for d in sorted(set(days)) if sum(x < d for x in days) >= 0.8 * len(days))
    early, late = [r for r in rows if r[1] < split], [r for r in rows if r[1] >= split]
    chance, usual = gradient_fit(early), sum(r[9] for r in early) / len(early)
    got = {r.station_id: r for r in forecast.rain_forecast_skill(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {None, 0, 1, 2, 3, 4}
    for station, r in got.items():
        own = [x for x in late if station in (None, x[0])]
        assert (r.days, r.rain_days) == (len(own), sum(x[9] for x in own))
        assert r.brier == pytest.approx(sum((chance(x) - x[9]) ** 2 for x in own) / len(own), abs=1e-8)
        assert r.base_brier == pytest.approx(sum((usual - x[9]) ** 2 for x in own) / len(own), abs=1e-12)
    assert got[None].brier < got[None].base_brier

    table = forecast.forecast_feature_value(spark.createDataFrame(invented_days(), SCHEMA))
    value = {r.left_out: r for r in table.collect()}
    assert set(value) == {None, *FEATURE_COLUMNS} - {"rainy"}
    assert value[None].training_days == len(early) and value[None].brier == pytest.approx(got[None].brier, abs=1e-9)
    for k, feature in enumerate(FEATURE_COLUMNS[1:], 3):
        whole = [r for r in invented_days() if r[1] < split and all(v is not None for c, v in enumerate(r) if c != k)]
        assert value[feature].training_days == len(whole) >= len(early)
    cut = [(*r[:4], "left out", *r[5:]) for r in invented_days() if r[1] < split and all(v is not None for c, v in enumerate(r) if c != 4)]
    without = gradient_fit(cut)
    assert value["humidity_band"].brier == pytest.approx(
        sum((without((*r[:4], "left out", *r[5:])) - r[9]) ** 2 for r in late) / len(late), abs=1e-6)


def test_later_labels_change_nothing(spark):
    rows = [r for r in invented_days(600) if None not in r]
    split = forecast.split_date(spark.createDataFrame(rows, SCHEMA))
    other = [(*r[:9], 1 - r[9]) if r[1] >= split else r for r in rows]
    models = []
    for given in (rows, other):
        training = spark.createDataFrame(given, SCHEMA)
        assert forecast.split_date(training) == split
        models.append(fit_categories(FEATURE_COLUMNS, count_combinations(training.where(F.col("day") < split), FEATURE_COLUMNS, "rain_tomorrow")))
    assert models[0] == models[1]


def test_both_labels_are_needed(spark):
    dry = spark.createDataFrame([(*r[:9], 0) for r in invented_days(50)], SCHEMA)
    for rows in (dry, dry.limit(0)):
        for job in (forecast.rain_forecast, forecast.rain_forecast_skill, forecast.forecast_feature_value):
            with pytest.raises(ValueError, match="both labels are needed"):
                job(rows)


def test_forecast_is_for_days_without_a_known_tomorrow(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(60)]
    text = [f"{d.day}/{d.month}/{d.year}" for d in days]
    given = raw.feeds(spark, rain_log=[raw.rain(1, t, str(k % 3)) for k, t in enumerate(text) if k != 30],
                      temp_log=[(1, t, str(20 + k % 7), "10") for k, t in enumerate(text)],
                      humidity_log=[raw.sub_daily(1, f"{t} 8:00", str(50 + k % 9)) for k, t in enumerate(text)],
                      wind_log=[raw.wind(1, f"{t} 8:00", "90") for t in text], phenomena_log=[raw.phen(1, t, "5") for t in text])
    found = forecast.rain_forecast(forecast.forecast_days(given)).collect()
    assert {r.day for r in found} == {days[29], days[59]} and all(0 < r.rain_probability < 1 for r in found)


def test_forecast_days_hold_the_training_set(spark, sf0001, tmp_path):
    forecasts = jobs.rain_forecast(spark, sf0001, str(tmp_path))
    training = jobs.training_set(spark, sf0001)
    stored = spark.read.parquet(*(str(p) for p in (tmp_path / "forecast_days").iterdir() if p.name != "releases"))
    complete = stored.select(training.columns).dropna()
    assert complete.exceptAll(training).count() == training.exceptAll(complete).count() == 0
    keys = ["station_id", "day"]
    rain = jobs.rain_daily(spark, sf0001).join(jobs.rain_features(spark, sf0001), keys, "left_anti")
    assert forecasts.count() > 0 == forecasts.join(training, keys).count() == forecasts.join(rain, keys, "left_anti").count()
