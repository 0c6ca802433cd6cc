"""Jobs without a SQL restatement, checked against brute-force versions on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationframe import jobs


def test_median_approx_is_within_one_percent_rank(spark, sf001):
    daily = jobs.humidity_features(spark, sf001).where("humidity IS NOT NULL").select("station_id", "humidity")
    values = defaultdict(list)
    for r in daily.collect():
        values[r["station_id"]].append(r["humidity"])
    got = {r["station_id"]: r for r in jobs.humidity_median_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for station, vs in values.items():
        n = len(vs)
        v = got[station]["median_humidity"]
        assert got[station]["days"] == n
        assert v in vs
        below = sum(x < v for x in vs)
        at_or_below = sum(x <= v for x in vs)
        assert below <= 0.51 * n and at_or_below >= 0.49 * n


def test_model_fill_matches_least_squares_per_station(spark, sf001):
    days = jobs.temperature_features_literal(spark, sf001).select("station_id", "day", "tmax", "tmin").collect()
    by_station = defaultdict(list)
    for r in days:
        by_station[r["station_id"]].append(r)
    lines = {}
    for station, rows in by_station.items():
        pairs = [(r["tmax"], r["tmin"]) for r in rows if r["tmax"] is not None and r["tmin"] is not None]
        tmax, tmin = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])

        def line(y, x):
            if len(x) < 2 or np.all(x == x[0]):
                return None
            slope, intercept = np.polyfit(x, y, 1)
            return slope, intercept

        lines[station] = (line(tmax, tmin), line(tmin, tmax))
    got = {(r["station_id"], r["day"]): r for r in jobs.temperature_model_fill(spark, sf001).collect()}
    assert len(got) == len(days)
    for r in days:
        g = got[(r["station_id"], r["day"])]
        on_tmin, on_tmax = lines[r["station_id"]]
        for col, other, fit in (("tmax", "tmin", on_tmin), ("tmin", "tmax", on_tmax)):
            if r[col] is not None:
                assert g[col] == r[col] and g[f"{col}_filled"] is False
            elif r[other] is not None and fit is not None:
                assert g[col] == pytest.approx(fit[0] * r[other] + fit[1], rel=1e-6, abs=1e-6)
                assert g[f"{col}_filled"] is True
            else:
                assert g[col] is None and g[f"{col}_filled"] is False


def test_agreement_report_recounts_humid_days(spark, sf001):
    run_date = dt.date(2025, 1, 1)
    days = jobs.humid_days(spark, sf001, run_date=run_date).collect()
    expected = {}
    per_station = defaultdict(list)
    for r in days:
        per_station[r["station_id"]].append(r)
    for station, rows in per_station.items():
        n = len(rows)
        disagree = sum(r["humid_1"] != r["humid_2"] for r in rows)
        expected[station] = {
            "days": str(n), "humid_days_1": str(sum(r["humid_1"] == 1 for r in rows)),
            "humid_days_2": str(sum(r["humid_2"] == 1 for r in rows)), "disagreeing_days": str(disagree),
            "disagreeing_pct": f"{round(100 * disagree / n, 1):.1f}", "run_date": "2025-01-01", "threshold": "60%",
        }
    got = defaultdict(dict)
    for r in jobs.humidity_agreement_report(spark, sf001, run_date=run_date).collect():
        got[r["station_id"]][r["metric"]] = r["value"]
    assert dict(got) == expected


# Candidate spellings, in order of preference, as (name, pattern, field order).
CANDIDATES = [
    ("d/M/yyyy", r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
    ("d/M/yyyy H:mm", r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", "dmy"),
    ("d-M-yyyy", r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"),
    ("d-M-yyyy H:mm", r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})", "dmy"),
    ("yyyy-M-d", r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
    ("yyyy-M-d H:mm", r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})", "ymd"),
]


def _fits(text: str, pattern: str, order: str) -> bool:
    m = re.fullmatch(pattern, text, flags=re.ASCII)
    if not m:
        return False
    parts = [int(g) for g in m.groups()]
    d, mo, y = (parts[0], parts[1], parts[2]) if order == "dmy" else (parts[2], parts[1], parts[0])
    hour, minute = (parts[3], parts[4]) if len(parts) == 5 else (0, 0)
    try:
        dt.datetime(y, mo, d, hour, minute)
    except ValueError:
        return False
    return True


def test_format_detection_matches_brute_force(spark, sf001):
    from stationframe.sources.feeds import load_feed
    texts = defaultdict(list)
    for feed, table, col in (("temperature", "temp_log", "day_text"), ("wind", "wind_log", "ts_text")):
        for r in load_feed(spark, sf001, table, ["station_id", col]).collect():
            t = r[col]
            if t is not None and t.strip(" \t\n\r\f\v") != "":
                texts[(feed, r["station_id"])].append(t)
    expected = {}
    for key, ts in texts.items():
        fit_counts = Counter()
        for name, pattern, order in CANDIDATES:
            fit_counts[name] = sum(_fits(t, pattern, order) for t in ts)
        best = max(CANDIDATES, key=lambda c: (fit_counts[c[0]], -CANDIDATES.index(c)))[0]
        misfits = len(ts) - fit_counts[best]
        expected[key] = (len(ts), best, misfits, best if misfits == 0 else None)
    got = {(r["feed"], r["station_id"]): (r["checked"], r["best_format"], r["misfits"], r["format"])
           for r in jobs.date_format_detection(spark, sf001).collect()}
    assert got == expected


def test_guessed_dates_cover_the_fixed_spellings(spark, sf001):
    from pyspark.sql import functions as F

    from stationframe.functions.timeparse import PHENOMENA_SPELLINGS, parse_any
    from stationframe.plans.guessing import with_guessed_time
    from stationframe.sources.feeds import load_feed
    log = load_feed(spark, sf001, "phenomena_log", ["station_id", "ts_text"])
    both = with_guessed_time(log.withColumn("fixed", parse_any("ts_text", PHENOMENA_SPELLINGS)), "ts_text")
    counts = both.agg(
        F.count("fixed").alias("fixed"), F.count("ts").alias("guessed"),
        F.count_if(F.col("fixed").isNotNull() & ~F.col("ts").eqNullSafe(F.col("fixed"))).alias("differ"),
    ).first()
    assert counts["differ"] == 0
    assert counts["guessed"] >= counts["fixed"] > 0


def test_guessed_dates_follow_their_rules(spark):
    texts = {
        "5/3/1998": dt.datetime(1998, 3, 5),
        "5.3.1998 7:05": dt.datetime(1998, 3, 5, 7, 5),
        "1998-03-05T07:05:09": dt.datetime(1998, 3, 5, 7, 5, 9),
        "19980305": dt.datetime(1998, 3, 5),
        "5/3/1998 1:05 PM": dt.datetime(1998, 3, 5, 13, 5),
        "1/1/69": dt.datetime(1969, 1, 1),
        "1/1/68": dt.datetime(2068, 1, 1),
        "31/4/2001": None,
        "not a date": None,
    }
    from stationframe.plans.guessing import with_guessed_time
    df = spark.createDataFrame([(t,) for t in texts], "ts_text string")
    got = {r["ts_text"]: r["ts"] for r in with_guessed_time(df, "ts_text").collect()}
    assert got == texts
