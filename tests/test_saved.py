"""Saved tables: what is written reads back, a rerun replaces it, and other parts stay."""

from __future__ import annotations

import collections
import datetime as dt
import re

from pyspark.sql import functions as F

from stationframe import jobs
from stationframe.sources.feeds import load_feed
from stationframe.sources.published import publish, published

from .helpers import assert_same_rows, spark_rows


UNREAD = {"temp_log": ["station_id", "day_text", "tmax_text", "tmin_text"], "phenomena_log": ["station_id", "ts_text", "code_text", "received_at"],
          "wind_log": ["station_id", "ts_text", "direction_text", "received_at"]}


def readable(log, text):
    clock = {"temp_log": "", "wind_log": r"(?: (\d{1,2}):(\d{1,2}))?", "phenomena_log": r"(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?"}[log]
    found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})" + clock, text or "", re.ASCII)
    order = (2, 1, 0)
    if not found and log == "phenomena_log":
        found = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})" + clock, text or "", re.ASCII)
        if not found:
            found, order = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})" + clock, text or "", re.ASCII), (0, 1, 2)
    if not found:
        return False
    parts = [int(x or 0) for x in found.groups()]
    try:
        return bool(dt.datetime(*(parts[k] for k in order), *parts[3:]))
    except ValueError:
        return False


def stored(spark, path, like, **how):
    return spark_rows(published(spark, str(path), like.schema, **how))[0]


def test_a_release_replaces_the_earlier_one_of_its_part_only(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "station_id long, day date, note string, amount double"
    day = dt.date(2024, 2, 29)
    first = spark.createDataFrame([(1, day, "a", 0.1), (None, None, None, None)], schema)
    second = spark.createDataFrame([(2, day, " b;\"c\"\nd ", 1e-7)], schema)
    assert published(spark, path, first.schema) is None
    for text in (False, True):
        part = f"text={text}"
        held = publish(first, path, part, text)
        publish(first, path, "other", text=False)
        assert_same_rows(stored(spark, path, first, part=part, text=text), spark_rows(first)[0])
        publish(second, path, part, text)
        assert stored(spark, path, first, part=part, text=text) == spark_rows(second)[0]
        assert_same_rows(spark_rows(held)[0], spark_rows(first)[0], context="a reader of the old release")
        assert_same_rows(stored(spark, path, first, part="other"), spark_rows(first)[0])
        publish(first.limit(0), path, part, text)
        assert stored(spark, path, first, part=part, text=text) == []


def test_daily_jobs_save_their_rows_and_those_they_set_aside(spark, sf0001, tmp_path):
    for name in ("temperature_daily", "thunder_daily", "wind_daily"):
        for _ in range(2):
            saved = getattr(jobs, name)(spark, sf0001, str(tmp_path))
        assert_same_rows(stored(spark, tmp_path / name, saved, text=True), spark_rows(saved)[0], context=name)
        assert list((tmp_path / f"{name}_unreadable").iterdir())
    kept = {"temp_log": "temperature_daily", "phenomena_log": "thunder_daily", "wind_log": "wind_daily"}
    for log, name in kept.items():
        rows = [tuple(r) for r in load_feed(spark, sf0001, log).select(*UNREAD[log]).collect()]
        expected = collections.Counter(r for r in rows if not readable(log, r[1]) and (log == "temp_log" or (r[1] or "").strip()))
        schema = load_feed(spark, sf0001, log).select(*UNREAD[log], F.lit(1).cast("long").alias("rows"))
        got = stored(spark, tmp_path / f"{name}_unreadable", schema)
        assert expected and sorted(got, key=str) == sorted(((*r, n) for r, n in expected.items()), key=str)
    removed = jobs.wind_rejects(spark, sf0001)
    assert_same_rows(stored(spark, tmp_path / "wind_rejects", removed), spark_rows(removed)[0])


def test_tables_are_divided_and_published_by_run(spark, sf0001, tmp_path):
    table = jobs.feature_table(spark, sf0001, str(tmp_path))
    assert list((tmp_path / "feature_table").glob("*/station_id=*"))
    training = jobs.training_set(spark, sf0001, str(tmp_path))
    assert_same_rows(spark_rows(training)[0], spark_rows(table.dropna())[0])
    for name, report in (("training_loss", jobs.training_loss(spark, sf0001)), ("training_set_unreadable", jobs.date_rejects(spark, sf0001))):
        names = {"temperature": "temp_log", "humidity": "humidity_log", "wind": "wind_log", "phenomena": "phenomena_log"}
        report = report.replace(names, subset="feed") if "feed" in report.columns else report
        assert_same_rows(stored(spark, tmp_path / name, report), spark_rows(report)[0], context=name)
    readings = jobs.humidity_readings(spark, sf0001, str(tmp_path))
    assert "year" not in readings.columns and list((tmp_path / "humidity_readings").glob("*/year=*"))
    days = [jobs.humid_days(spark, sf0001, "someone", dt.date(2024, 5, k), str(tmp_path)) for k in (1, 2)]
    for k, df in enumerate(days, 1):
        assert_same_rows(stored(spark, tmp_path / "humid_days", df, part=f"someone/2024-05-0{k}"), spark_rows(df)[0])
