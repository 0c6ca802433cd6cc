"""Streams, incremental rollups and merges end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe import jobs
from stationframe.plans.features import feature_table
from stationframe.plans.humidity import humidity_features
from stationframe.plans.rain import rain_features
from stationframe.plans.thunder import thunder_daily
from stationframe.plans.wind import wind_features
from stationframe.session import new_run_dir
from stationframe.sources.feeds import DAILY_FEEDS, load_feed, load_feeds
from stationframe.streaming.daily import humidity_stream, thunder_stream, wind_stream
from stationframe.streaming.incremental import IncrementalRollup, SOURCES
from stationframe.streaming.merge import _of_stations, read_table, store_initial, upsert_delivery
from stationframe.streaming.rain import rain_tomorrow_stream
from stationframe.streaming.source import changelog_writer

from .feeds import feeds, frame, rain, sub_daily
from .helpers import assert_same_rows, spark_rows


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_rain_stream_equals_rain_features(spark, sf0001):
    streamed = rain_tomorrow_stream(spark, sf0001)
    batch = rain_features(load_feed(spark, sf0001, "rain_log"))
    cols = batch.columns
    assert_same_rows(rows(streamed, cols), rows(batch, cols), context="rain stream")


def test_rain_stream_restart_emits_nothing_twice(spark, sf0001):
    run_dir = new_run_dir(spark, "rain_restart")
    first = rain_tomorrow_stream(spark, sf0001, run_dir).count()
    again = rain_tomorrow_stream(spark, sf0001, run_dir).count()
    assert first == again > 0


def test_rain_stream_takes_files_in_any_order(spark):
    """Invented rain rows: gaps, repeats, a station without a number, a next day that comes first."""
    folder, run_dir = new_run_dir(spark, "rain_files"), new_run_dir(spark, "rain_order")
    files = [[(1, "2/1/2020", "5"), (1, "4/1/2020", "0"), (None, "1/1/2020", "3")],
             [(1, "1/1/2020", "0.5"), (1, "2/1/2020", "5"), (2, "1/1/2020", "TRAZA"), (1, None, "1")],
             [(None, "2/1/2020", "0"), (1, "3/1/2020", "1"), (1, "1/1/2020", "0.50")],
             [(1, "2/1/2020", "5"), (1, "3/1/2020", "1")]]
    given = [frame(spark, "rain_log", [rain(*r) for r in rows]) for rows in files]
    seen = []
    for df in given:
        df.coalesce(1).write.mode("append").parquet(f"{folder}/rain_log.parquet")
        seen.append(rain_tomorrow_stream(spark, folder, run_dir, max_files=1).count())
    result = rain_tomorrow_stream(spark, folder, run_dir)
    assert seen == [0, 1, 4, 4]
    expected = rain_features(reduce(DataFrame.unionByName, given))
    assert_same_rows(rows(result, expected.columns), rows(expected, expected.columns))
    frame(spark, "rain_log", [rain(1, "2/1/2020", "6")]).write.mode("append").parquet(f"{folder}/rain_log.parquet")
    with pytest.raises(Exception, match="conflicting readings for station_id=1 day=2020-01-02"):
        rain_tomorrow_stream(spark, folder, run_dir)


def test_stopped_rain_batch_is_taken_again(spark, monkeypatch):
    from stationframe.streaming import rain as stream
    folder, run_dir = new_run_dir(spark, "rain_files"), new_run_dir(spark, "rain_stopped")
    frame(spark, "rain_log", [rain(1, "1/1/2020", "5"), rain(1, "2/1/2020", "0")]).write.parquet(f"{folder}/rain_log.parquet")

    def stopping(table_dir):
        write = changelog_writer(table_dir)

        def stop(batch, batch_id):
            write(batch, batch_id)
            if table_dir.endswith("/days"):
                raise RuntimeError("stopped by the test")
        return stop

    with monkeypatch.context() as patch:
        patch.setattr(stream, "changelog_writer", stopping)
        with pytest.raises(Exception, match="stopped by the test"):
            rain_tomorrow_stream(spark, folder, run_dir)
    assert [tuple(r) for r in rain_tomorrow_stream(spark, folder, run_dir).collect()] == [(1, dt.date(2020, 1, 1), 5.0, 1, 0)]


def _not_late(df):
    return df.where(F.col("received_at") < F.date_add("day", 3).cast("timestamp_ntz"))


def test_humidity_stream_drops_only_late_rows(spark, sf0001):
    from stationframe.plans.humidity import humidity_readings
    streamed = humidity_stream(spark, sf0001)
    readings = _not_late(humidity_readings(load_feed(spark, sf0001, "humidity_log")))
    expected = readings.groupBy("station_id", "day").agg(F.avg("humidity").alias("humidity"),
                                                         F.count(F.lit(1)).alias("readings"))
    cols = ["station_id", "day", "humidity", "readings"]
    assert_same_rows(rows(streamed, cols), rows(expected, cols), context="humidity stream")


def test_thunder_and_wind_streams(spark, sf0001):
    from stationframe.plans.thunder import phenomena_readings
    from stationframe.plans.wind import wind_readings
    th = thunder_stream(spark, sf0001)
    exp_th = _not_late(phenomena_readings(load_feed(spark, sf0001, "phenomena_log"))) \
        .groupBy("station_id", "day").agg(F.max("thunder").alias("thunder"))
    assert_same_rows(rows(th, ["station_id", "day", "thunder"]), rows(exp_th, ["station_id", "day", "thunder"]))
    wi = wind_stream(spark, sf0001)
    exp_wi = _not_late(wind_readings(load_feed(spark, sf0001, "wind_log"))) \
        .groupBy("station_id", "day").agg(F.mode("sector", True).alias("wind_sector"))
    cols = ["station_id", "day", "wind_sector"]
    assert_same_rows(rows(wi, cols), rows(exp_wi, cols), context="wind stream")


def _expected_rollup(spark, data_dir):
    f = load_feeds(spark, data_dir, SOURCES)
    hum = humidity_features(f["humidity_log"]).select("station_id", "day", "humidity")
    wind = wind_features(f["wind_log"])
    th = thunder_daily(f["phenomena_log"])
    return hum.join(wind, ["station_id", "day"], "full").join(th, ["station_id", "day"], "full")


COLUMNS = ["station_id", "day", "humidity", "wind_sector", "thunder"]


def _deliver(spark, data_dir, folder, where="true", feeds=tuple(SOURCES)):
    """Add the rows of these feeds as new files."""
    for feed in feeds:
        load_feed(spark, data_dir, feed).where(where).write.mode("append").parquet(f"{folder}/{feed}.parquet")


class Stopped(IncrementalRollup):
    """Fails before it finishes one more batch than ``left``, having written half of it."""

    left = 0

    def apply(self, name, partial, marker):
        self.left -= 1
        if self.left < 0:
            partial.limit(1).write.mode("overwrite").parquet(f"{self.store}/partials/batch={name}")
            raise RuntimeError("stopped by the test")
        super().apply(name, partial, marker)


@pytest.mark.parametrize("batch_days,stops", [(365 * 6, []), (365 * 5, [2, 0, 4]), (365 * 40, [1])])
def test_incremental_rollup_same_for_any_batches_and_stops(spark, sf0001, batch_days, stops):
    store = new_run_dir(spark, "rollup_test")
    for k, left in enumerate(stops):
        stopped = Stopped(spark, store, fold_every=3)
        stopped.left = left
        with pytest.raises(Exception, match="stopped by the test"):
            stopped.run(sf0001, dt.timedelta(days=batch_days + 100 * k))
    result = IncrementalRollup(spark, store, fold_every=3).run(sf0001, dt.timedelta(days=batch_days))
    assert_same_rows(rows(result, COLUMNS), rows(_expected_rollup(spark, sf0001), COLUMNS), context="rollup")


def test_rollup_takes_late_feeds_and_rows_with_old_arrival_times(spark, sf0001):
    folder, store = new_run_dir(spark, "deliveries"), new_run_dir(spark, "rollup_later")
    early, some = "received_at < timestamp_ntz'2010-06-01 00:00:00'", "hash(ts_text) % 3 = 0"
    later = f"not ({early}) or {some}"
    _deliver(spark, sf0001, folder, f"{early} and not ({some})", ["humidity_log", "phenomena_log"])
    _deliver(spark, sf0001, folder, "false", ["wind_log"])
    before = rows(jobs.daily_rollups_incremental(spark, folder, store), COLUMNS)
    assert before and all(r[3] is None for r in before)
    _deliver(spark, sf0001, folder, f"coalesce({later}, true)", ["humidity_log", "phenomena_log"])
    _deliver(spark, sf0001, folder, feeds=["wind_log"])
    result = rows(jobs.daily_rollups_incremental(spark, folder, store), COLUMNS)
    assert_same_rows(result, rows(_expected_rollup(spark, sf0001), COLUMNS), context="second delivery")
    assert_same_rows(rows(jobs.daily_rollups_incremental(spark, folder, store), COLUMNS), result, context="nothing new")


def test_unreadable_store_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "commits" / "batch=a").mkdir(parents=True)
    (tmp_path / "commits" / "batch=a" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        IncrementalRollup(spark, str(tmp_path)).commits().collect()


def test_feature_table_merge_equals_recomputation(spark, sf0001):
    got = jobs.feature_table_merge(spark, sf0001)
    expected = feature_table(load_feeds(spark, sf0001, DAILY_FEEDS))
    a, cols = spark_rows(got)
    e, _ = spark_rows(expected.select(*cols))
    assert_same_rows(a, e, context="merge")


def test_merged_rows_need_few_files(spark):
    """Invented readings of 40 stations: the number of files follows the rows, not the stations."""
    path = new_run_dir(spark, "merge_files")
    store_initial(feeds(spark, humidity_log=[sub_daily(k, "1/1/2020 8:00", "40") for k in range(40)]), path)
    assert read_table(spark, path).count() == 40
    assert len(read_table(spark, path).inputFiles()) < 20


def test_upsert_touches_only_delivered_stations(spark, sf0001):
    f = load_feeds(spark, sf0001, DAILY_FEEDS)
    path = new_run_dir(spark, "merge_scope")
    store_initial(f, path)
    first = {r["station_id"] for r in f["humidity_log"].select("station_id").distinct().collect()}
    one = sorted(first)[0]
    delivery = {"humidity_log": f["humidity_log"].where(F.col("station_id") == one)}
    upsert_delivery(f, delivery, path)
    assert read_table(spark, path).count() == feature_table(f).count()


def test_readers_see_the_table_before_or_after_a_merge(spark, monkeypatch):
    """Invented readings of two stations; the delivery moves the bands of one."""
    from stationframe.streaming import merge
    path = new_run_dir(spark, "merge_step")
    early = [sub_daily(1, "1/1/2020 8:00", "40"), sub_daily(1, "2/1/2020 8:00", "60"), sub_daily(2, "1/1/2020 8:00", "50"),
             sub_daily(None, "1/1/2020 8:00", "50")]
    new = [sub_daily(1, "3/1/2020 8:00", "100"), sub_daily(3, "1/1/2020 8:00", "70"), sub_daily(None, "2/1/2020 8:00", "80")]
    before, after, delivery = feeds(spark, humidity_log=early), feeds(spark, humidity_log=early + new), feeds(spark, humidity_log=new)
    with pytest.raises(ValueError, match="no feature table"):
        read_table(spark, path)
    store_initial(before, path)
    opened = read_table(spark, path)
    cols = opened.columns
    old, complete = rows(feature_table(before), cols), rows(feature_table(after), cols)
    with monkeypatch.context() as patch:
        patch.setattr(merge, "_of_stations", lambda df, stations, how: 1 / 0 if how == "left_anti" else _of_stations(df, stations, how))
        with pytest.raises(ZeroDivisionError):
            upsert_delivery(after, delivery, path)
    assert_same_rows(rows(read_table(spark, path), cols), old, context="a merge stopped before its list")
    upsert_delivery(after, delivery, path)
    assert_same_rows(rows(opened, cols), old, context="opened before the merge")
    assert_same_rows(rows(read_table(spark, path), cols), complete, context="after the merge")
