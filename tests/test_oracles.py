"""The Spark jobs agree with their DuckDB restatement on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from stationframe import jobs
from stationframe.plans.duckdb_sql import ORACLES
from stationframe.sources.feeds import FEED_COLUMNS

from .helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for table in FEED_COLUMNS:
        c.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf001, table + '.parquet')}')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, sf001, con, name):
    actual, cols = spark_rows(getattr(jobs, name)(spark, sf001))
    expected = duckdb_rows(con, ORACLES[name], cols)
    assert_same_rows(actual, expected, context=name)


# Jobs over the sub-daily feeds and workbooks and the reports over raw rows, checked on the
# small copy of the tables that carries nulls, repeated rows and repeated keys.
# The daily rain and temperature feeds there hold station-days with two
# different readings, on which the daily jobs stop by design (see
# test_repeats_that_disagree_stop_the_job).
RAW_REPORTS = ("value_rejects", "date_rejects", "duplicate_station_days", "late_arrival_report",
               "workbook_readings", "humid_days", "humid_summary", "humidity_disagreements",
               "feed_row_counts", "feed_null_counts")
SUB_DAILY = sorted(n for n in ORACLES if n.split("_")[0] in ("humidity", "wind", "thunder", "phenomena")
                   or n in RAW_REPORTS)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    c = duckdb.connect()
    for table in FEED_COLUMNS:
        c.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, table + '.parquet')}')")
    yield c
    c.close()


@pytest.mark.parametrize("name", SUB_DAILY)
def test_job_matches_duckdb_on_odd_rows(spark, odd_dir, odd_con, name):
    actual, cols = spark_rows(getattr(jobs, name)(spark, odd_dir))
    expected = duckdb_rows(odd_con, ORACLES[name], cols)
    assert_same_rows(actual, expected, context=name)


def test_repeats_that_disagree_stop_the_job(spark, odd_dir):
    dupes = jobs.duplicate_station_days(spark, odd_dir)
    conflicts = {r["feed"] for r in dupes.where("versions > 1").collect()}
    assert {"rain", "temperature"} <= conflicts
    with pytest.raises(Exception, match="feed 'rain_log': conflicting readings"):
        jobs.rain_daily(spark, odd_dir).collect()
    with pytest.raises(Exception, match="feed 'temp_log': conflicting readings"):
        jobs.temperature_daily(spark, odd_dir).collect()
