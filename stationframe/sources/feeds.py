"""The raw station feeds and how to load them.

Each feed is a table of raw rows as delivered (see the README for the
layouts).  Loading selects only the columns a job needs, so the Parquet scan
reads no other column, and fails with the feed's name when the table is
missing or unreadable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Table name of each feed, and the columns it delivers.
FEED_COLUMNS = {
    "rain_log": ("station_id", "gauge", "day_text", "amount_text"),
    "temp_log": ("station_id", "day_text", "tmax_text", "tmin_text"),
    "humidity_log": ("station_id", "ts_text", "humidity_text", "received_at"),
    "wind_log": ("station_id", "ts_text", "direction_text", "speed_text", "received_at"),
    "phenomena_log": ("station_id", "ts_text", "code_text", "remark", "received_at"),
    "twin_humidity": ("workbook", "sheet_name", "sheet_index", "row_no", "station_id", "ts",
                      "humidity_1", "humidity_2"),
}

DAILY_FEEDS = ("rain_log", "temp_log", "humidity_log", "wind_log", "phenomena_log")


class FeedError(RuntimeError):
    """A feed is absent, unreadable or lacks a column the job needs."""

    def __init__(self, feed: str, reason: str):
        super().__init__(f"feed {feed!r}: {reason}")
        self.feed = feed


def feed_path(data_dir: str, feed: str) -> str:
    return os.path.join(data_dir, f"{feed}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{feed}.parquet"


def load_feed(spark: SparkSession, data_dir: str, feed: str, columns=None) -> DataFrame:
    """Read one feed, keeping ``columns`` (all of the feed's columns by default)."""
    wanted = tuple(columns) if columns is not None else FEED_COLUMNS.get(feed)
    try:
        df = spark.read.parquet(feed_path(data_dir, feed))
    except Exception as exc:
        raise FeedError(feed, f"cannot be read ({type(exc).__name__}: {str(exc).splitlines()[0][:200]})") from exc
    if wanted is None:
        return df
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise FeedError(feed, f"lacks column(s) {', '.join(missing)}")
    return df.select(*wanted)


def load_feeds(spark: SparkSession, data_dir: str, feeds=DAILY_FEEDS, columns=None) -> dict[str, DataFrame]:
    """Load several feeds; the first one missing or unreadable stops the job."""
    columns = columns or {}
    return {f: load_feed(spark, data_dir, f, columns.get(f)) for f in feeds}
