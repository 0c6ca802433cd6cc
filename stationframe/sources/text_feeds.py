"""The stations' deliveries: ';'-separated text files with one header row.

Columns count by their position, since stations name them as they like.  Texts come
through as they were sent, with white space, quotes, backslashes, ';' and line breaks
inside a field.  A feed is a file or a folder of files, ``<feed>.csv``.  Because fields may hold
line breaks, one task reads one file, so large feeds should come as many files, such as one a
delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_missing
from .delimited import TEXT_OPTIONS
from .feeds import DAILY_FEEDS, FEED_COLUMNS, FeedError

#: For each feed, the columns with the time, the reading and, if there is one, a second reading.
READINGS = {
    "rain_log": ("day_text", "amount_text", None),
    "temp_log": ("day_text", "tmax_text", "tmin_text"),
    "humidity_log": ("ts_text", "humidity_text", None),
    "wind_log": ("ts_text", "direction_text", None),
    "phenomena_log": ("ts_text", "code_text", None),
}

_TYPES = {"station_id": "bigint", "received_at": "timestamp_ntz"}


def text_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.csv"


def read_text_feed(spark: SparkSession, folder: str, feed: str, sep: str = ";") -> DataFrame:
    """One delivered feed with the columns that all jobs on it expect.

    Missing-value tokens become null; every other text stays as it is.  The header
    is read at once, so a feed that is missing, unreadable or too narrow stops the
    job with its name.
    """
    path, columns = text_path(folder, feed), FEED_COLUMNS[feed]
    options = {**TEXT_OPTIONS, "sep": sep}
    try:
        width = len(spark.read.options(**{**options, "header": False}).csv(path).columns)
    except Exception as exc:
        raise FeedError(feed, f"cannot be read ({type(exc).__name__}: {str(exc).splitlines()[0][:200]})") from exc
    if width < len(columns):
        raise FeedError(feed, f"has {width} columns in {path}, not the {len(columns)} of {', '.join(columns)}")
    text = spark.read.schema(", ".join(f"{c} string" for c in columns)).options(**options).csv(path)
    return text.select(*(F.when(~is_missing(c), F.col(c)).try_cast(_TYPES.get(c, "string")).alias(c) for c in columns))


def text_feeds(spark: SparkSession, folder: str, feeds=DAILY_FEEDS) -> DataFrame:
    """All delivered readings in one table of untyped texts, one row per record, repeats kept.

    ``feed`` tells where a row comes from; ``second_text`` and ``received_at`` are null
    for feeds without them.
    """
    def readings(feed: str) -> DataFrame:
        rows, (time, reading, second) = read_text_feed(spark, folder, feed), READINGS[feed]
        received = F.col("received_at") if "received_at" in rows.columns else F.lit(None).cast("timestamp_ntz")
        return rows.select(F.lit(feed).alias("feed"), "station_id", F.col(time).alias("time_text"), F.col(reading).alias("reading_text"),
                           (F.col(second) if second else F.lit(None).cast("string")).alias("second_text"), received.alias("received_at"))

    return reduce(DataFrame.unionByName, [readings(feed) for feed in feeds])


def import_text_feeds(spark: SparkSession, folder: str, data_dir: str, feeds=DAILY_FEEDS) -> None:
    """Store delivered feeds as the tables under ``data_dir`` that the jobs read.

    All headers are read before anything is written.  An existing table is never replaced.
    """
    for feed, rows in {feed: read_text_feed(spark, folder, feed) for feed in feeds}.items():
        rows.write.parquet(f"{data_dir.rstrip('/')}/{feed}.parquet")
