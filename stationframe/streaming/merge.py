"""Upserting new deliveries into a stored feature table.

A delivery can move a station's band cuts, which changes the bands of *all* its days,
so the unit of an upsert is the station: the feature table is recomputed for the
stations the delivery touches (their feeds are selected by a semi-join before any
work), and other stations are not computed or written again.

The rows of each merge go to a folder of their own, and a list says which folder holds
the current rows of each station.  The list is a single small file that appears once
all rows are written.  So the table changes in one step: a reader that opened it before
keeps the old table in full, and a merge that is stopped changes nothing.  Replaced
rows are kept; whoever owns the storage decides when they go.  Merges into
one table must run one after the other.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import STATION_KEYS
from ..plans.features import TABLE_COLUMNS, feature_table
from ..session import read_stored
from ..sources.feeds import DAILY_FEEDS, load_feeds

SUB_DAILY = ("humidity_log", "wind_log", "phenomena_log")
LIST = "release long, folder string, station_id long"


def _current(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The number of the current list, and the list: one row per station and the folder of its rows."""
    lists = read_stored(spark, f"{path}/stations", LIST)
    latest = None if lists is None else lists.agg(F.max("release")).first()[0]
    if latest is None:
        return 0, spark.createDataFrame([], LIST)
    return latest, lists.where(F.col("release") == latest)


def _of_stations(df: DataFrame, stations: DataFrame, how: str) -> DataFrame:
    """Semi or anti join by station; rows without a station count as one of their own."""
    wanted = stations.select(F.col("station_id").alias("_wanted"))
    return df.join(wanted, F.col("station_id").eqNullSafe(F.col("_wanted")), how)


def write_stations(table: DataFrame, path: str) -> None:
    """Make ``table`` the current rows of its stations; other stations stay as they are."""
    spark, folder = table.sparkSession, uuid.uuid4().hex
    release, stations = _current(spark, path)
    rows = f"{path}/rows/{folder}"
    table.write.parquet(rows)  # not divided by station: with many stations the files would cost more time than the rows
    written = spark.read.schema(table.schema).parquet(rows).select("station_id").distinct()
    listed = _of_stations(stations, written, "left_anti").select("folder", "station_id") \
        .unionByName(written.select(F.lit(folder).alias("folder"), "station_id"))
    listed.select(F.lit(release + 1).cast("long").alias("release"), "folder", "station_id") \
        .repartition(1).write.mode("append").parquet(f"{path}/stations")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as it is now, whatever is merged later."""
    _, stations = _current(spark, path)
    parts = []
    for (folder,) in stations.select("folder").distinct().collect():
        rows = spark.read.parquet(f"{path}/rows/{folder}")
        parts.append(_of_stations(rows, stations.where(F.col("folder") == folder), "left_semi"))
    if not parts:
        raise ValueError(f"no feature table is stored in {path}")
    return reduce(DataFrame.unionByName, parts).select(*STATION_KEYS, "day", *TABLE_COLUMNS)


def store_initial(feeds: dict[str, DataFrame], path: str) -> None:
    write_stations(feature_table(feeds), path)


def upsert_delivery(feeds: dict[str, DataFrame], delivery: dict[str, DataFrame], path: str) -> None:
    """Merge a delivery of sub-daily rows into the stored table at ``path``.

    ``feeds`` are all rows including the delivery.  Only stations present in
    the delivery are recomputed and replaced.
    """
    touched = reduce(DataFrame.unionByName, [df.select("station_id").distinct() for df in delivery.values()]).distinct()
    write_stations(feature_table({name: _of_stations(df, touched, "left_semi") for name, df in feeds.items()}), path)


def feature_table_merge(spark: SparkSession, data_dir: str, path: str, cutoff: str = "2010-01-01") -> DataFrame:
    """Store the table over rows received before ``cutoff``, upsert the rest, read it back."""
    feeds = load_feeds(spark, data_dir, DAILY_FEEDS)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    early = {n: (df.where(before) if n in SUB_DAILY else df) for n, df in feeds.items()}
    delivery = {n: feeds[n].where(~F.coalesce(before, F.lit(False))) for n in SUB_DAILY}
    store_initial(early, path)
    upsert_delivery(feeds, delivery, path)
    return read_table(spark, path)
