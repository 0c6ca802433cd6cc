"""Reductions of raw rows to one row per station and day.

Every reduction is a ``groupBy(*keys, day)`` whose aggregates are algebraic
(min, max, sum, count, mode over a small value set).  The typed rows, a few narrow
columns each, are dealt out by station and day before they are grouped, so a station
that sends a third of all readings is spread over all tasks.  Grouping them where they
are read would fill each task's memory with nearly all days of its part of the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import is_blank


#: What a job does with the groups of one feed: it keeps them, so that its result and the
#: rows it sets aside come from one scan, and returns those it kept.
Aside = Callable[[DataFrame], DataFrame]


def with_unread(rows: DataFrame, texts: list[str], blanks: bool = False, day: str = "day") -> DataFrame:
    """Replace the delivered ``texts`` by ``unread``, which holds them where the day could not be read, else null.

    It is a struct, or a plain text if there is only one, by which Spark groups faster.  The first of them is the day's text; rows where it is blank only count with ``blanks``.
    """
    present = F.lit(True) if blanks else ~is_blank(texts[0])
    held = F.struct(*texts) if len(texts) > 1 else F.col(texts[0])
    return rows.withColumn("unread", F.when(F.col(day).isNull() & present, held)).drop(*texts)


def day_text(groups: DataFrame) -> Column:
    """The day's text of groups that an ``Aside`` got, null where it could be read."""
    kind = groups.schema["unread"].dataType
    return F.col("unread")[kind.names[0]] if isinstance(kind, StructType) else F.col("unread")


def unread_rows(groups: DataFrame, keys: list[str]) -> DataFrame:
    """From groups that an ``Aside`` got: the rows whose day could not be read, equal ones as one with their number."""
    return groups.where(F.col("unread").isNotNull()).select(*keys, "unread.*", F.col("unread_rows").alias("rows"))


def deal(df: DataFrame, *columns: str) -> DataFrame:
    """The rows with equal ``columns`` in one task each, in as many tasks as the session has shuffle partitions.

    Without a given number, adaptive execution would merge them into a few large tasks,
    judging by their compressed size, which tells little about the memory they need.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def group_days(rows: DataFrame, keys: list[str], aggs: list, day: str = "day", aside: Aside | None = None) -> DataFrame:
    """``groupBy(*keys, day).agg(*aggs)``; with ``aside``, equal unread rows form groups of their own, which it gets too."""
    if aside is None:
        return deal(rows, *keys, day).groupBy(*keys, day).agg(*aggs)
    groups = aside(deal(rows, *keys, day, "unread").groupBy(*keys, day, "unread").agg(*aggs, F.count(F.lit(1)).alias("unread_rows")))
    return groups.where(F.col(day).isNotNull()).drop("unread", "unread_rows")


def collapse_repeats(df: DataFrame, keys: list[str], values: list[str], feed: str,
                     day: str = "day", aside: Aside | None = None, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``(keys, day)``; repeated deliveries of equal values count once.

    ``also`` names further aggregates over the repeats of a row.

    Values are compared null-safely.  A key holding two different readings
    makes the job fail with the feed's name, station and day: the daily jobs
    must never pick one reading silently.  The check uses min, max and
    counts per value, which Spark aggregates with a hash map, and
    it is a filter, so no projection or count can prune it away.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v in values:
        aggs += [F.min(v).alias(f"_min_{v}"), F.max(v).alias(f"_max_{v}"), F.count(v).alias(f"_n_{v}")]
    also = also or {}
    grouped = group_days(df, keys, aggs + [agg.alias(name) for name, agg in also.items()], day, aside)
    conflict = F.lit(False)
    for v in values:
        mixed_nulls = (F.col(f"_n_{v}") > 0) & (F.col(f"_n_{v}") < F.col("_rows"))
        conflict = conflict | (F.col(f"_min_{v}") != F.col(f"_max_{v}")) | mixed_nulls
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys + [day]])
    check = F.when(
        conflict, F.raise_error(F.concat(F.lit(f"feed '{feed}': conflicting readings for "), where))
    ).otherwise(F.lit(True)).cast("boolean")
    return grouped.where(check).select(*keys, day, *[F.col(f"_min_{v}").alias(v) for v in values], *also)


def station_means(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Mean of each column's non-null values per station (one row per station)."""
    aggs = [F.avg(c).alias(f"_mean_{c}") for c in cols]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def attach(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Make per-station statistics visible on every row of ``df``.

    ``stats`` has one row per station.  The plain equi-join lets adaptive
    execution measure the aggregated side at run time and broadcast it when it
    is small, falling back to a sort-merge join when there are too many
    stations to broadcast.  Without keys the statistics are one global row,
    broadcast and joined on a constant.
    """
    if not keys:
        return df.join(F.broadcast(stats.withColumn("_all", F.lit(0))), F.lit(0) == F.col("_all"), "left").drop("_all")
    named = stats.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(named, same, "left").drop(*[f"_of_{k}" for k in keys])


def by_station(df: DataFrame, keys: list[str]) -> DataFrame:
    """A daily table with each station's days in one task, for the windows of :func:`per_station`.

    The windows sort their task's rows in memory.
    """
    return deal(df, *keys) if keys else df


def per_station(agg: Column, keys: list[str]) -> Column:
    """``agg`` over the whole station, visible on each of its daily rows.

    Used on daily tables, which hold at most one row per station and day,
    so a window partition is bounded by the length of the station's record
    (about 365 rows a year) however skewed the raw feed is.  The daily table
    is built once and shuffled by station once for all such statistics,
    where an aggregate joined back would read and reduce the raw feed twice.
    """
    return agg.over(Window.partitionBy(*keys))


def fill_with_station_mean(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` of a daily table by the station's mean of that column."""
    if not keys:
        filled = attach(df, station_means(df, keys, cols), keys)
        for c in cols:
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_mean_{c}")))
        return filled.drop(*[f"_mean_{c}" for c in cols])
    return df.select(*[
        F.coalesce(F.col(c), per_station(F.avg(c), keys)).alias(c) if c in cols else F.col(c) for c in df.columns
    ])


def per_day(rows: DataFrame, keys: list[str], aggs: list, day: str = "day", aside: Aside | None = None) -> DataFrame:
    """``groupBy(*keys, day).agg(*aggs)`` over rows whose day may be null.

    Rows whose time text could not be read have a null day; their group is
    dropped after the aggregation by a count of days.  Filtering the rows
    first would make the optimizer copy the whole time parse into the scan's
    filter and evaluate it twice per row; a filter on an aggregate cannot be
    pushed down, so each text is parsed once.
    """
    grouped = group_days(rows, keys, [*aggs, F.count(day).alias("_dated")], day, aside)
    return grouped.where(F.col("_dated") > 0).drop("_dated")
