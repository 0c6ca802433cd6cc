"""Next-day labels: does it rain tomorrow?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .daily import deal


def next_day_label(df: DataFrame, flag: str, out: str, keys: list[str], day: str = "day",
                   keep_open: bool = False) -> DataFrame:
    """``out`` is ``flag`` of the same station on ``day + 1``.

    Days whose next calendar day is absent (gaps, each station's last day)
    are dropped, or stay without a label if ``keep_open``.  Every daily row is offered twice, as itself and as the
    "next day" of ``day - 1``, and one aggregation on (station, day) pairs
    them up: a single shuffle on the station-day, no station gathered in one
    task, and the daily table computed once for both roles.
    """
    carried = [c for c in df.columns if c not in (*keys, day)]
    own = df.select(*keys, day, *carried, F.lit(None).cast(df.schema[flag].dataType).alias("_next"))
    nxt = df.select(*keys, F.date_sub(F.col(day), 1).alias(day),
                    *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in carried], F.col(flag).alias("_next"))
    both = deal(own.unionByName(nxt), *keys, day).groupBy(*keys, day).agg(
        *[F.max(c).alias(c) for c in carried], F.max("_next").alias(out), F.count(F.col(flag)).alias("_own"))
    labelled = F.lit(True) if keep_open else F.col(out).isNotNull()
    return both.where((F.col("_own") > 0) & labelled).select(*keys, day, *carried, out)


def next_row_label(df: DataFrame, flag: str, out: str, keys: list[str], day: str = "day") -> DataFrame:
    """``out`` is ``flag`` of the station's next reported day, however far.

    Only each station's latest day is dropped.  A window ordered by day per
    station: a station contributes at most one row per calendar day, so a
    window partition is bounded by the length of the record (about 13,000
    days for 35 years), whatever the data volume.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    return df.withColumn(out, F.lead(flag).over(w)).where(F.col(out).isNotNull())
