"""Alignment of daily tables on station and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .daily import deal


def align_daily(frames: list[DataFrame], keys: list[str], columns: list[str], day: str = "day",
                labels: dict | None = None) -> DataFrame:
    """Full outer combination of daily tables that are each unique per station-day.

    Equivalent to chaining full outer joins on ``(keys, day)``, with a null
    where a table lacks the day, but planned as one union and one
    aggregation: a single shuffle on the station-day instead of one per join.
    Each column comes from exactly one table, so ``max`` just picks it.  The rows
    are dealt out before they are aggregated: a task holds days of one table only
    until then, so aggregating them there would fill its memory and merge nothing.

    ``labels`` lists all texts of each text column.  They are aligned as their
    positions in the list, since Spark aggregates numbers by hash but has to
    sort all rows to aggregate texts.
    """
    lists = {c: F.array(*[F.lit(x) for x in texts]) for c, texts in (labels or {}).items()}

    def code(c: str) -> Column:
        at = F.array_position(lists[c], F.col(c)).cast("int")
        return F.when(at == 0, F.raise_error(F.concat(F.lit(f"unknown {c}: "), F.col(c)))).otherwise(at - 1)

    def coded(df: DataFrame) -> DataFrame:
        return df.withColumns({c: code(c) for c in df.columns if c in lists})

    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(coded, frames))
    aligned = deal(union, *keys, day).groupBy(*keys, day).agg(*[F.max(c).alias(c) for c in columns])
    return aligned.select(*keys, day, *[F.get(lists[c], F.col(c)).alias(c) if c in lists else c for c in columns])
