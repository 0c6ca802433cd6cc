"""Equal-width bands over each station's own observed range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import RANGE_LABELS, range_band, third_cuts
from .daily import attach, per_station


def range_cuts(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Per station: lo, hi, the two cuts at a third and two thirds, and days.

    Only non-null values count; a station with none is absent.
    """
    aggs = [F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("days")]
    stats = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    low_cut, high_cut = third_cuts("lo", "hi")
    return (
        stats.where(F.col("days") > 0)
        .select(*keys, "lo", "hi", low_cut.alias("low_cut"), high_cut.alias("high_cut"), "days")
    )


def band_by_range(df: DataFrame, value: str, out: str, keys: list[str],
                  null_label: str | None = None, labels=RANGE_LABELS) -> DataFrame:
    """Label ``value`` Baja / Media / Alta by thirds of the station's range.

    A value on a cut takes the upper band, so a station with one distinct
    value is all 'Alta'.  Null values get ``null_label``.
    """
    if keys:
        c1, c2 = third_cuts(per_station(F.min(value), keys), per_station(F.max(value), keys))
        return df.withColumn(out, range_band(value, c1, c2, labels, null_label))
    cuts = range_cuts(df, value, keys).select(*keys, F.col("low_cut").alias("_c1"), F.col("high_cut").alias("_c2"))
    banded = attach(df, cuts, keys)
    return banded.withColumn(out, range_band(value, "_c1", "_c2", labels, null_label)).drop("_c1", "_c2")
