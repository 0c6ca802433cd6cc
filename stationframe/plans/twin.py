"""Humidity workbooks of paired observatories: readings and humid-day votes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formats import percent_text
from ..functions.labels import at_least
from ..operators.daily import attach, station_means
from .common import STATION_KEYS

READINGS_SHEET = "HR"
FALLBACK_SHEET_INDEX = 2
HUMID_THRESHOLD = 60.0
SITES = ("humidity_1", "humidity_2")


def workbook_readings(sheets: DataFrame) -> DataFrame:
    """Rows of each workbook's readings sheet: 'HR' exactly, else the second sheet.

    The choice is made per workbook from two flags aggregated over its rows
    (a small table, one row per workbook, joined back).  A workbook with
    neither sheet fails the job with its name.
    """
    choice = sheets.groupBy("workbook").agg(
        F.max((F.col("sheet_name") == READINGS_SHEET).cast("int")).alias("_has_named"),
        F.max((F.col("sheet_index") == FALLBACK_SHEET_INDEX).cast("int")).alias("_has_second"),
    )
    chosen = choice.select(
        "workbook",
        F.when(F.col("_has_named") == 1, F.lit(True))
        .when(F.col("_has_second") == 1, F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("workbook without a readings sheet: "), F.col("workbook"))))
        .alias("_by_name"),
    )
    rows = sheets.join(chosen, "workbook", "inner")
    keep = F.when(F.col("_by_name"), F.col("sheet_name") == READINGS_SHEET) \
        .otherwise(F.col("sheet_index") == FALLBACK_SHEET_INDEX)
    return rows.where(keep).select("workbook", "row_no", "station_id", "ts", "humidity_1", "humidity_2")


def humid_days(readings: DataFrame, owner: str, run_date: dt.date, keys=STATION_KEYS,
               threshold: float = HUMID_THRESHOLD) -> DataFrame:
    """Humid-day flags at both observatories by majority of the day's readings.

    Missing readings are first filled with the station's mean at that
    observatory (over all its readings, undated ones included).  Each reading
    is humid when >= ``threshold``; the day's flag is the mean of the
    readings' flags rounded half to even, so a 1:1 tie is not humid.

    The means are aggregated before the shuffle and joined back, so the raw
    readings of a busy station are never gathered in one task.
    """
    known = attach(readings, station_means(readings, keys, list(SITES)), keys)
    flags = known.where(F.col("ts").isNotNull()).select(
        *keys, F.to_date("ts").alias("day"),
        *[at_least(F.coalesce(s, f"_mean_{s}"), threshold).alias(f"_f{i + 1}") for i, s in enumerate(SITES)],
    )
    days = flags.groupBy(*keys, "day").agg(
        *[F.rint(F.avg(f"_f{i + 1}")).cast("int").alias(f"humid_{i + 1}") for i in range(len(SITES))]
    )
    return days.withColumn("owner", F.lit(owner)).withColumn("run_date", F.lit(run_date).cast("date"))


def humid_summary(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Humid days per station at each observatory, with percentages."""
    s = days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("humid_1").cast("long").alias("humid_days_1"),
        F.sum("humid_2").cast("long").alias("humid_days_2"),
    )
    return s.withColumn("pct_1", F.col("humid_days_1") * 100.0 / F.col("days")) \
        .withColumn("pct_2", F.col("humid_days_2") * 100.0 / F.col("days"))


def humidity_disagreements(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Station-days on which the two observatories disagree."""
    return days.where(~F.col("humid_1").eqNullSafe(F.col("humid_2"))).select(*keys, "day", "humid_1", "humid_2")


def agreement_report(days: DataFrame, run_date: dt.date, keys=STATION_KEYS,
                     threshold: float = HUMID_THRESHOLD) -> DataFrame:
    """Metric-and-value text rows comparing the two observatories, per station."""
    s = days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("humid_1").cast("long").alias("humid_days_1"),
        F.sum("humid_2").cast("long").alias("humid_days_2"),
        F.count_if(~F.col("humid_1").eqNullSafe(F.col("humid_2"))).alias("disagreeing_days"),
    )
    threshold_text = f"{threshold:g}%"
    values = s.select(
        *keys,
        F.col("days").cast("string").alias("days"),
        F.col("humid_days_1").cast("string").alias("humid_days_1"),
        F.col("humid_days_2").cast("string").alias("humid_days_2"),
        F.col("disagreeing_days").cast("string").alias("disagreeing_days"),
        percent_text(F.col("disagreeing_days") * 100.0 / F.col("days"), 1).alias("disagreeing_pct"),
        F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd").alias("run_date"),
        F.lit(threshold_text).alias("threshold"),
    )
    metrics = ["days", "humid_days_1", "humid_days_2", "disagreeing_days", "disagreeing_pct", "run_date", "threshold"]
    return values.unpivot(keys, metrics, "metric", "value")
