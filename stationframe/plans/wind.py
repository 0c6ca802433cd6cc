"""Sub-daily wind direction: readings, compass sectors and daily prevailing wind.

Two daily variants exist.  ``wind_features`` maps each reading to a sector
and takes the day's most frequent sector.  ``wind_daily`` takes the day's
most frequent direction *text* first, then its sector, and removes days whose
modal text is not a number (reported by ``wind_rejects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import SECTORS, compass_sector
from ..functions.text import is_missing, to_number
from ..functions.timeparse import DAY_OPTIONAL_MINUTE, MINUTE_SLASH
from ..operators.daily import Aside, per_day, with_unread
from .common import STATION_KEYS


def wind_readings(wind_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """One row per row with a readable d/M/yyyy H:mm time: degrees and sector."""
    return wind_rows(wind_log, keys).where(F.col("ts").isNotNull())


def wind_rows(wind_log: DataFrame, keys=STATION_KEYS, *texts: str) -> DataFrame:
    """Every row with its typed time (null when unreadable), degrees and sector."""
    ts = MINUTE_SLASH.parse("ts_text")
    return (
        wind_log.select(*keys, ts.alias("ts"), to_number("direction_text").alias("degrees"), "received_at", *texts)
        .select(*keys, "ts", F.to_date("ts").alias("day"), "degrees",
                compass_sector("degrees").alias("sector"), "received_at", *texts)
    )


def sector_counts(sector: str = "sector") -> list:
    """One counter per compass sector (a mode that needs no sort and can be merged)."""
    return [F.count_if(F.col(sector) == s).alias(f"n_{s}") for s in SECTORS]


def mode_from_counts(prefix: str = "n_"):
    """The most frequent sector from per-sector counters; ties alphabetical, null if none."""
    ordered = sorted(SECTORS)
    top = F.greatest(*[F.col(f"{prefix}{s}") for s in ordered])
    expr = F.when(top <= 0, F.lit(None).cast("string"))
    for s in ordered:
        expr = expr.when(F.col(f"{prefix}{s}") == top, F.lit(s))
    return expr


def wind_features(wind_log: DataFrame, keys=STATION_KEYS, aside: Aside | None = None) -> DataFrame:
    """Most frequent sector of each station-day; ties to the alphabetically first.

    Eight counters per station-day are summed, so no task holds a day's readings.
    """
    rows = with_unread(wind_rows(wind_log, keys, "ts_text"), ["ts_text"]) if aside else wind_rows(wind_log, keys)
    return per_day(rows, keys, sector_counts(), aside=aside).select(*keys, "day", mode_from_counts().alias("wind_sector"))


def _script_rows(wind_log: DataFrame, keys, *texts: str) -> DataFrame:
    ts = DAY_OPTIONAL_MINUTE.parse("ts_text")
    text = F.when(~is_missing("direction_text"), F.col("direction_text"))
    return wind_log.select(*keys, F.to_date(ts).alias("day"), text.alias("direction"), *texts)


def wind_script_days(wind_log: DataFrame, keys=STATION_KEYS, aside: Aside | None = None) -> DataFrame:
    """Per station-day: modal direction text, its degrees and sector.

    Texts compare exactly; ties go to the smallest text in code-point order,
    so '100' beats '90'.  Raw rows are counted per text first; only these
    counts are compared.
    """
    texts = ["ts_text", "direction_text", "received_at"]
    rows = with_unread(_script_rows(wind_log, keys, *texts), texts) if aside else _script_rows(wind_log, keys)
    counts = per_day(rows, [*keys, "direction"], [F.count(F.lit(1)).alias("n")], aside=aside)
    best = F.min(F.when(F.col("direction").isNotNull(), F.struct((-F.col("n")).alias("n"), "direction")))
    days = counts.groupBy(*keys, "day").agg(best.alias("best")).select(*keys, "day", F.col("best.direction").alias("wind_mode"))
    deg = to_number("wind_mode")
    return days.select(*keys, "day", "wind_mode", deg.alias("wind_deg"), compass_sector(deg).alias("wind_sector"))


def wind_daily(wind_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Station-days whose modal direction is a number, with its sector."""
    return usable_days(wind_script_days(wind_log, keys))


def usable_days(days: DataFrame) -> DataFrame:
    return days.where(F.col("wind_deg").isNotNull())


def wind_rejects(wind_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Station-days removed by ``wind_daily``, with the first missing column."""
    return removed_days(wind_script_days(wind_log, keys), keys)


def removed_days(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    reason = F.when(F.col("wind_mode").isNull(), F.lit("wind_mode")).otherwise(F.lit("wind_deg"))
    return days.where(F.col("wind_deg").isNull()).select(*keys, "day", "wind_mode", reason.alias("reason"))


def wind_both(wind_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The daily sectors of both variants from one scan: ``script_sector`` and ``notebook_sector``.

    Readings are counted per direction text.  The script's variant takes the sector of
    the commonest text, the notebook's the commonest sector of the readings with a time.
    """
    rows = _script_rows(wind_log, keys, MINUTE_SLASH.matches("ts_text").alias("timed"))
    counts = per_day(rows, [*keys, "direction"], [F.count(F.lit(1)).alias("n"), F.count_if("timed").alias("timed")])
    best = F.min(F.when(F.col("direction").isNotNull(), F.struct((-F.col("n")).alias("n"), "direction")))
    sector = compass_sector(to_number("direction"))
    sums = [F.sum(F.when(F.col("sector") == s, F.col("timed")).otherwise(0)).alias(f"n_{s}") for s in SECTORS]
    days = counts.withColumn("sector", sector).groupBy(*keys, "day").agg(best.alias("best"), *sums)
    return days.select(*keys, "day", compass_sector(to_number("best.direction")).alias("script_sector"),
                       mode_from_counts().alias("notebook_sector"))
