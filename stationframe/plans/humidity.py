"""Sub-daily relative humidity: cleaned readings, daily means and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import to_number
from ..functions.timeparse import MINUTE_SLASH
from ..operators.bands import band_by_range, range_cuts
from ..operators.daily import Aside, by_station, per_day, with_unread
from .common import CORRECTED, LITERAL, STATION_KEYS, check_semantics


def humidity_readings(humidity_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """One row per row with a readable d/M/yyyy H:mm time; repeats stay.

    The reading is the trimmed text as a number, else null; values above
    100 are kept as delivered.
    """
    return humidity_rows(humidity_log, keys).where(F.col("ts").isNotNull())


def humidity_rows(humidity_log: DataFrame, keys=STATION_KEYS, *texts: str) -> DataFrame:
    """Every row with its typed time (null when unreadable), day and reading."""
    ts = MINUTE_SLASH.parse("ts_text")
    return humidity_log.select(*keys, ts.alias("ts"), to_number("humidity_text").alias("humidity"), "received_at", *texts) \
        .select(*keys, "ts", F.to_date("ts").alias("day"), "humidity", "received_at", *texts)


def humidity_daily(humidity_log: DataFrame, keys=STATION_KEYS, aside: Aside | None = None) -> DataFrame:
    """Mean of each station-day's non-null readings (null when it has none)."""
    rows = with_unread(humidity_rows(humidity_log, keys, "ts_text"), ["ts_text"]) if aside else humidity_rows(humidity_log, keys)
    return per_day(rows, keys, [F.avg("humidity").alias("humidity")], aside=aside)


def humidity_features(humidity_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED, aside: Aside | None = None) -> DataFrame:
    """Daily humidity banded into thirds of the station's range of daily means.

    A day without readings keeps a null band (corrected) or gets 'Alta'
    (literal).
    """
    null_label = "Alta" if check_semantics(semantics) == LITERAL else None
    return band_by_range(by_station(humidity_daily(humidity_log, keys, aside), keys), "humidity", "humidity_band", keys, null_label)


def humidity_both(humidity_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The humidity bands of both semantics from one scan: ``humidity_band`` and ``humidity_band_literal``."""
    banded = humidity_features(humidity_log, keys)
    return banded.select(*keys, "day", "humidity_band", F.when(F.col("humidity").isNull(), "Alta").otherwise(F.col("humidity_band")).alias("humidity_band_literal"))


def humidity_cuts(humidity_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Each station's range of daily humidity and its two band cuts."""
    return range_cuts(humidity_daily(humidity_log, keys), "humidity", keys)


def humidity_median_approx(humidity_log: DataFrame, keys=STATION_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each station's daily humidity, without a sort.

    ``percentile_approx`` keeps a mergeable quantile sketch per station, so
    it aggregates map-side; its rank error is at most 1/accuracy of n.
    """
    daily = humidity_daily(humidity_log, keys).where(F.col("humidity").isNotNull())
    return daily.groupBy(*keys).agg(
        F.count("humidity").alias("days"),
        F.percentile_approx("humidity", 0.5, accuracy).alias("median_humidity"),
    )
