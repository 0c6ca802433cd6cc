"""Temperature feed: daily maximum, minimum, mid-range and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import fixed_band
from ..functions.text import to_number
from ..functions.timeparse import parse_day
from ..operators.bands import band_by_range
from ..operators.daily import Aside, by_station, collapse_repeats, fill_with_station_mean, with_unread
from .common import CORRECTED, LITERAL, STATION_KEYS, check_semantics

TOP_BAND = "Alta"


def temperature_rows(temp_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Typed rows with a readable d/M/yyyy day; other rows are left out."""
    return _typed(temp_log, keys).where(F.col("day").isNotNull())


def _typed(temp_log: DataFrame, keys, *texts: str) -> DataFrame:
    return temp_log.select(*keys, parse_day("day_text").alias("day"),
                           to_number("tmax_text").alias("tmax"), to_number("tmin_text").alias("tmin"), *texts)


def temperature_readings(temp_log: DataFrame, keys=STATION_KEYS, aside: Aside | None = None) -> DataFrame:
    """One row per station-day with tmax and tmin, before any filling.

    Equal repeated rows count once; two different readings for a day fail.
    """
    texts = ["day_text", "tmax_text", "tmin_text"]
    rows = with_unread(_typed(temp_log, keys, *texts), texts, blanks=True) if aside else temperature_rows(temp_log, keys)
    return collapse_repeats(rows, keys, ["tmax", "tmin"], "temp_log", aside=aside)


def _midrange(temp_log: DataFrame, keys, semantics: str, aside: Aside | None = None) -> DataFrame:
    daily = by_station(temperature_readings(temp_log, keys, aside), keys)
    if check_semantics(semantics) == CORRECTED:
        daily = fill_with_station_mean(daily, keys, ["tmax", "tmin"])
    return daily.withColumn("tmean", (F.col("tmax") + F.col("tmin")) / 2)


def temperature_daily(temp_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED, aside: Aside | None = None) -> DataFrame:
    """Daily tmax, tmin, tmean and a fixed band (< 10 Baja, < 25 Templado, else Alta).

    Corrected fills a missing reading with the station's mean and leaves the
    band of a missing tmean null; literal does neither and bands it 'Alta'.
    """
    null_label = TOP_BAND if semantics == LITERAL else None
    return _midrange(temp_log, keys, semantics, aside).withColumn("temp_band", fixed_band("tmean", null_label=null_label))


def temperature_features(temp_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED, aside: Aside | None = None) -> DataFrame:
    """Daily tmean banded into thirds of the station's own tmean range."""
    null_label = TOP_BAND if semantics == LITERAL else None
    return band_by_range(_midrange(temp_log, keys, semantics, aside), "tmean", "temp_band", keys, null_label)


def temperature_both(temp_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The temperature bands of both semantics from one scan: ``temp_band`` and ``temp_band_literal``."""
    mean = (F.col("tmax") + F.col("tmin")) / 2
    unfilled = by_station(temperature_readings(temp_log, keys), keys).withColumn("tmean_literal", mean)
    means = fill_with_station_mean(unfilled, keys, ["tmax", "tmin"]).withColumn("tmean", mean)
    banded = band_by_range(band_by_range(means, "tmean", "temp_band", keys), "tmean_literal", "temp_band_literal", keys, TOP_BAND)
    return banded.select(*keys, "day", "temp_band", "temp_band_literal")


def temperature_series(temp_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Daily tmean beside the fixed band limits, sorted by station and day."""
    daily = temperature_daily(temp_log, keys)
    return daily.select(*keys, "day", "tmean", F.lit(10.0).alias("low_cut"), F.lit(25.0).alias("high_cut")) \
        .orderBy(*keys, "day")
