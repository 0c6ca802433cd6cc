"""Readings that cannot be real, and days whose band moves with a new delivery.

One sentinel value stretches a station's range and so shifts all of its bands.
The first report finds such values, the second shows when published band cuts
no longer fit what has arrived since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import range_band
from ..functions.text import to_number
from ..functions.timeparse import MINUTE_SLASH, parse_day
from ..operators.bands import band_by_range, range_cuts
from .common import STATION_KEYS
from .humidity import humidity_features
from .temperature import temperature_features

# Least and greatest believable reading: mm of rain in a day, °C, % and degrees.
LIMITS = {
    "rain_log": {"amount_text": (0, 2000)},
    "temp_log": {"tmax_text": (-90, 60), "tmin_text": (-90, 60)},
    "humidity_log": {"humidity_text": (0, 100)},
    "wind_log": {"direction_text": (0, 360)},
}

# Each banded measure: its feed, its daily table and that table's value column.
BANDED = {
    "temperature": ("temp_log", temperature_features, "tmean"),
    "humidity": ("humidity_log", humidity_features, "humidity"),
}


def implausible_readings(feeds: dict[str, DataFrame], limits: dict = LIMITS, keys=STATION_KEYS) -> DataFrame:
    """Numbers outside their column's limits, and minima above the same row's maximum.

    One row per column, station, day and distinct value, with the rows that
    carry it.  Rows without a readable day and texts that are no numbers are
    left to the date and value reports.
    """
    def found(feed: str) -> DataFrame:
        rows = feeds[feed]
        day = parse_day("day_text") if "day_text" in rows.columns else F.to_date(MINUTE_SLASH.parse("ts_text"))
        rows = rows.select(*keys, day.alias("day"), *[to_number(c).alias(c) for c in limits[feed]])
        readings = []
        for column, (least, greatest) in limits[feed].items():
            wrong = ~F.col(column).between(least, greatest)
            if column == "tmin_text" and "tmax_text" in rows.columns:
                wrong = wrong | F.coalesce(F.col("tmin_text") > F.col("tmax_text"), F.lit(False))
            readings.append(F.struct(F.lit(f"{feed}.{column}").alias("column_name"), F.col(column).alias("value"),
                                     wrong.alias("wrong")))
        return rows.where("day is not null").select(*keys, "day", F.inline(F.array(*readings))).where("wrong")

    wrong = reduce(DataFrame.unionByName, map(found, limits))
    return wrong.groupBy("column_name", *keys, "day", "value").agg(F.count("*").alias("rows"))


def band_drift(logs: dict[str, DataFrame], deliveries: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Days whose band differs between a station's published cuts and its cuts after a delivery.

    ``logs`` and ``deliveries`` are both keyed by the log's name.  The published
    cuts come from the logs alone; values and new cuts come from both together.
    Stations without published cuts, such as new ones, are absent.
    """
    def drift(measure: str) -> DataFrame:
        feed, daily, value = BANDED[measure]
        published = range_cuts(daily(logs[feed], keys), value, keys).select(*keys, "low_cut", "high_cut")
        days = daily(logs[feed].unionByName(deliveries[feed], allowMissingColumns=True), keys)
        days = band_by_range(days.where(F.col(value).isNotNull()), value, "new_band", keys)
        return days.join(published, keys).select(
            F.lit(measure).alias("measure"), *keys, "day", F.col(value).alias("value"),
            range_band(value, "low_cut", "high_cut").alias("published_band"), "new_band")

    return reduce(DataFrame.unionByName, map(drift, BANDED)).where("published_band <> new_band")
