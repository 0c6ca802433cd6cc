"""The yearly per-station report checked after each reload of the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import FEATURE_LABELS
from ..operators.align import align_daily
from ..operators.nextday import next_day_label
from .common import STATION_KEYS
from .features import LABEL, TABLE_COLUMNS
from .humidity import humidity_features
from .rain import rain_daily, with_calendar
from .temperature import temperature_features
from .thunder import thunder_daily
from .wind import wind_features


def station_year_summary(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Per station and calendar year: rain, thunder, temperature and feature-table completeness.

    - ``rain_days``, ``rainy_days``, ``rainy_share``: days of the daily rain
      table, those with ``rainy = 1``, and their ratio.
    - ``phenomena_days``, ``thunder_days``: days of the daily thunder table and
      those with thunder.
    - ``mean_tmean``: mean daily mid-range temperature (station-mean filled)
      over days where it is known.
    - ``aligned_days``, ``complete_days``, ``completeness``: rows of the feature
      table, rows with every feature and the label, and their ratio.

    One row per station and year that any of these tables has.  Each feed's
    daily table is built once: the feature table's sources are aligned on the
    station-day together with the extra measures (the daily rain flag of every
    rain day, the mid-range temperature), then reduced by one hash aggregate on
    (station, year), which combines map-side.  Counts are zero and ratios null
    where a table has no day in the year.
    """
    rain = rain_daily(feeds["rain_log"], keys)
    temp = temperature_features(feeds["temp_log"], keys)
    in_table = F.lit(1).alias("_in_table")
    sources = [
        with_calendar(next_day_label(rain, "rainy", LABEL, keys)).select(
            *keys, "day", "rainy", "season", "lunar_phase", LABEL, in_table),
        temp.select(*keys, "day", "temp_band", "tmean", in_table),
        humidity_features(feeds["humidity_log"], keys).select(*keys, "day", "humidity_band", in_table),
        wind_features(feeds["wind_log"], keys).select(*keys, "day", "wind_sector", in_table),
        thunder_daily(feeds["phenomena_log"], keys).select(*keys, "day", "thunder", in_table),
        rain.select(*keys, "day", F.col("rainy").alias("_rainy")),
    ]
    days = align_daily(sources, keys, [*TABLE_COLUMNS, "tmean", "_rainy", "_in_table"], labels=FEATURE_LABELS)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["_in_table", *TABLE_COLUMNS]])

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    counts = days.groupBy(*keys, F.year("day").alias("year")).agg(
        F.count("_rainy").alias("rain_days"), total("_rainy").alias("rainy_days"),
        F.count("thunder").alias("phenomena_days"), total("thunder").alias("thunder_days"),
        F.avg("tmean").alias("mean_tmean"),
        F.count("_in_table").alias("aligned_days"), F.count_if(complete).alias("complete_days"),
    )
    return counts.select(
        *keys, "year", "rain_days", "rainy_days", F.try_divide("rainy_days", "rain_days").alias("rainy_share"),
        "phenomena_days", "thunder_days", "mean_tmean", "aligned_days", "complete_days",
        F.try_divide("complete_days", "aligned_days").alias("completeness"),
    )


__all__ = ["station_year_summary"]
