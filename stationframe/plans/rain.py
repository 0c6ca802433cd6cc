"""Rain gauge feed: daily amount, rainy-day flag and the next-day label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import at_least, lunar_phase, season
from ..functions.text import is_blank, to_number
from ..functions.timeparse import parse_day
from ..operators.daily import by_station, collapse_repeats
from ..operators.nextday import next_day_label, next_row_label
from .common import CORRECTED, STATION_KEYS, check_semantics

RAINY_MM = 1.0


def rain_rows(rain_log: DataFrame, keys=STATION_KEYS, strict: bool = True) -> DataFrame:
    """Typed rain rows: day and amount, one per delivered row.

    Rows with a null or blank day are dropped.  With ``strict`` any other
    text that is not a real d/M/yyyy date fails the job; otherwise such rows
    are left out.  Amounts that are not plain numbers (blank, TRAZA, NaN,
    decimal comma) count as 0 mm.
    """
    day = parse_day("day_text")
    if strict:
        day = F.when(
            day.isNull(),
            F.raise_error(F.concat(F.lit("feed 'rain_log': unreadable day_text '"), F.col("day_text"), F.lit("'"))),
        ).otherwise(day)
    rows = rain_log.where(~is_blank("day_text")).select(
        *keys, day.alias("day"), F.coalesce(to_number("amount_text"), F.lit(0.0)).alias("rain_mm")
    )
    return rows if strict else rows.where(F.col("day").isNotNull())


def rain_daily(rain_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """One row per station and day: rain_mm and rainy (1 when rain_mm >= 1)."""
    daily = collapse_repeats(rain_rows(rain_log, keys), keys, ["rain_mm"], "rain_log")
    return daily.withColumn("rainy", at_least("rain_mm", RAINY_MM))


def rain_features(rain_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED) -> DataFrame:
    """Daily rain with ``rain_tomorrow``.

    Corrected: the label is the rainy flag of the next calendar day, and days
    without a reported next day are dropped.  Literal: the flag of the next
    reported day, however far away; only the last day is dropped.
    """
    daily = rain_daily(rain_log, keys)
    if check_semantics(semantics) == CORRECTED:
        return next_day_label(daily, "rainy", "rain_tomorrow", keys)
    return next_row_label(by_station(daily, keys), "rainy", "rain_tomorrow", keys)


def rain_both(rain_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The rain features of both semantics from one scan; literal ones end in ``_literal``.

    A day that one side drops has all its columns null there.
    """
    ahead = Window.partitionBy(*keys).orderBy("day")
    days = with_calendar(by_station(rain_daily(rain_log, keys), keys)) \
        .withColumns({"rain_tomorrow": F.lead("rainy").over(ahead), "_next": F.lead("day").over(ahead)})
    adjacent, reported = F.col("_next") == F.date_add("day", 1), F.col("_next").isNotNull()
    columns = ["rainy", "season", "lunar_phase", "rain_tomorrow"]
    return days.select(*keys, "day", *[F.when(adjacent, F.col(c)).alias(c) for c in columns],
                       *[F.when(reported, F.col(c)).alias(f"{c}_literal") for c in columns])


def with_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    """Add the southern-hemisphere season and the approximate lunar phase."""
    return df.withColumn("season", season(day)).withColumn("lunar_phase", lunar_phase(day))


def calendar_features(rain_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED) -> DataFrame:
    """Season and lunar phase for each labelled rain day."""
    labelled = rain_features(rain_log, keys, semantics)
    return with_calendar(labelled.select(*keys, "day"))


def calendar_dimension(rain_log: DataFrame) -> DataFrame:
    """Every date from the first to the last rain day of any station, with labels.

    The span is bounded by the calendar (one row per date), not by the data
    volume, so generating it from one row is cheap at any scale.
    """
    span = rain_daily(rain_log, STATION_KEYS).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return with_calendar(days)
