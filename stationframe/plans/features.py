"""The daily feature table, the training set and what depends on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formats import percent_text
from ..functions.labels import FEATURE_LABELS
from ..functions.text import is_blank
from ..operators.align import align_daily
from ..operators.daily import Aside, attach, day_text
from .common import CORRECTED, LITERAL, STATION_KEYS, check_semantics
from .humidity import humidity_both, humidity_features
from .rain import rain_both, rain_features, with_calendar
from .temperature import temperature_both, temperature_features
from .thunder import thunder_both, thunder_daily
from .wind import wind_features

FEATURE_COLUMNS = ["rainy", "temp_band", "humidity_band", "wind_sector", "thunder", "season", "lunar_phase"]
LABEL = "rain_tomorrow"
TABLE_COLUMNS = FEATURE_COLUMNS + [LABEL]


def feature_sources(feeds: dict[str, DataFrame], keys=STATION_KEYS, semantics: str = CORRECTED,
                    aside: dict[str, Aside] | None = None) -> list[DataFrame]:
    """The daily tables the feature table aligns, each unique per station-day.

    ``aside`` says for each feed but the rain what to do with its groups.

    Season and lunar phase are computed on the labelled rain days directly,
    rather than as two more tables joined back to the rain days.
    """
    check_semantics(semantics)
    aside = aside or {}
    rain = with_calendar(rain_features(feeds["rain_log"], keys, semantics)) \
        .select(*keys, "day", "rainy", "season", "lunar_phase", LABEL)
    temp = temperature_features(feeds["temp_log"], keys, semantics, aside.get("temp_log")).select(*keys, "day", "temp_band")
    hum = humidity_features(feeds["humidity_log"], keys, semantics, aside.get("humidity_log")).select(*keys, "day", "humidity_band")
    wind = wind_features(feeds["wind_log"], keys, aside.get("wind_log")).select(*keys, "day", "wind_sector")
    thunder = thunder_daily(feeds["phenomena_log"], keys, semantics, aside.get("phenomena_log")).select(*keys, "day", "thunder")
    return [rain, temp, hum, wind, thunder]


def feature_table(feeds: dict[str, DataFrame], keys=STATION_KEYS, semantics: str = CORRECTED,
                  aside: dict[str, Aside] | None = None) -> DataFrame:
    """All daily features of every station, aligned on station and day.

    One row per station-day that any feed has; a column is null where its
    feed lacks the day.
    """
    return align_daily(feature_sources(feeds, keys, semantics, aside), keys, TABLE_COLUMNS, labels=FEATURE_LABELS)


def unreadable_days(groups: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """The day texts that could not be read, from the groups that each feed's ``Aside`` got.

    There are none of the rain feed, whose days are all readable, or the job fails.
    """
    texts = [rows.select(F.lit(feed).alias("feed"), *keys, day_text(rows).alias("raw_text"), "unread_rows") for feed, rows in groups.items()]
    return reduce(DataFrame.unionByName, texts).where(~is_blank("raw_text")) \
        .groupBy("feed", *keys, "raw_text").agg(F.sum("unread_rows").alias("rows"))


def complete_cases(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.dropna(how="any")


def training_set(feeds: dict[str, DataFrame], keys=STATION_KEYS, semantics: str = CORRECTED) -> DataFrame:
    """Complete-case rows of the feature table: every feature and the label."""
    return complete_cases(feature_table(feeds, keys, semantics))


def training_loss(table: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Rows the complete-case filter removes, per station and for the whole table.

    A single rollup aggregation gives both the per-station rows and the
    total row (station null).
    """
    complete = F.lit(True)
    for c in [*keys, "day", *TABLE_COLUMNS]:
        complete = complete & F.col(c).isNotNull()
    counts = table.rollup(*keys).agg(
        F.count(F.lit(1)).alias("aligned_rows"), F.count_if(complete).alias("complete_rows")
    )
    loss = (F.lit(1.0) - F.col("complete_rows") / F.col("aligned_rows")) * 100
    return counts.select(*keys, "aligned_rows", "complete_rows", loss.alias("loss_pct")) \
        .withColumn("loss_text", percent_text("loss_pct", 2, "%"))


def feature_label_rates(training: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Per station, feature and value: days carrying it and how often rain follows."""
    as_text = [F.col(c).cast("string").alias(c) for c in FEATURE_COLUMNS]
    long = training.select(*keys, *as_text, LABEL).unpivot(
        [*keys, LABEL], FEATURE_COLUMNS, "feature", "value"
    )
    counts = long.groupBy(*keys, "feature", "value").agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.col(LABEL)).cast("long").alias("rain_days")
    )
    return counts.withColumn("rain_share", F.col("rain_days") / F.col("days"))


def feature_table_imputed(table: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Fill feature gaps with the station's most frequent value of that column.

    Ties go to the smallest value.  The label is never filled.  The modes
    come from one aggregation per station (each ``mode`` holds at most a few
    distinct labels) and are joined back by station.
    """
    modes = table.groupBy(*keys).agg(*[F.mode(c, deterministic=True).alias(f"_mode_{c}") for c in FEATURE_COLUMNS])
    joined = table.join(modes, keys, "left") if keys else attach(table, modes, keys)
    filled = [F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) for c in FEATURE_COLUMNS]
    return joined.select(*keys, "day", *filled, LABEL)


def _names(changed: list[Column]) -> Column:
    """The names of the table's columns that changed, joined by ','."""
    return F.concat_ws(",", *[F.when(c, F.lit(name)) for c, name in zip(changed, TABLE_COLUMNS, strict=True)])


def semantics_diff(corrected: DataFrame, literal: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Station-days where two feature tables differ, naming the columns that do.

    Planned as one union and one aggregation on the station-day rather than
    a full outer join; a side without the day has all its columns null.
    """
    tagged = corrected.withColumn("_side", F.lit("c")).unionByName(literal.withColumn("_side", F.lit("l")))
    aggs = [F.max(F.when(F.col("_side") == side, F.col(c))).alias(f"{side}_{c}") for side in "cl" for c in TABLE_COLUMNS]
    names = _names([~F.col(f"c_{c}").eqNullSafe(F.col(f"l_{c}")) for c in TABLE_COLUMNS])
    return tagged.groupBy(*keys, "day").agg(*aggs).select(*keys, "day", names.alias("columns_changed")) \
        .where(F.col("columns_changed") != "")


def feature_semantics_diff(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """:func:`semantics_diff` of the corrected and literal feature tables, from the feeds.

    Every column comes from one feed, so each feed is read once, gives both
    versions of its columns and passes on only the days where they differ.  The
    wind is not read: both semantics treat it alike.
    """
    found = []
    for both in (rain_both(feeds["rain_log"], keys), temperature_both(feeds["temp_log"], keys),
                 humidity_both(feeds["humidity_log"], keys), thunder_both(feeds["phenomena_log"], keys)):
        changed = {c: ~F.col(c).eqNullSafe(F.col(f"{c}_literal")) for c in both.columns if c in TABLE_COLUMNS}
        found.append(both.where(reduce(Column.__or__, changed.values())).select(*keys, "day", *[d.alias(c) for c, d in changed.items()]))
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).withColumn("wind_sector", F.lit(False))
    merged = days.groupBy(*keys, "day").agg(*[F.max(c).alias(c) for c in TABLE_COLUMNS])
    return merged.select(*keys, "day", _names([F.col(c) for c in TABLE_COLUMNS]).alias("columns_changed"))


__all__ = [
    "CORRECTED", "FEATURE_COLUMNS", "LABEL", "LITERAL", "TABLE_COLUMNS", "complete_cases",
    "feature_label_rates", "feature_sources", "feature_table", "feature_table_imputed",
    "feature_semantics_diff", "semantics_diff", "training_loss", "training_set",
]
