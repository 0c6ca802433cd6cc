"""Will it rain tomorrow?  Learning the answer from the training set, and how good it is.

One model serves all stations.  It sees the day's features, each as a category, and
gives the chance that the station reports rain on the next day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import FEATURE_LABELS
from ..operators.align import align_daily
from ..operators.logistic import Combination, count_combinations, fit_categories
from ..operators.nextday import next_day_label
from .common import STATION_KEYS
from .features import FEATURE_COLUMNS, LABEL, TABLE_COLUMNS, feature_sources
from .rain import rain_daily, with_calendar

#: Percentage of the training days that a model is learned from when it is tested on the others.
LEARNED_PERCENT = 80


def forecast_days(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """The feature table with every reported rain day in it, also those whose next day is not known yet.

    Rows with a label and all features are the training set.
    """
    rain = with_calendar(next_day_label(rain_daily(feeds["rain_log"], keys), "rainy", LABEL, keys, keep_open=True)) \
        .select(*keys, "day", "rainy", "season", "lunar_phase", LABEL)
    return align_daily([rain, *feature_sources(feeds, keys)[1:]], keys, TABLE_COLUMNS, labels=FEATURE_LABELS)


def rain_forecast(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The chance of rain after each of the ``days`` that has all features but no label."""
    complete = days.dropna(subset=FEATURE_COLUMNS)
    model = fit_categories(FEATURE_COLUMNS, count_combinations(complete.where(F.col(LABEL).isNotNull()), FEATURE_COLUMNS, LABEL))
    return complete.where(F.col(LABEL).isNull()).select(*keys, "day", model.probability().alias("rain_probability"))


def split_date(training: DataFrame, percent: int = LEARNED_PERCENT) -> dt.date | None:
    """The earliest date with at least ``percent`` of the training rows on earlier days; None without rows.

    Only one count a calendar day reaches the driver.
    """
    counts = sorted((r.day, r["count"]) for r in training.groupBy("day").count().collect())
    total, before = sum(n for _, n in counts), 0
    for day, n in counts:
        before += n
        if 100 * before >= percent * total:
            return day + dt.timedelta(days=1)
    return None


def rain_forecast_skill(training: DataFrame, key: str = "station_id") -> DataFrame:
    """Errors of the forecast on the latest training days, learned from the earlier ones only.

    ``brier`` is the mean squared error of the probabilities, ``base_brier`` that of
    always forecasting the earlier days' share of rain.  One row per station, and one
    without a station for all together.
    """
    split = F.lit(split_date(training)).cast("date")
    known = count_combinations(training.where(F.col("day") < split), FEATURE_COLUMNS, LABEL)
    model = fit_categories(FEATURE_COLUMNS, known)
    usual = sum(c.positive for c in known) / sum(c.rows for c in known)
    later = training.where(F.col("day") >= split).select(key, LABEL, model.probability().alias("p"))
    sums = later.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"), F.sum(LABEL).cast("long").alias("rain_days"),
        F.sum((F.col("p") - F.col(LABEL)) ** 2).alias("error"), F.sum((usual - F.col(LABEL)) ** 2).alias("base_error"))
    overall = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("days", "rain_days")),
                       F.sum("error").alias("error"), F.sum("base_error").alias("base_error"))
    both = sums.unionByName(overall.withColumn(key, F.lit(None).cast(training.schema[key].dataType)))
    return both.select(key, "days", "rain_days", F.try_divide("error", "days").alias("brier"),
                       F.try_divide("base_error", "days").alias("base_brier"))


def forecast_feature_value(table: DataFrame) -> DataFrame:
    """What the forecast loses without each feature, and how many more days it could then learn from.

    ``table`` is the feature table.  A feature's gaps cost training days, which count
    again once it is left out.  All models are tested on the same complete days.  Two
    aggregations count all combinations of values before and after the split, and the
    seven models need nothing else.
    """
    labelled = table.where(F.col(LABEL).isNotNull())
    split = F.lit(split_date(labelled.dropna())).cast("date")
    known = count_combinations(labelled.where(F.col("day") < split), FEATURE_COLUMNS, LABEL)
    later = count_combinations(labelled.where(F.col("day") >= split).dropna(), FEATURE_COLUMNS, LABEL)
    tested = sum(c.rows for c in later)
    out = []
    for left_out in (None, *(f for f in FEATURE_COLUMNS if f != "rainy")):
        used = [k for k, f in enumerate(FEATURE_COLUMNS) if f != left_out]
        rows = [Combination(tuple(c.values[k] for k in used), c.rows, c.positive) for c in known if all(c.values[k] is not None for k in used)]
        model = fit_categories([FEATURE_COLUMNS[k] for k in used], rows)
        error = sum(c.positive * (1 - p) ** 2 + (c.rows - c.positive) * p ** 2
                    for c, p in zip(later, model.probabilities(FEATURE_COLUMNS, later).tolist()))
        out.append((left_out, sum(c.rows for c in rows), error / tested if tested else None))
    return table.sparkSession.createDataFrame(out, "left_out string, training_days bigint, brier double")
