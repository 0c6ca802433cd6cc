"""Table-level jobs: each reads the raw feeds under ``data_dir`` and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` where ``data_dir`` is the
folder holding one Parquet table per feed (``rain_log.parquet`` and so on).
The heavy lifting lives in :mod:`stationframe.plans`; these functions only
load the feeds a job needs, pick its variant and save what it makes.

Jobs that save their result take ``out_dir``, the folder of the saved tables
(a new one under the shared folder by default), and return the stored rows.  A
later run with the same folder replaces the job's table.  Rows that a job sets
aside because their date cannot be read go to ``<table>_unreadable`` beside it,
equal ones as one row with their number.  Both come from one scan of the feed, whose
daily groups are kept until both are saved.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.daily import Aside, unread_rows
from .plans import features as feat
from .plans import humidity as hum
from .plans import rain
from .plans import temperature as temp
from .plans import thunder
from .plans import wind
from .plans.common import CORRECTED, LITERAL, STATION_KEYS
from .session import new_run_dir
from .sources.feeds import DAILY_FEEDS, load_feed, load_feeds
from .sources.published import publish


def _saved(df: DataFrame, out_dir: str | None, table: str, **how) -> DataFrame:
    return publish(df, f"{out_dir or new_run_dir(df.sparkSession, table)}/{table}", **how)


def _stored(df: DataFrame) -> DataFrame:
    """An intermediate table, saved because several results are made from it."""
    path = new_run_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Kept(dict):
    """The daily groups of each feed, kept on the executors while a job runs; lost ones are computed again."""

    def aside(self, feed: str) -> Aside:
        def keep(groups: DataFrame) -> DataFrame:
            self[feed] = groups.persist()
            return self[feed]
        return keep

    def __enter__(self) -> "_Kept":
        return self

    def __exit__(self, *failure) -> None:
        for groups in self.values():
            groups.unpersist()


def _with_unreadable(spark: SparkSession, data_dir: str, feed: str, out_dir: str, table: str, daily, save) -> DataFrame:
    """Save what ``save`` makes of the ``daily`` table of a feed, then the rows whose day could not be read."""
    with _Kept() as kept:
        saved = save(daily(load_feed(spark, data_dir, feed), aside=kept.aside(feed)))
        _saved(unread_rows(kept[feed], STATION_KEYS), out_dir, f"{table}_unreadable")
    return saved


# Rain -----------------------------------------------------------------------

def rain_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(rain.rain_daily(load_feed(spark, data_dir, "rain_log")), out_dir, "rain_daily", text=True)


def rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain.rain_features(load_feed(spark, data_dir, "rain_log"))


def rain_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain.rain_features(load_feed(spark, data_dir, "rain_log"), semantics=LITERAL)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain.calendar_features(load_feed(spark, data_dir, "rain_log"))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain.calendar_dimension(load_feed(spark, data_dir, "rain_log"))


# Temperature ----------------------------------------------------------------

def temperature_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _temperature_daily(spark, data_dir, out_dir, "temperature_daily", CORRECTED)


def temperature_daily_literal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _temperature_daily(spark, data_dir, out_dir, "temperature_daily_literal", LITERAL)


def _temperature_daily(spark: SparkSession, data_dir: str, out_dir: str | None, table: str, semantics: str) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, table)
    return _with_unreadable(spark, data_dir, "temp_log", out_dir, table, partial(temp.temperature_daily, semantics=semantics),
                            lambda days: _saved(days, out_dir, table, text=True))


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return temp.temperature_features(load_feed(spark, data_dir, "temp_log"))


def temperature_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return temp.temperature_features(load_feed(spark, data_dir, "temp_log"), semantics=LITERAL)


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return temp.temperature_series(load_feed(spark, data_dir, "temp_log"))


# Humidity -------------------------------------------------------------------

def humidity_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    readings = hum.humidity_readings(load_feed(spark, data_dir, "humidity_log"))
    return _saved(readings.withColumn("year", F.year("day")), out_dir, "humidity_readings", by="year").drop("year")


def humidity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hum.humidity_features(load_feed(spark, data_dir, "humidity_log"))


def humidity_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return hum.humidity_features(load_feed(spark, data_dir, "humidity_log"), semantics=LITERAL)


def humidity_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hum.humidity_cuts(load_feed(spark, data_dir, "humidity_log"))


def humidity_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hum.humidity_median_approx(load_feed(spark, data_dir, "humidity_log"))


# Wind -----------------------------------------------------------------------

def wind_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_readings(load_feed(spark, data_dir, "wind_log"))


def wind_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_features(load_feed(spark, data_dir, "wind_log"))


def wind_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The days that are removed for want of usable degrees are saved beside the others, as ``wind_rejects``."""
    out_dir = out_dir or new_run_dir(spark, "wind_daily")

    def save(days: DataFrame) -> DataFrame:
        _saved(wind.removed_days(days), out_dir, "wind_rejects")
        return _saved(wind.usable_days(days), out_dir, "wind_daily", text=True)

    return _with_unreadable(spark, data_dir, "wind_log", out_dir, "wind_daily", wind.wind_script_days, save)


def wind_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_rejects(load_feed(spark, data_dir, "wind_log"))


# Present weather --------------------------------------------------------------

def phenomena_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return thunder.phenomena_readings(load_feed(spark, data_dir, "phenomena_log"))


def thunder_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "thunder_daily")
    return _with_unreadable(spark, data_dir, "phenomena_log", out_dir, "thunder_daily", thunder.thunder_daily,
                            lambda days: _saved(days, out_dir, "thunder_daily", text=True))


def thunder_daily_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return thunder.thunder_daily(load_feed(spark, data_dir, "phenomena_log"), semantics=LITERAL)


# Feature table and training set -----------------------------------------------

def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    table = feat.feature_table(load_feeds(spark, data_dir, DAILY_FEEDS))
    return _saved(table.hint("rebalance", "station_id"), out_dir, "feature_table", by="station_id")


def station_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import summary
    return summary.station_year_summary(load_feeds(spark, data_dir, DAILY_FEEDS))


def feature_table_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(load_feeds(spark, data_dir, DAILY_FEEDS), semantics=LITERAL)


def training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved with ``training_loss``, the share of days that are lost because some feature is missing."""
    feeds, out_dir = load_feeds(spark, data_dir, DAILY_FEEDS), out_dir or new_run_dir(spark, "training_set")
    with _Kept() as kept:
        table = _stored(feat.feature_table(feeds, aside={feed: kept.aside(feed) for feed in feeds}))
        _saved(feat.unreadable_days(kept), out_dir, "training_set_unreadable")
    _saved(feat.training_loss(table), out_dir, "training_loss")
    return _saved(feat.complete_cases(table), out_dir, "training_set")


def training_set_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_set(load_feeds(spark, data_dir, DAILY_FEEDS), semantics=LITERAL)


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_loss(feat.feature_table(load_feeds(spark, data_dir, DAILY_FEEDS)))


def feature_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_label_rates(feat.training_set(load_feeds(spark, data_dir, DAILY_FEEDS)))


def feature_table_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table_imputed(feature_table(spark, data_dir))


def semantics_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_semantics_diff(load_feeds(spark, data_dir, DAILY_FEEDS))


# Rain forecast ------------------------------------------------------------------
# The aligned days are saved first: a model is learned from them, then applied to them.

def rain_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from .plans import forecast
    days = forecast.forecast_days(load_feeds(spark, data_dir, DAILY_FEEDS))
    return forecast.rain_forecast(_saved(days, out_dir, "forecast_days"))


def rain_forecast_skill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from .plans import forecast
    return forecast.rain_forecast_skill(_saved(feat.training_set(load_feeds(spark, data_dir, DAILY_FEEDS)), out_dir, "training_set"))


def forecast_feature_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from .plans import forecast
    return forecast.forecast_feature_value(feature_table(spark, data_dir, out_dir))


# Data quality -----------------------------------------------------------------

def _profiles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from .plans import quality, twin
    feeds = load_feeds(spark, data_dir, (*DAILY_FEEDS, "twin_humidity"))
    feeds["twin_humidity"] = twin.workbook_readings(feeds["twin_humidity"])
    return {f: quality.missing_profile(df, f, quality.CHECKED_COLUMNS[f]) for f, df in feeds.items()}


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.feed_row_counts(_profiles(spark, data_dir))


def feed_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.feed_null_counts(_profiles(spark, data_dir))


def value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.value_rejects(load_feeds(spark, data_dir, DAILY_FEEDS))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import plausible
    return plausible.implausible_readings(load_feeds(spark, data_dir, tuple(plausible.LIMITS)))


def date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.date_rejects(load_feeds(spark, data_dir, DAILY_FEEDS))


def duplicate_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.duplicate_station_days(load_feeds(spark, data_dir, ("rain_log", "temp_log")))


def date_format_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.date_format_detection(load_feeds(spark, data_dir, ("temp_log", "wind_log")))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.calendar_coverage(quality.feed_days(load_feeds(spark, data_dir, DAILY_FEEDS)))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.calendar_gaps(quality.feed_days(load_feeds(spark, data_dir, DAILY_FEEDS)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.late_arrival_report(load_feeds(spark, data_dir, ("humidity_log", "wind_log", "phenomena_log")))


def rain_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.class_balance(rain.rain_daily(load_feed(spark, data_dir, "rain_log")), "rainy")


def thunder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    s = quality.flag_summary(thunder.thunder_daily(load_feed(spark, data_dir, "phenomena_log")), "thunder")
    return s.select("station_id", "days", F.col("flagged").alias("thunder_days"),
                    F.col("unflagged").alias("quiet_days"), F.col("pct").alias("pct_thunder"))


def feed_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    from .plans import quality
    return quality.first_days(rain.rain_daily(load_feed(spark, data_dir, "rain_log")), n)


def wind_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.wind_variant_diff(load_feed(spark, data_dir, "wind_log"))


def thunder_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import quality
    return quality.thunder_variant_diff(load_feed(spark, data_dir, "phenomena_log"))


# Two-observatory humidity workbooks ---------------------------------------------

DEFAULT_OWNER = "stationframe"
DEFAULT_RUN_DATE = __import__("datetime").date(2025, 1, 1)


def workbook_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import twin
    return twin.workbook_readings(load_feed(spark, data_dir, "twin_humidity"))


def humid_days(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER, run_date=DEFAULT_RUN_DATE,
               out_dir: str | None = None) -> DataFrame:
    """Published per owner and run date: a run replaces only its own part of the table."""
    from .plans import twin
    days = twin.humid_days(workbook_readings(spark, data_dir), owner, run_date)
    return _saved(days, out_dir, "humid_days", part=f"{owner}/{run_date}")


def humid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import twin
    return twin.humid_summary(twin.humid_days(workbook_readings(spark, data_dir), DEFAULT_OWNER, DEFAULT_RUN_DATE))


def humidity_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import twin
    return twin.humidity_disagreements(twin.humid_days(workbook_readings(spark, data_dir), DEFAULT_OWNER, DEFAULT_RUN_DATE))


def humidity_agreement_report(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER, run_date=DEFAULT_RUN_DATE,
                              out_dir: str | None = None) -> DataFrame:
    """Published per owner and run date, like :func:`humid_days`."""
    from .plans import twin
    report = twin.agreement_report(twin.humid_days(workbook_readings(spark, data_dir), owner, run_date), run_date)
    return _saved(report, out_dir, "humidity_agreement_report", part=f"{owner}/{run_date}")


# Cuts published for banding later days -------------------------------------------

def temperature_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.bands import range_cuts
    return range_cuts(temp.temperature_features(load_feed(spark, data_dir, "temp_log")), "tmean", ["station_id"])


def band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans import plausible
    logs = load_feeds(spark, data_dir, ("temp_log", "humidity_log"))
    deliveries = {log: load_feed(spark, data_dir, log.replace("_log", "_delivery")) for log in logs}
    return plausible.band_drift(logs, deliveries)


# Streams ----------------------------------------------------------------------
# A job given the ``run_dir`` of an earlier run goes on where that one stopped.

def humidity_daily_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .streaming.daily import humidity_stream
    return humidity_stream(spark, data_dir, run_dir)


def thunder_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .streaming.daily import thunder_stream as run
    return run(spark, data_dir, run_dir)


def wind_sector_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .streaming.daily import wind_stream
    return wind_stream(spark, data_dir, run_dir)


def rain_tomorrow_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .streaming.rain import rain_tomorrow_stream as run
    return run(spark, data_dir, run_dir)


# Incremental maintenance, merges and fills ------------------------------------

def daily_rollups_incremental(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .session import new_run_dir
    from .streaming.incremental import daily_rollups_incremental as run
    return run(spark, data_dir, run_dir or new_run_dir(spark, "daily_rollups"))


def feature_table_merge(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    from .session import new_run_dir
    from .streaming.merge import feature_table_merge as run
    return run(spark, data_dir, run_dir or new_run_dir(spark, "feature_table"))


def temperature_model_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.impute import line_fill
    readings = temp.temperature_readings(load_feed(spark, data_dir, "temp_log"))
    return line_fill(readings, "tmax", "tmin", ["station_id"]) \
        .select("station_id", "day", "tmax", "tmin", "tmax_filled", "tmin_filled")


def phenomena_dates_guessed(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans.guessing import phenomena_dates_guessed as run
    return run(load_feed(spark, data_dir, "phenomena_log"))
