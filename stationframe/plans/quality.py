"""Data-quality reports over the raw feeds and the daily tables.

Each report is one aggregation per feed (counts combine map-side), and the
per-feed results are stacked with ``unionByName``.  Nothing is collected to
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank, is_missing, is_rejected_text
from ..functions.timeparse import DAY_SLASH, FORMAT_CANDIDATES, MINUTE_SLASH, PHENOMENA_SPELLINGS, parse_any
from .common import STATION_KEYS
from .humidity import humidity_features, humidity_readings
from .rain import rain_daily, rain_rows
from .temperature import temperature_features, temperature_rows
from .thunder import phenomena_readings, thunder_both, thunder_daily
from .wind import wind_both, wind_features, wind_readings

# Columns whose emptiness the load check counts, per feed.  Arrival times,
# gauge codes, wind speeds and remarks are not used by the jobs.
CHECKED_COLUMNS = {
    "rain_log": ["station_id", "day_text", "amount_text"],
    "temp_log": ["station_id", "day_text", "tmax_text", "tmin_text"],
    "humidity_log": ["station_id", "ts_text", "humidity_text"],
    "wind_log": ["station_id", "ts_text", "direction_text"],
    "phenomena_log": ["station_id", "ts_text", "code_text"],
    "twin_humidity": ["ts", "humidity_1", "humidity_2"],
}

# Reading columns checked for texts that are neither numbers nor missing.
READING_COLUMNS = {
    "rain_log": ["amount_text"],
    "temp_log": ["tmax_text", "tmin_text"],
    "humidity_log": ["humidity_text"],
    "wind_log": ["direction_text"],
    "phenomena_log": ["code_text"],
}

# The day or time column of each feed and the spellings the feature jobs read.
TIME_COLUMNS = {
    "rain": ("rain_log", "day_text", (DAY_SLASH,)),
    "temperature": ("temp_log", "day_text", (DAY_SLASH,)),
    "humidity": ("humidity_log", "ts_text", (MINUTE_SLASH,)),
    "wind": ("wind_log", "ts_text", (MINUTE_SLASH,)),
    "phenomena": ("phenomena_log", "ts_text", PHENOMENA_SPELLINGS),
}


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _field_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.StringType):
        return is_missing(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def missing_profile(df: DataFrame, feed: str, columns: list[str], keys=STATION_KEYS) -> DataFrame:
    """Per station: rows, rows with any missing checked field, and missing per column."""
    flags = {c: _field_missing(df, c) for c in columns}
    any_missing = reduce(lambda a, b: a | b, flags.values())
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_missing).alias("rows_with_missing"),
        *[F.count_if(flag).alias(f"missing__{c}") for c, flag in flags.items()],
    ).withColumn("feed", F.lit(feed))


def feed_row_counts(profiles: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Rows and rows with a missing field, per feed and station."""
    return _stack([p.select("feed", *keys, "rows", "rows_with_missing") for p in profiles.values()])


def feed_null_counts(profiles: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Missing values per feed, station and checked column (zeros included)."""
    frames = []
    for p in profiles.values():
        pairs = [F.struct(F.lit(c[len("missing__"):]).alias("column_name"), F.col(c).alias("missing"))
                 for c in p.columns if c.startswith("missing__")]
        frames.append(p.select("feed", *keys, F.inline(F.array(*pairs))))
    return _stack(frames)


def value_rejects(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Reading texts that are neither a number nor a missing-value token."""
    frames = []
    for feed, cols in READING_COLUMNS.items():
        df = feeds[feed]
        long = df.select(*keys, *cols).unpivot(keys, cols, "column", "raw_text") if len(cols) > 1 else \
            df.select(*keys, F.lit(cols[0]).alias("column"), F.col(cols[0]).alias("raw_text"))
        rejected = long.where(is_rejected_text("raw_text"))
        frames.append(
            rejected.groupBy(F.concat(F.lit(f"{feed}."), F.col("column")).alias("column_name"), *keys, "raw_text")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return _stack(frames)


def date_rejects(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Present day or time texts that the feature jobs cannot read."""
    frames = []
    for feed, (table, col, spellings) in TIME_COLUMNS.items():
        df = feeds[table]
        bad = df.where(~is_blank(col) & parse_any(col, spellings).isNull())
        frames.append(bad.groupBy(F.lit(feed).alias("feed"), *keys, F.col(col).alias("raw_text"))
                      .agg(F.count(F.lit(1)).alias("rows")))
    return _stack(frames)


def duplicate_station_days(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Station-days delivered more than once, with the number of distinct versions."""
    def dupes(feed: str, rows: DataFrame, values: list[str]) -> DataFrame:
        versions = rows.groupBy(*keys, "day", *values).agg(F.count(F.lit(1)).alias("n"))
        return (
            versions.groupBy(*keys, "day")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2)
            .select(F.lit(feed).alias("feed"), *keys, "day", "rows", "versions")
        )

    return dupes("rain", rain_rows(feeds["rain_log"], keys, strict=False), ["rain_mm"]).unionByName(
        dupes("temperature", temperature_rows(feeds["temp_log"], keys), ["tmax", "tmin"])
    )


def date_format_detection(feeds: dict[str, DataFrame], keys=STATION_KEYS, candidates=FORMAT_CANDIDATES) -> DataFrame:
    """Per feed and station, the one candidate spelling that fits every date text."""
    frames = []
    for feed, table, col in (("temperature", "temp_log", "day_text"), ("wind", "wind_log", "ts_text")):
        texts = feeds[table].where(~is_blank(col))
        fits = texts.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("checked"),
            *[F.count_if(c.parse(col).isNotNull()).alias(f"fit{i}") for i, c in enumerate(candidates)],
        )
        top = F.greatest(*[F.col(f"fit{i}") for i in range(len(candidates))])
        best = F.when(F.lit(False), F.lit(None))
        best_fit = F.when(F.lit(False), F.lit(None))
        for i, c in enumerate(candidates):
            best = best.when(F.col(f"fit{i}") == top, F.lit(c.name))
            best_fit = best_fit.when(F.col(f"fit{i}") == top, F.col(f"fit{i}"))
        frames.append(
            fits.select(F.lit(feed).alias("feed"), *keys, "checked", best.alias("best_format"),
                        (F.col("checked") - best_fit).alias("misfits"))
            .withColumn("format", F.when(F.col("misfits") == 0, F.col("best_format")))
        )
    return _stack(frames)


def feed_days(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """(feed, station, day) of each feed's daily table."""
    parts = {
        "rain": rain_daily(feeds["rain_log"], keys),
        "temperature": temperature_features(feeds["temp_log"], keys),
        "humidity": humidity_features(feeds["humidity_log"], keys),
        "wind": wind_features(feeds["wind_log"], keys),
        "thunder": thunder_daily(feeds["phenomena_log"], keys),
    }
    return _stack([df.select(F.lit(feed).alias("feed"), *keys, "day") for feed, df in parts.items()])


def calendar_coverage(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Span, present and missing days per feed and station."""
    stats = days.groupBy("feed", *keys).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("present_days"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return stats.select("feed", *keys, "first_day", "last_day", span.alias("span_days"), "present_days",
                        (span - F.col("present_days")).cast("long").alias("missing_days"))


def calendar_gaps(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Every run of absent days strictly inside a station's span, per feed.

    The window holds one station's days of one feed, at most one row per
    calendar day, so its size is bounded by the length of the record.
    """
    w = Window.partitionBy("feed", *keys).orderBy("day")
    nxt = days.select("feed", *keys, "day").distinct().withColumn("_next", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("_next", "day") > 1)
    return gaps.select("feed", *keys, F.date_add("day", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "day") - 1).cast("int").alias("gap_days"))


LATE_AFTER_DAYS = 3


def late_flag(day_col: str = "day", received: str = "received_at", after_days: int = LATE_AFTER_DAYS):
    """True when a row arrived at or after 00:00 of its day + ``after_days``."""
    return F.col(received) >= F.date_add(F.col(day_col), after_days).cast("timestamp_ntz")


def late_arrival_report(feeds: dict[str, DataFrame], keys=STATION_KEYS) -> DataFrame:
    """Rows arriving too late for a streaming daily rollup, per feed and station."""
    parts = {
        "humidity": humidity_readings(feeds["humidity_log"], keys),
        "wind": wind_readings(feeds["wind_log"], keys),
        "phenomena": phenomena_readings(feeds["phenomena_log"], keys),
    }
    frames = []
    for feed, rows in parts.items():
        delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / F.lit(3.6e9)
        frames.append(rows.groupBy(F.lit(feed).alias("feed"), *keys).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late_flag()).alias("late_rows"),
            F.max(delay).alias("max_delay_hours"),
        ))
    return _stack(frames)


def class_balance(daily: DataFrame, flag: str, keys=STATION_KEYS) -> DataFrame:
    """Days per station and flag value, most frequent first."""
    return daily.groupBy(*keys, flag).agg(F.count(F.lit(1)).alias("days")) \
        .orderBy(*keys, F.desc("days"), F.asc(flag))


def flag_summary(daily: DataFrame, flag: str, keys=STATION_KEYS) -> DataFrame:
    """Days, flagged days, unflagged days and percent flagged, per station."""
    s = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.sum(flag).cast("long").alias("flagged"))
    return s.select(*keys, "days", "flagged", (F.col("days") - F.col("flagged")).alias("unflagged"),
                    (F.col("flagged") * 100.0 / F.col("days")).alias("pct"))


def first_days(daily: DataFrame, n: int = 5, keys=STATION_KEYS) -> DataFrame:
    """Each station's ``n`` earliest days, ordered by station then day.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per station in
    every task before the shuffle (window group limit).
    """
    w = Window.partitionBy(*keys).orderBy("day")
    return daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn").orderBy(*keys, "day")


def wind_variant_diff(wind_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Days where the script's and the notebook's daily wind sectors differ; a variant without the day counts as null."""
    return wind_both(wind_log, keys).where(~F.col("script_sector").eqNullSafe(F.col("notebook_sector")))


def thunder_variant_diff(phenomena_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Days where the corrected and the literal thunder flags differ; a variant without the day counts as null."""
    return thunder_both(phenomena_log, keys).where(~F.col("thunder").eqNullSafe(F.col("thunder_literal")))
