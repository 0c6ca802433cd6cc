"""Open-ended reading of present-weather times, value by value.

The fixed list used by the thunder jobs covers the spellings the network is
known to send.  This reader tries a much wider family per value, the way a
free-form date guesser does, always day first: numeric dates with '/', '-'
or '.' and 4- or 2-digit years, year-first dates with '-' or '/', compact
yyyyMMdd, each with no time or a time of H:mm or H:mm:ss after a space or
'T', or a 12-hour time with AM/PM.  The patterns are generated from those
parts.  How many digits stand where tells which single pattern can fit a text,
so each text is parsed once, with ``try_to_timestamp`` (strict calendar
resolution, so 31/4 never reads).  Two-digit years follow the POSIX rule
(69-99 are 1900s, 00-68 2000s), so the result never depends on the clock.
Each row records the pattern that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import to_number, trim_ws
from .common import STATION_KEYS

# Separators are normalised first ('-' and '.' between date fields become
# '/', a 'T' before the time becomes a space), so each pattern below stands
# for all of its separator variants.
# Each date and time is given with the shape of the texts that it reads.
_DATES = {"d/M/yyyy": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "yyyy/M/d": r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}",
          "yyyyMMdd": r"[0-9]{8}", "d/M/yy": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"}
_CLOCK = r" [0-9]{1,2}:[0-9]{1,2}"
_TIMES = {"": "", " H:m": _CLOCK, " H:m:s": _CLOCK + ":[0-9]{1,2}",
          " h:m a": _CLOCK + " (?i:[ap]m)", " h:m:s a": _CLOCK + ":[0-9]{1,2} (?i:[ap]m)"}

GUESSED_PATTERNS = [d + t for d in _DATES for t in _TIMES]


def _normalised(c: str) -> Column:
    text = trim_ws(c)
    text = F.regexp_replace(text, r"^([0-9]{1,4})[.-]([0-9]{1,2})[.-]([0-9]{1,4})", "$1/$2/$3")
    return F.regexp_replace(text, r"^([0-9/]+)T([0-9])", "$1 $2")


def _read(text: Column, pattern: Column) -> Column:
    ts = F.try_to_timestamp(text, pattern).cast("timestamp_ntz")
    short = ~pattern.contains("yyyy") & (F.year(ts) >= 2069)
    return F.when(short, ts - F.expr("INTERVAL 100 YEARS")).otherwise(ts)


def _first_fit(text: Column, shapes: list[str]) -> Column:
    """The index of the first shape that fits, or null."""
    return F.coalesce(*(F.when(text.rlike(shape), F.lit(k)) for k, shape in enumerate(shapes)))


def with_guessed_time(df: DataFrame, c: str, ts: str = "ts", spelling: str = "spelling") -> DataFrame:
    """Add the time of a text and the pattern that read it, both null if none does."""
    text = F.col("_text")
    date = _first_fit(text, [rf"^{shape}(?: |\z)" for shape in _DATES.values()])
    time = _first_fit(text, [rf"^[0-9/]+{shape}\z" for shape in _TIMES.values()])
    pattern = F.get(F.array(*[F.lit(p) for p in GUESSED_PATTERNS]), date * len(_TIMES) + time)
    return df.withColumn("_text", _normalised(c)).withColumn("_pattern", pattern) \
        .withColumn(ts, _read(text, F.col("_pattern"))) \
        .withColumn(spelling, F.when(F.col(ts).isNotNull(), F.col("_pattern"))).drop("_text", "_pattern")


def phenomena_dates_guessed(phenomena_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Present-weather reports read by per-value guessing, with the pattern used."""
    guessed = with_guessed_time(phenomena_log.select(*keys, "ts_text", "code_text", "received_at"), "ts_text")
    rows = guessed.select(*keys, "ts_text", "ts", "spelling", to_number("code_text").alias("code"),
                          "received_at").where(F.col("ts").isNotNull())
    return rows.select(*keys, "ts_text", "ts", F.to_date("ts").alias("day"), "spelling", "code",
                       F.when(F.col("code") == 17.0, 1).otherwise(0).cast("int").alias("thunder"), "received_at")
