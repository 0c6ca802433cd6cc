"""Present-weather reports: thunderstorm (code 17) flags per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import to_number
from ..functions.timeparse import DAY_SLASH, PHENOMENA_SPELLINGS, parse_any
from ..operators.daily import Aside, per_day, with_unread
from .common import CORRECTED, STATION_KEYS, check_semantics

THUNDERSTORM = 17.0


def phenomena_readings(phenomena_log: DataFrame, keys=STATION_KEYS, spellings=PHENOMENA_SPELLINGS) -> DataFrame:
    """Reports with a readable time in one of ``spellings``; repeats stay.

    code is the trimmed code text as a number ('017' and '17.0' are 17);
    thunder is 1 for code 17, else 0.
    """
    return phenomena_rows(phenomena_log, keys, spellings).where(F.col("ts").isNotNull())


def phenomena_rows(phenomena_log: DataFrame, keys=STATION_KEYS, spellings=PHENOMENA_SPELLINGS, texts=()) -> DataFrame:
    """Every report with its typed time (null when unreadable), code and flag."""
    ts = parse_any("ts_text", spellings)
    code = to_number("code_text")
    return (
        phenomena_log.select(*keys, ts.alias("ts"), code.alias("code"), "remark", "received_at", *texts)
        .select(*keys, "ts", F.to_date("ts").alias("day"), "code",
                F.when(F.col("code") == THUNDERSTORM, 1).otherwise(0).cast("int").alias("thunder"),
                "remark", "received_at", *texts)
    )


def thunder_daily(phenomena_log: DataFrame, keys=STATION_KEYS, semantics: str = CORRECTED, aside: Aside | None = None) -> DataFrame:
    """1 when any report of the station-day has code 17, else 0.

    Corrected reads every listed spelling; literal only bare d/M/yyyy dates,
    so timed reports are lost.
    """
    spellings = PHENOMENA_SPELLINGS if check_semantics(semantics) == CORRECTED else (DAY_SLASH,)
    texts = ["ts_text", "code_text"]
    rows = phenomena_rows(phenomena_log, keys, spellings, texts if aside else ())
    if aside:
        rows = with_unread(rows, [*texts, "received_at"])
    return per_day(rows, keys, [F.max("thunder").alias("thunder")], aside=aside)


def thunder_both(phenomena_log: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The daily flags of both semantics from one scan: ``thunder`` and ``thunder_literal``.

    A bare d/M/yyyy date is the same day in either, so the literal flag is that of
    the reports written so, and null on days that have none.
    """
    rows = phenomena_rows(phenomena_log, keys, texts=["ts_text"]) \
        .withColumn("thunder_literal", F.when(DAY_SLASH.matches("ts_text"), F.col("thunder")))
    return per_day(rows, keys, [F.max("thunder").alias("thunder"), F.max("thunder_literal").alias("thunder_literal")])
