"""Reading the day and time texts of station feeds.

A text is readable in a spelling when the whole text matches the
spelling's regular expression *and* its fields name a real date and time.
Impossible dates (31/4, 29/2 of a common year) and times (hour 24) read as
null instead of failing the job, and no time zone is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

_D = r"([0-9]{1,2})"
_Y = r"([0-9]{4})"


def _field(text: Column, sep: str, n: int) -> Column:
    """The n-th ``sep``-separated field of ``text`` (1-based), by plain substring search."""
    return F.substring_index(F.substring_index(text, sep, n), sep, -1)


@dataclass(frozen=True)
class Spelling:
    """A date spelling, optionally followed by a space and H:mm or H:mm:ss.

    ``pattern`` is the regular expression the whole text must match.  The
    fields are then cut out with plain substring search (no further regular
    expressions) and combined with ``try_make_timestamp_ntz``, which gives
    null for impossible dates and times and never involves a time zone.
    """

    name: str
    pattern: str
    sep: str = "/"
    year_first: bool = False

    def matches(self, c: Column | str) -> Column:
        return col_of(c).rlike(self.pattern)

    def parse(self, c: Column | str) -> Column:
        """The text as a zone-less timestamp, or null when it is not readable."""
        c = col_of(c)
        date = F.substring_index(c, " ", 1)
        a, month, b = (_field(date, self.sep, i).try_cast("int") for i in (1, 2, 3))
        year, day = (a, b) if self.year_first else (b, a)
        timed = F.instr(c, " ") > 0
        clock = F.substring_index(c, " ", -1)
        colons = F.length(clock) - F.length(F.replace(clock, F.lit(":"), F.lit("")))
        hour = F.when(timed, _field(clock, ":", 1).try_cast("int")).otherwise(F.lit(0))
        minute = F.when(timed, _field(clock, ":", 2).try_cast("int")).otherwise(F.lit(0))
        sec = F.when(timed & (colons == 2), _field(clock, ":", 3).try_cast("int")).otherwise(F.lit(0))
        ts = F.call_function("try_make_timestamp_ntz", year, month, day, hour, minute, sec)
        return F.when(self.matches(c) & (sec < 60), ts)


# d/M/yyyy: the daily feeds (rain gauges, temperature sheets).
DAY_SLASH = Spelling("d/M/yyyy", rf"^{_D}/{_D}/{_Y}\z")

# d/M/yyyy H:mm: sub-daily readings as the feature jobs read them.
MINUTE_SLASH = Spelling("d/M/yyyy H:mm", rf"^{_D}/{_D}/{_Y} {_D}:{_D}\z")

# d/M/yyyy with an optional H:mm: the wind script's day-first reading.
DAY_OPTIONAL_MINUTE = Spelling("d/M/yyyy[ H:mm]", rf"^{_D}/{_D}/{_Y}(?: {_D}:{_D})?\z")

# Present-weather reports mix spellings: day first with '/' or '-' and an
# optional H:mm or H:mm:ss, or ISO yyyy-MM-dd with an optional time.
_CLOCK = rf"(?: {_D}:{_D}(?::{_D})?)?"
PHENOMENA_SPELLINGS = (
    Spelling("d/M/yyyy[ H:mm[:ss]]", rf"^{_D}/{_D}/{_Y}{_CLOCK}\z"),
    Spelling("d-M-yyyy[ H:mm[:ss]]", rf"^{_D}-{_D}-{_Y}{_CLOCK}\z", sep="-"),
    Spelling("yyyy-MM-dd[ HH:mm[:ss]]", rf"^{_Y}-{_D}-{_D}{_CLOCK}\z", sep="-", year_first=True),
)

# Candidates for inferring a column's single spelling, in order of preference
# (day, month and hour take 1-2 digits, minutes exactly 2, years 4).
_MM = r"([0-9]{2})"
FORMAT_CANDIDATES = (
    Spelling("d/M/yyyy", rf"^{_D}/{_D}/{_Y}\z"),
    Spelling("d/M/yyyy H:mm", rf"^{_D}/{_D}/{_Y} {_D}:{_MM}\z"),
    Spelling("d-M-yyyy", rf"^{_D}-{_D}-{_Y}\z", sep="-"),
    Spelling("d-M-yyyy H:mm", rf"^{_D}-{_D}-{_Y} {_D}:{_MM}\z", sep="-"),
    Spelling("yyyy-M-d", rf"^{_Y}-{_D}-{_D}\z", sep="-", year_first=True),
    Spelling("yyyy-M-d H:mm", rf"^{_Y}-{_D}-{_D} {_D}:{_MM}\z", sep="-", year_first=True),
)


def parse_any(c: Column | str, spellings) -> Column:
    """First spelling in which the text is readable, as a timestamp."""
    return F.coalesce(*[s.parse(c) for s in spellings])


def parse_day(c: Column | str, spelling: Spelling = DAY_SLASH) -> Column:
    """The text as a date in one spelling, or null."""
    return F.to_date(spelling.parse(c))
