"""Column expressions that read the free text of raw station feeds.

Feeds deliver every reading as text, exactly as typed by an observer or a
logger.  These helpers turn that text into typed values without ever failing
the job: anything that is not a plain number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the source spreadsheets and CSV exports use for "no value".
# They are compared exactly, without trimming.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# A plain decimal number: optional sign, digits with an optional '.' fraction
# (or a bare fraction), optional exponent.  No thousands separators, no
# decimal comma, no 'inf'/'nan' spellings.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_LARGEST_DOUBLE = 1.7976931348623157e308


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped around readings: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (tabs included)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_missing(c: Column | str) -> Column:
    """True when a text field is null or one of the missing-value tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_blank(c: Column | str) -> Column:
    """True when a text field is null or holds only white space."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def to_number(c: Column | str) -> Column:
    """Trimmed text as a finite double, or null when it is not a plain number.

    '017' and '17.0' read as 17; '1,5', 'TRAZA', 'NaN', '1 7' and overflowing
    exponents read as null.
    """
    t = trim_ws(c)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_LARGEST_DOUBLE), value)


def is_rejected_text(c: Column | str) -> Column:
    """True for text that is present but neither a number nor a missing token."""
    c = col_of(c)
    return ~is_missing(c) & to_number(c).isNull()
