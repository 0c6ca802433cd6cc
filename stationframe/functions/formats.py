"""Report formatting: fixed decimals after half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def percent_text(c: Column | str, decimals: int = 2, suffix: str = "") -> Column:
    """A number rounded half to even and printed with exactly ``decimals`` places.

    ``bround`` is applied first: formatting alone would round 6.25 up to 6.3.
    """
    rounded = F.bround(col_of(c), decimals)
    return F.format_string(f"%.{decimals}f{suffix.replace('%', '%%')}", rounded)
