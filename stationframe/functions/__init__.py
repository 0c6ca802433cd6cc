"""Native column expressions: text reading, time parsing, labels and report formats."""

from .formats import percent_text
from .labels import (
    LUNAR_PHASES,
    SECTORS,
    at_least,
    compass_sector,
    fixed_band,
    lunar_octant,
    lunar_phase,
    range_band,
    season,
    third_cuts,
)
from .text import MISSING_TOKENS, is_blank, is_missing, is_rejected_text, to_number, trim_ws
from .timeparse import (
    DAY_OPTIONAL_MINUTE,
    DAY_SLASH,
    FORMAT_CANDIDATES,
    MINUTE_SLASH,
    PHENOMENA_SPELLINGS,
    Spelling,
    parse_any,
    parse_day,
)

__all__ = [
    "DAY_OPTIONAL_MINUTE", "DAY_SLASH", "FORMAT_CANDIDATES", "LUNAR_PHASES", "MINUTE_SLASH",
    "MISSING_TOKENS", "PHENOMENA_SPELLINGS", "SECTORS", "Spelling", "at_least", "compass_sector",
    "fixed_band", "is_blank", "is_missing", "is_rejected_text", "lunar_octant", "lunar_phase",
    "parse_any", "parse_day", "percent_text", "range_band", "season", "third_cuts", "to_number",
    "trim_ws",
]
