"""Settings shared by the feature plans."""

from __future__ import annotations

# Every grouping, window, statistic and join is per station.  Passing
# ``keys=[]`` treats the whole feed as one station's record.
STATION_KEYS = ["station_id"]

# "corrected" follows what the analysis intends; "literal" reproduces what
# the original notebook's statements compute (no mean filling of
# temperatures, a missing measure banded 'Alta', next reported row as
# "tomorrow", only bare-date thunder reports).
CORRECTED = "corrected"
LITERAL = "literal"


def check_semantics(semantics: str) -> str:
    if semantics not in (CORRECTED, LITERAL):
        raise ValueError(f"semantics must be {CORRECTED!r} or {LITERAL!r}, not {semantics!r}")
    return semantics
