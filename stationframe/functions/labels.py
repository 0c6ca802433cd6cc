"""Column expressions that turn measurements and dates into feature labels.

All of them are native Spark expressions, so they run inside whole-stage
code generation.  Label texts are those the station network's analysts use
(Spanish, accents kept in NFC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# The eight compass sectors, clockwise from north, 45 degrees each.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

# Band labels: fixed temperature bands, and equal-width thirds of a range.
FIXED_TEMPERATURE_LABELS = ("Baja", "Templado", "Alta")
FIXED_TEMPERATURE_CUTS = (10.0, 25.0)
RANGE_LABELS = ("Baja", "Media", "Alta")

# Southern-hemisphere seasons and the month*100+day on which each starts.
SEASON_SUMMER, SEASON_AUTUMN, SEASON_WINTER, SEASON_SPRING = "Verano", "Otoño", "Invierno", "Primavera"
SEASON_STARTS = ((320, SEASON_AUTUMN), (621, SEASON_WINTER), (922, SEASON_SPRING), (1221, SEASON_SUMMER))

# Lunar phases, two octants of the synodic month each, starting at new moon.
LUNAR_PHASES = ["Luna Nueva", "Cuarto Creciente", "Luna Llena", "Cuarto Menguante"]

# Every label that a text column of the feature table may hold.
FEATURE_LABELS = {
    "temp_band": RANGE_LABELS, "humidity_band": RANGE_LABELS, "wind_sector": SECTORS,
    "season": [label for _, label in SEASON_STARTS], "lunar_phase": LUNAR_PHASES,
}

# Constants of the lunar approximation: days per year and per month in the
# day count, the day count of the reference new moon, and the synodic month.
_DAYS_PER_YEAR = 365.25
_DAYS_PER_MONTH = 30.6
_EPOCH_DAYS = 694039.09
_SYNODIC_MONTH = 29.5305882


def at_least(c: Column | str, threshold: float) -> Column:
    """1 when the value reaches the threshold, else 0 (null gives 0)."""
    return F.when(col_of(c) >= F.lit(float(threshold)), 1).otherwise(0).cast("int")


def fixed_band(c: Column | str, cuts=FIXED_TEMPERATURE_CUTS, labels=FIXED_TEMPERATURE_LABELS,
               null_label: str | None = None) -> Column:
    """Label by fixed cuts: below the first cut, below the second, else the top.

    A null value gets ``null_label`` (null by default).
    """
    c = col_of(c)
    low, high = cuts
    return (
        F.when(c.isNull(), F.lit(null_label))
        .when(c < F.lit(float(low)), F.lit(labels[0]))
        .when(c < F.lit(float(high)), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def third_cuts(lo: Column | str, hi: Column | str) -> tuple[Column, Column]:
    """Cuts splitting [lo, hi] into three equal-width bands."""
    lo, hi = col_of(lo), col_of(hi)
    return lo + (hi - lo) * 1 / 3, lo + (hi - lo) * 2 / 3


def range_band(c: Column | str, low_cut: Column | str, high_cut: Column | str,
               labels=RANGE_LABELS, null_label: str | None = None) -> Column:
    """Label by data-driven cuts; a value on a cut takes the upper band."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit(null_label))
        .when(c < col_of(low_cut), F.lit(labels[0]))
        .when(c < col_of(high_cut), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def compass_sector(degrees: Column | str) -> Column:
    """Nearest of the eight sectors; null degrees give null.

    The index is round-half-even(degrees / 45) taken modulo 8 into 0..7, so
    22.5 and 360 are N, -45 is NW and 990 is W.  ``get`` returns null for a
    null index, unlike ``element_at``.
    """
    idx = F.pmod(F.rint(col_of(degrees) / F.lit(45.0)), F.lit(8.0)).cast("int")
    return F.get(F.array(*[F.lit(s) for s in SECTORS]), idx)


def season(day: Column | str) -> Column:
    """Southern-hemisphere season of a date."""
    day = col_of(day)
    k = F.month(day) * 100 + F.dayofmonth(day)
    expr = F.when(day.isNull(), F.lit(None).cast("string")).when(k < SEASON_STARTS[0][0], F.lit(SEASON_SUMMER))
    for (_start, label), (next_start, _next) in zip(SEASON_STARTS, SEASON_STARTS[1:]):
        expr = expr.when(k < next_start, F.lit(label))
    return expr.otherwise(F.lit(SEASON_STARTS[-1][1]))


def lunar_octant(day: Column | str) -> Column:
    """Octant (0..7) of the synodic month on a date, by a simple day count.

    January and February count as months 13 and 14 of the previous year.
    cycles = (365.25 y + 30.6 (m + 1) + d - 694039.09) / 29.5305882, all in
    double arithmetic; the octant is round-half-even(8 * frac(cycles)) mod 8.
    """
    day = col_of(day)
    early = F.month(day) < 3
    y = F.when(early, F.year(day) - 1).otherwise(F.year(day)).cast("double")
    m = F.when(early, F.month(day) + 12).otherwise(F.month(day)).cast("double")
    d = F.dayofmonth(day).cast("double")
    count = (F.lit(_DAYS_PER_YEAR) * y + F.lit(_DAYS_PER_MONTH) * (m + F.lit(1.0))) + d - F.lit(_EPOCH_DAYS)
    cycles = count / F.lit(_SYNODIC_MONTH)
    frac = cycles - F.floor(cycles)
    return F.pmod(F.rint(frac * F.lit(8.0)), F.lit(8.0)).cast("int")


def lunar_phase(day: Column | str) -> Column:
    """Approximate lunar phase of a date (four phases of two octants each)."""
    phases = F.array(*[F.lit(p) for p in LUNAR_PHASES])
    return F.get(phases, F.floor(lunar_octant(day) / 2).cast("int"))
