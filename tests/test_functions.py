"""Column expressions on hand-picked edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationframe.plans.guessing import with_guessed_time
from stationframe.functions import (
    DAY_SLASH, MINUTE_SLASH, PHENOMENA_SPELLINGS, compass_sector, fixed_band, is_rejected_text,
    lunar_phase, parse_any, percent_text, season, to_number,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_to_number_reads_plain_decimals_only(spark):
    values = ["3", " -0.5 ", "1e1", "\t17\t", "017", "17.0", "1,5", "TRAZA", "NaN", "inf", "1d", "1e999", "", None, "1 7", ".5"]
    got = [r[0] for r in one_column(spark, values).select(to_number("v")).collect()]
    assert got == [3.0, -0.5, 10.0, 17.0, 17.0, 17.0, None, None, None, None, None, None, None, None, None, 0.5]


def test_rejected_texts(spark):
    values = ["TRAZA", "s/d", "1,5", "VRB", " 3.2 ", "017", "99999", "NA", "", None, "CALMA"]
    got = [r[0] for r in one_column(spark, values).select(is_rejected_text("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, True]


def test_day_spelling_is_strict(spark):
    values = ["1/2/2020", "01/02/2020", "31/02/2020", "01/02/2020 03:00", "0/5/1999", "32/1/2000",
              "1998-03-05", " 1/2/2020", "29/2/2000", None]
    got = [r[0] for r in one_column(spark, values).select(F.to_date(DAY_SLASH.parse("v"))).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None, None, None, None, None, None,
                   dt.date(2000, 2, 29), None]


def test_minute_spelling_rejects_bare_dates_and_bad_times(spark):
    values = ["5/3/1998 7:05", "5/3/1998", "5/3/1998 24:00", "31/4/2001 10:00", "5/3/1998 23:59"]
    got = [r[0] for r in one_column(spark, values).select(MINUTE_SLASH.parse("v")).collect()]
    assert got == [dt.datetime(1998, 3, 5, 7, 5), None, None, None, dt.datetime(1998, 3, 5, 23, 59)]


def test_phenomena_spellings(spark):
    values = ["5/3/1998", "05-03-1998 07:05", "1998-03-05 07:05:09", "5/3-1998", "5/3/1998 7:05:09", "TS"]
    got = [r[0] for r in one_column(spark, values).select(parse_any("v", PHENOMENA_SPELLINGS)).collect()]
    assert got == [dt.datetime(1998, 3, 5), dt.datetime(1998, 3, 5, 7, 5), dt.datetime(1998, 3, 5, 7, 5, 9),
                   None, dt.datetime(1998, 3, 5, 7, 5, 9), None]


@pytest.mark.parametrize("null_label,expected_null", [(None, None), ("Alta", "Alta")])
def test_fixed_bands(spark, null_label, expected_null):
    df = one_column(spark, [9.9, 10.0, 24.9, 25.0, None], "double")
    got = [r[0] for r in df.select(fixed_band("v", null_label=null_label)).collect()]
    assert got == ["Baja", "Templado", "Templado", "Alta", expected_null]


def test_compass_sectors(spark):
    df = one_column(spark, [0.0, 22.5, 23.0, 67.5, 112.5, 337.5, 360.0, -45.0, 990.0, None], "double")
    got = [r[0] for r in df.select(compass_sector("v")).collect()]
    assert got == ["N", "N", "NE", "E", "E", "N", "N", "NW", "W", None]


def test_southern_seasons(spark):
    days = [dt.date(2021, m, d) for m, d in [(3, 19), (3, 20), (6, 20), (6, 21), (9, 21), (9, 22), (12, 20), (12, 21)]]
    got = [r[0] for r in one_column(spark, days, "date").select(season("v")).collect()]
    assert got == ["Verano", "Otoño", "Otoño", "Invierno", "Invierno", "Primavera", "Primavera", "Verano"]


def test_lunar_phases_wrap_at_octant_eight(spark):
    days = [dt.date(2024, 1, 11), dt.date(2024, 1, 18), dt.date(2024, 1, 25), dt.date(2024, 2, 2), dt.date(2024, 2, 8)]
    got = [r[0] for r in one_column(spark, days, "date").select(lunar_phase("v")).collect()]
    assert got == ["Luna Nueva", "Cuarto Creciente", "Luna Llena", "Cuarto Menguante", "Luna Nueva"]


def test_percent_text_rounds_half_to_even(spark):
    got = [r[0] for r in one_column(spark, [6.25, 36.1, 0.0], "double").select(percent_text("v", 1)).collect()]
    assert got == ["6.2", "36.1", "0.0"]


def test_two_digit_years_keep_their_time(spark):
    row = with_guessed_time(spark.createDataFrame([("5/3/75 10:30",)], "t string"), "t").first()
    assert str(row.ts) == "1975-03-05 10:30:00"


def test_a_line_break_after_the_time_is_not_read(spark):
    df = spark.createDataFrame([("5/3/1998 7:05\n",), ("5/3/1998 7:05",)], "t string")
    assert [r[0] is None for r in df.select(MINUTE_SLASH.parse("t")).collect()] == [True, False]
