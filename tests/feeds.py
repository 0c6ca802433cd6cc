"""Small hand-made raw feeds for unit tests (all values are invented)."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMAS = {
    "rain_log": "station_id long, gauge string, day_text string, amount_text string",
    "temp_log": "station_id long, day_text string, tmax_text string, tmin_text string",
    "humidity_log": "station_id long, ts_text string, humidity_text string, received_at timestamp_ntz",
    "wind_log": "station_id long, ts_text string, direction_text string, speed_text string, received_at timestamp_ntz",
    "phenomena_log": "station_id long, ts_text string, code_text string, remark string, received_at timestamp_ntz",
    "twin_humidity": ("workbook string, sheet_name string, sheet_index int, row_no int, station_id long, "
                      "ts timestamp_ntz, humidity_1 double, humidity_2 double"),
}

T0 = dt.datetime(2020, 1, 1)


def frame(spark, feed, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[feed])


def feeds(spark, **given):
    """All five daily feeds; those not given are empty."""
    names = ("rain_log", "temp_log", "humidity_log", "wind_log", "phenomena_log")
    return {n: frame(spark, n, given.get(n, [])) for n in names}


def rain(station, day_text, amount):
    return (station, "G-1", day_text, amount)


def sub_daily(station, ts_text, value, received=T0):
    return (station, ts_text, value, received)


def wind(station, ts_text, direction, received=T0):
    return (station, ts_text, direction, None, received)


def phen(station, ts_text, code, received=T0):
    return (station, ts_text, code, None, received)
