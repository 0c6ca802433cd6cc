"""Readings that cannot be real, and bands that move with a delivery (all values are invented)."""

from __future__ import annotations

import datetime as dt

from stationframe import jobs
from stationframe.plans.plausible import band_drift, implausible_readings

from .feeds import feeds, frame, rain, sub_daily, wind


def test_implausible_readings_are_counted_per_value(spark):
    given = feeds(
        spark,
        rain_log=[rain(1, "5/3/1998", "99999"), rain(1, "05/03/1998", " 99999.0 "), rain(1, "6/3/1998", "2000"),
                  rain(1, "31/4/1998", "-1"), rain(1, None, "-1"), rain(1, "7/3/1998", "1,5"), rain(None, "7/3/1998", "-1")],
        temp_log=[(1, "5/3/1998", "99.9", "-99.9"), (1, "6/3/1998", "10", "12"), (1, "7/3/1998", None, "12")],
        humidity_log=[sub_daily(1, "5/3/1998 7:05", "101"), sub_daily(1, "5/3/1998 8:05", "100"), sub_daily(1, "5/3/1998", "101")],
        wind_log=[wind(1, "5/3/1998 7:05", "-45"), wind(1, "5/3/1998 7:05", "VRB"), wind(1, "5/3/1998 7:05", "360")],
    )
    d = dt.date(1998, 3, 5)
    assert {tuple(r) for r in implausible_readings(given).collect()} == {
        ("rain_log.amount_text", 1, d, 99999.0, 2), ("rain_log.amount_text", None, dt.date(1998, 3, 7), -1.0, 1),
        ("temp_log.tmax_text", 1, d, 99.9, 1), ("temp_log.tmin_text", 1, d, -99.9, 1),
        ("temp_log.tmin_text", 1, dt.date(1998, 3, 6), 12.0, 1),
        ("humidity_log.humidity_text", 1, d, 101.0, 1), ("wind_log.direction_text", 1, d, -45.0, 1),
    }


def test_bands_drift_only_where_a_range_moves(spark):
    def temps(*rows):
        return frame(spark, "temp_log", [(s, f"{day}/3/1998", str(t), str(t)) for s, day, t in rows])

    def humid(*rows):
        return frame(spark, "humidity_log", [sub_daily(s, f"{day}/3/1998 7:05", str(h)) for s, day, h in rows])

    logs = {"temp_log": temps((1, 1, 0), (1, 2, 15), (1, 3, 30), (2, 1, 0), (2, 2, 30)), "humidity_log": humid((1, 1, 30), (1, 2, 90))}
    # Station 1 gets a far warmer day; station 2 stays within its range; station 3 is new.
    more = {"temp_log": temps((1, 4, 60), (2, 3, 15), (3, 1, 5), (3, 2, 9)), "humidity_log": humid((1, 3, 60)).drop("received_at")}
    assert {tuple(r) for r in band_drift(logs, more).collect()} == {
        ("temperature", 1, dt.date(1998, 3, 2), 15.0, "Media", "Baja"),
        ("temperature", 1, dt.date(1998, 3, 3), 30.0, "Alta", "Media"),
    }
    none = {name: df.limit(0) for name, df in more.items()}
    assert band_drift(logs, none).isEmpty()


def test_drift_agrees_with_the_published_cuts(spark, sf0001):
    cuts = {r.station_id: r for r in jobs.temperature_cuts(spark, sf0001).collect()}
    for r in jobs.band_drift(spark, sf0001).where("measure = 'temperature'").collect():
        c = cuts[r.station_id]
        assert r.published_band == ("Baja" if r.value < c.low_cut else "Media" if r.value < c.high_cut else "Alta")
        assert r.new_band != r.published_band
