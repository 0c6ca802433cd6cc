"""Daily jobs on small hand-made feeds, one test per semantic decision."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationframe.operators.align import align_daily
from stationframe.operators.bands import band_by_range
from stationframe.plans import features as feat
from stationframe.plans import quality, twin
from stationframe.plans.humidity import humidity_features
from stationframe.plans.rain import rain_daily, rain_features
from stationframe.plans.temperature import temperature_daily, temperature_features
from stationframe.plans.thunder import thunder_daily
from stationframe.plans.wind import wind_daily, wind_features, wind_rejects
from stationframe.sources.feeds import FeedError, load_feed

from .feeds import feeds, frame, phen, rain, sub_daily, wind

D = dt.date


def by_day(df, *cols):
    return {r["day"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rain_amounts_and_threshold(spark):
    texts = ["0.9", "1.0", "TRAZA", "", "1,5", "NaN", "1d", " 1 ", None, "-1"]
    rows = [rain(1, f"{i + 1}/1/2020", t) for i, t in enumerate(texts)]
    got = by_day(rain_daily(frame(spark, "rain_log", rows)), "rain_mm", "rainy")
    assert [got[D(2020, 1, i + 1)] for i in range(len(texts))] == [
        (0.9, 0), (1.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (0.0, 0), (-1.0, 0)]


def test_rain_repeats_count_once_and_blank_days_drop(spark):
    rows = [rain(1, "5/3/1998", "2"), rain(1, "05/03/1998", "2.0"), rain(1, " ", "3"), rain(1, None, "3")]
    assert by_day(rain_daily(frame(spark, "rain_log", rows)), "rain_mm") == {D(1998, 3, 5): (2.0,)}


def test_rain_conflicting_amounts_fail(spark):
    rows = [rain(1, "5/3/1998", "2"), rain(1, "05/03/1998", "3")]
    with pytest.raises(PySparkException, match="conflicting"):
        rain_daily(frame(spark, "rain_log", rows)).collect()


def test_rain_unreadable_day_fails(spark):
    with pytest.raises(PySparkException, match="unreadable day_text"):
        rain_daily(frame(spark, "rain_log", [rain(1, "31/4/2001", "1")])).collect()


def test_next_day_label_corrected_and_literal(spark):
    rows = [rain(1, "1/1/2020", "0"), rain(1, "2/1/2020", "5"), rain(1, "4/1/2020", "0"), rain(1, "5/1/2020", "5"),
            rain(2, "1/1/2020", "5")]
    log = frame(spark, "rain_log", rows)
    corrected = {(r["station_id"], r["day"]): r["rain_tomorrow"] for r in rain_features(log).collect()}
    literal = {(r["station_id"], r["day"]): r["rain_tomorrow"] for r in rain_features(log, semantics="literal").collect()}
    assert corrected == {(1, D(2020, 1, 1)): 1, (1, D(2020, 1, 4)): 1}
    assert literal == {(1, D(2020, 1, 1)): 1, (1, D(2020, 1, 2)): 0, (1, D(2020, 1, 4)): 1}


def test_temperature_mean_fill_only_when_corrected(spark):
    rows = [(1, "1/1/2020", "20", "10"), (1, "2/1/2020", "30", "14"), (1, "3/1/2020", None, "9"),
            (1, "31/4/2020", "25", "15")]
    log = frame(spark, "temp_log", rows)
    corrected = by_day(temperature_daily(log), "tmax", "tmean", "temp_band")
    literal = by_day(temperature_daily(log, semantics="literal"), "tmax", "tmean", "temp_band")
    assert corrected[D(2020, 1, 3)] == (25.0, 17.0, "Templado")
    assert literal[D(2020, 1, 3)] == (None, None, "Alta")
    assert len(corrected) == 3


def test_range_bands_put_cut_values_up(spark):
    df = spark.createDataFrame([(1, D(2020, 1, i + 1), v) for i, v in enumerate([0.0, 10.0, 20.0, 30.0])] +
                               [(2, D(2020, 1, 1), 5.0), (2, D(2020, 1, 2), 5.0), (2, D(2020, 1, 3), None)],
                               "station_id long, day date, v double")
    got = {(r["station_id"], r["day"].day): r["band"] for r in band_by_range(df, "v", "band", ["station_id"]).collect()}
    assert [got[(1, d)] for d in (1, 2, 3, 4)] == ["Baja", "Media", "Alta", "Alta"]
    assert [got[(2, d)] for d in (1, 2, 3)] == ["Alta", "Alta", None]


def test_wind_variants_disagree_as_documented(spark):
    day = [wind(1, "1/1/2020 0:00", d) for d in ("180", "180", "350", "0", "10")]
    vrb = [wind(1, "2/1/2020 0:00", d) for d in ("VRB", "VRB", "90")]
    ties = [wind(1, "3/1/2020 0:00", d) for d in ("90", "100")]
    log = frame(spark, "wind_log", day + vrb + ties)
    script = by_day(wind_daily(log), "wind_mode", "wind_sector")
    notebook = by_day(wind_features(log), "wind_sector")
    assert script[D(2020, 1, 1)] == ("180", "S") and notebook[D(2020, 1, 1)] == ("N",)
    assert D(2020, 1, 2) not in script and notebook[D(2020, 1, 2)] == ("E",)
    assert script[D(2020, 1, 3)] == ("100", "E") and notebook[D(2020, 1, 3)] == ("E",)
    assert by_day(wind_rejects(log), "wind_mode", "reason") == {D(2020, 1, 2): ("VRB", "wind_deg")}


def test_wind_day_without_directions_is_rejected_by_wind_mode(spark):
    log = frame(spark, "wind_log", [wind(1, "1/1/2020 3:00", "NA"), wind(1, "1/1/2020 4:00", None)])
    assert by_day(wind_rejects(log), "wind_mode", "reason") == {D(2020, 1, 1): (None, "wind_mode")}
    assert by_day(wind_features(log), "wind_sector") == {D(2020, 1, 1): (None,)}


def test_thunder_variants(spark):
    log = frame(spark, "phenomena_log", [phen(1, "1/2/2020", "10"), phen(1, "1/2/2020 15:00", " 17"),
                                         phen(1, "2-2-2020 10:00", "17.0"), phen(1, "3/2/2020", "1 7")])
    assert by_day(thunder_daily(log), "thunder") == {D(2020, 2, 1): (1,), D(2020, 2, 2): (1,), D(2020, 2, 3): (0,)}
    assert by_day(thunder_daily(log, semantics="literal"), "thunder") == {D(2020, 2, 1): (0,), D(2020, 2, 3): (0,)}


def test_humid_day_majority_rounds_half_to_even(spark):
    rows = [("w.xlsx", "HR", 2, 3, 1, dt.datetime(2020, 1, 1, h), v, v) for h, v in ((1, 60.0), (2, 59.0))]
    rows += [("w.xlsx", "HR", 2, 10 + h, 1, dt.datetime(2020, 1, 2, h), v, v)
             for h, v in ((1, 60.0), (2, 60.0), (3, 59.0))]
    rows += [("w.xlsx", "Notas", 1, 3, 1, dt.datetime(2020, 1, 3, 1), 99.0, 99.0)]
    readings = twin.workbook_readings(frame(spark, "twin_humidity", rows))
    got = by_day(twin.humid_days(readings, "someone", D(2024, 5, 1)), "humid_1", "run_date")
    assert got == {D(2020, 1, 1): (0, D(2024, 5, 1)), D(2020, 1, 2): (1, D(2024, 5, 1))}


def test_workbook_sheet_choice(spark):
    rows = [("a.xlsx", "Notas", 1, 3, 1, None, 1.0, 1.0), ("a.xlsx", "HR", 3, 3, 1, None, 2.0, 2.0),
            ("a.xlsx", "Datos", 2, 3, 1, None, 3.0, 3.0),
            ("b.xlsx", "hr ", 1, 3, 1, None, 4.0, 4.0), ("b.xlsx", "Datos", 2, 3, 1, None, 5.0, 5.0)]
    got = sorted((r["workbook"], r["humidity_1"]) for r in twin.workbook_readings(frame(spark, "twin_humidity", rows)).collect())
    assert got == [("a.xlsx", 2.0), ("b.xlsx", 5.0)]
    with pytest.raises(PySparkException, match="readings sheet"):
        twin.workbook_readings(frame(spark, "twin_humidity", [("c.xlsx", "Hr", 1, 3, 1, None, 1.0, 1.0)])).collect()


def test_alignment_and_training_loss(spark):
    f = feeds(spark,
              rain_log=[rain(1, f"{d}/1/2020", "0") for d in (1, 2, 3, 4)],
              phenomena_log=[phen(1, f"{d}/1/2020", "17") for d in (2, 3, 4, 5)])
    table = feat.feature_table(f)
    assert table.count() == 5
    loss = {r["station_id"]: (r["aligned_rows"], r["complete_rows"], r["loss_text"])
            for r in feat.training_loss(table).collect()}
    assert loss[1] == (5, 0, "100.00%") and loss[None] == (5, 0, "100.00%")


def test_calendar_coverage_and_gaps(spark):
    days = spark.createDataFrame([("rain", 1, D(2020, 1, d)) for d in (1, 2, 4, 5, 9)], "feed string, station_id long, day date")
    cov = quality.calendar_coverage(days).collect()[0]
    assert (cov["span_days"], cov["present_days"], cov["missing_days"]) == (9, 5, 4)
    gaps = sorted((r["gap_start"], r["gap_end"], r["gap_days"]) for r in quality.calendar_gaps(days).collect())
    assert gaps == [(D(2020, 1, 3), D(2020, 1, 3), 1), (D(2020, 1, 6), D(2020, 1, 8), 3)]


def test_missing_feed_is_named(spark, tmp_path):
    with pytest.raises(FeedError, match="temp_log"):
        load_feed(spark, str(tmp_path), "temp_log")


def test_feature_imputation_keeps_present_values_and_label(spark):
    table = spark.createDataFrame(
        [(1, D(2020, 1, d), r, "Alta", None, w, 0, None, None, lbl) for d, r, w, lbl in
         ((1, 1, "N", 1), (2, None, "E", None), (3, 0, "E", 0), (4, 0, None, 1))],
        "station_id long, day date, rainy int, temp_band string, humidity_band string, wind_sector string, "
        "thunder int, season string, lunar_phase string, rain_tomorrow int")
    got = {r["day"].day: r for r in feat.feature_table_imputed(table).collect()}
    assert got[2]["rainy"] == 0 and got[4]["wind_sector"] == "E" and got[1]["wind_sector"] == "N"
    assert got[2]["rain_tomorrow"] is None and got[1]["humidity_band"] is None


def test_whole_feed_as_one_station_matches_single_station(spark):
    from stationframe.plans.temperature import temperature_features
    rows = [(7, "1/1/2020", "30", "10"), (7, "2/1/2020", None, "12"), (7, "3/1/2020", "20", "0")]
    log = frame(spark, "temp_log", rows)
    cols = ["day", "tmax", "tmin", "tmean", "temp_band"]
    per_station = sorted(tuple(r[c] for c in cols) for r in temperature_features(log).collect())
    whole = sorted(tuple(r[c] for c in cols) for r in temperature_features(log, []).collect())
    assert whole == per_station
    table = feat.feature_table(feeds(spark, temp_log=rows))
    imputed_whole = feat.feature_table_imputed(table.drop("station_id"), [])
    imputed = feat.feature_table_imputed(table).drop("station_id")
    assert sorted(map(tuple, imputed_whole.collect())) == sorted(map(tuple, imputed.collect()))


def test_station_year_summary_counts_each_table(spark):
    from stationframe.plans.summary import station_year_summary
    given = feeds(
        spark,
        # 2020: two rain days in a row (the first is labelled), a lone rain day on 31/12 without a next day.
        rain_log=[rain(1, "1/1/2020", "3"), rain(1, "2/1/2020", "0"), rain(1, "31/12/2020", "5")],
        temp_log=[(1, "1/1/2020", "20", "10"), (1, "2/1/2020", None, "12")],
        # 2021 has thunder reports but no rain.
        phenomena_log=[phen(1, "1/1/2020 10:00", "17"), phen(1, "5/6/2021", "17"), phen(1, "6/6/2021", "3")],
    )
    got = {r["year"]: r.asDict() for r in station_year_summary(given).collect()}
    y20, y21 = got[2020], got[2021]
    assert (y20["rain_days"], y20["rainy_days"], y20["phenomena_days"], y20["thunder_days"]) == (3, 2, 1, 1)
    assert y20["rainy_share"] == pytest.approx(2 / 3)
    assert y20["mean_tmean"] == pytest.approx(((20 + 10) / 2 + (20 + 12) / 2) / 2)
    # Aligned days: 1/1 (rain, temperature, thunder) and 2/1 (temperature); 31/12 has no label, so it is not aligned.
    assert (y20["aligned_days"], y20["complete_days"]) == (2, 0)
    assert (y21["rain_days"], y21["rainy_days"], y21["rainy_share"]) == (0, 0, None)
    assert (y21["phenomena_days"], y21["thunder_days"], y21["aligned_days"]) == (2, 1, 2)


def test_semantics_diff_from_feeds_matches_table_comparison(spark, sf0001):
    from stationframe.sources.feeds import DAILY_FEEDS, load_feeds
    given = load_feeds(spark, sf0001, DAILY_FEEDS)
    by_tables = feat.semantics_diff(feat.feature_table(given), feat.feature_table(given, semantics="literal"))
    assert sorted(map(tuple, feat.feature_semantics_diff(given).collect())) == sorted(map(tuple, by_tables.collect()))


def test_daily_tables_are_aggregated_by_hash(spark):
    empty = feeds(spark)
    for df in (feat.feature_table(empty), wind_features(empty["wind_log"])):
        plan = df._jdf.queryExecution().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_station_windows_are_spread_over_many_tasks(spark):
    """Few rows of many stations stay in as many partitions as shuffles have, so that no task sorts a large part."""
    f = feeds(spark, rain_log=[rain(k, f"{d}/1/2020", "2") for k in range(40) for d in (1, 2)],
              temp_log=[(k, "1/1/2020", "20", "10") for k in range(40)],
              humidity_log=[sub_daily(k, "1/1/2020 8:00", "40") for k in range(40)])
    for days in (humidity_features(f["humidity_log"]), temperature_features(f["temp_log"]),
                 rain_features(f["rain_log"], semantics=feat.LITERAL)):
        used = {r[0] for r in days.select(F.spark_partition_id(), "*").collect()}
        assert len(used) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_days_are_grouped_after_the_shuffle(spark, capsys):
    """A task that groups the rows it reads would hold nearly every day of its part of the feed."""
    f = feeds(spark, rain_log=[rain(1, "1/1/2020", "5")], wind_log=[wind(1, "1/1/2020 8:00", "40")])
    for days in (rain_daily(f["rain_log"]), wind_features(f["wind_log"])):
        capsys.readouterr()
        days.explain()
        above, below = capsys.readouterr().out.split("Exchange", 1)
        assert "Aggregate" in above and "Aggregate" not in below
        assert days.count() == 1


def test_alignment_deals_rows_out_before_it_aggregates(spark, capsys):
    """Before the shuffle a task holds days of one table only, which are unique already."""
    one, two = (spark.createDataFrame([(1, D(2020, 1, 1), 5)], f"station_id long, day date, {c} int") for c in "ab")
    aligned = align_daily([one, two], ["station_id"], ["a", "b"])
    capsys.readouterr()
    aligned.explain()
    above, below = capsys.readouterr().out.split("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below
    assert aligned.collect() == [(1, D(2020, 1, 1), 5, 5)]
