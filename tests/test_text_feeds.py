"""Delivered text files: every text comes back as it was sent, and the jobs run on them."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from stationframe import jobs
from stationframe.sources.feeds import DAILY_FEEDS, FEED_COLUMNS, FeedError
from stationframe.sources.text_feeds import READINGS, import_text_feeds, read_text_feed, text_feeds

# Texts made up for the test, each a trial for a reader of separated text.
ODD_TEXTS = ["a;b", 'say "17"', '"', '""', '";"', "back\\slash", "\\", '\\"', "two\nlines", "\r\n both \r", "  outer \t", "Ñandú é",
             "#no comment", "-", "na", "NAN", " NA", "'single'", "x" * 50_000, "\nends\n", "a\n\n\nb", ",", "\x0b\x0c"]
MISSING = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]
WHEN = dt.datetime(2020, 2, 29, 23, 59, 59, 123456)


def write(path, columns, rows):
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, delimiter=";", lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow(f"Columna {k}" for k in range(len(columns)))
        writer.writerows(rows)


def delivered(folder):
    """One row per text and feed; the file has a column more than the feed."""
    fill = {"station_id": "7", "received_at": str(WHEN)}
    for feed in DAILY_FEEDS:
        columns = FEED_COLUMNS[feed]
        write(folder / f"{feed}.csv", [*columns, "more"], [[*(fill.get(c, text) for c in columns), "x"] for text in ODD_TEXTS + MISSING])


def test_texts_come_back_unchanged(spark, tmp_path):
    delivered(tmp_path)
    rows = text_feeds(spark, str(tmp_path)).collect()
    for feed in DAILY_FEEDS:
        got = [r for r in rows if r.feed == feed]
        assert sorted(r.reading_text for r in got if r.reading_text is not None) == sorted(ODD_TEXTS)
        assert len(got) == len(ODD_TEXTS) + len(MISSING) and {r.station_id for r in got} == {7}
        assert all(r.time_text == r.reading_text for r in got)
        assert all(r.second_text == (r.reading_text if READINGS[feed][2] else None) for r in got)
        assert {r.received_at for r in got} == {WHEN if "received_at" in FEED_COLUMNS[feed] else None}


def test_a_bad_delivery_stops_with_the_name_of_its_feed(spark, tmp_path):
    delivered(tmp_path)
    with pytest.raises(FeedError, match="'wind_log': has 3 columns"):
        write(tmp_path / "wind_log.csv", "abc", [["1", "2", "3"]])
        text_feeds(spark, str(tmp_path))
    (tmp_path / "wind_log.csv").rename(tmp_path / "late.csv")
    with pytest.raises(FeedError, match="'wind_log': cannot be read"):
        import_text_feeds(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_an_empty_feed_has_no_rows(spark, tmp_path):
    write(tmp_path / "rain_log.csv", FEED_COLUMNS["rain_log"], [])
    assert read_text_feed(spark, str(tmp_path), "rain_log").count() == 0


def test_jobs_run_on_imported_deliveries(spark, tmp_path):
    day = [f"{k}/1/2020" for k in range(1, 5)]
    times = [[1, f"{d} 12:00", "90", None, str(WHEN)] for d in day]
    rows = {"rain_log": [[1, "G", d, k] for k, d in enumerate(day)], "temp_log": [[1, d, 20 + k, 10] for k, d in enumerate(day)],
            "humidity_log": [[r[0], r[1], 50, r[4]] for r in times], "wind_log": times, "phenomena_log": times}
    for feed, given in rows.items():
        write(tmp_path / f"{feed}.csv", FEED_COLUMNS[feed], given)
    import_text_feeds(spark, str(tmp_path), str(tmp_path / "tables"))
    found = jobs.training_set(spark, str(tmp_path / "tables")).orderBy("day").collect()
    assert [(r.day.day, r.rainy, r.temp_band, r.wind_sector, r.rain_tomorrow) for r in found] == \
        [(1, 0, "Baja", "E", 1), (2, 1, "Media", "E", 1), (3, 1, "Alta", "E", 1)]
