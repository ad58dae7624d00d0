"""Feed quality, catalog and note queries on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

import fixtures as fx
from wayline.plans import activity, catalog, quality, words

FIRST = "/landing/20160527/gw-a/410000.data"
SECOND = "/landing/20160527/gw-a/420000.data"
THIRD = "/landing/20160528/gw-b/410000.data"


def _line(plate, time):
    return f"{plate},1,,,,,,{time},,,,,,,,,0,0"


@pytest.fixture(scope="module")
def feed(spark):
    """Three landed files; the third resends the first line of the first file a day later."""
    resent = _line("A1", "2016-05-26 10:00:00")
    first = [resent, resent, _line("B2", "not-a-time"), "", "short,line", _line("A1", "2016-05-27 00:10:00")]
    return (
        fx.feed_df(spark, first, FIRST)
        .union(fx.feed_df(spark, [_line("B2", "2016-05-27 01:00:00")], SECOND))
        .union(fx.feed_df(spark, [resent], THIRD, dt.datetime(2016, 5, 28, 0, 30)))
    )


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_file_quality_counts_copies_within_a_file_only(feed):
    got = _rows(quality.feed_file_quality(feed), "feed_path", "line_count", "accepted", "rejected", "blank_lines", "invalid_time", "repeated_lines")
    assert got == [(FIRST, 6, 4, 2, 1, 1, 1), (SECOND, 1, 1, 0, 0, 0, 0), (THIRD, 1, 1, 0, 0, 0, 0)]


def test_gateway_health(feed):
    got = _rows(quality.gateway_health(feed), "landing_day", "gateway", "files", "lines", "rejected", "invalid_time", "late_records")
    assert got == [(dt.date(2016, 5, 27), "gw-a", 2, 7, 2, 1, 2), (dt.date(2016, 5, 28), "gw-b", 1, 1, 0, 0, 1)]


def test_late_reports(feed):
    got = _rows(quality.late_reports(feed), "feed_path", "line_no", "late_days", "late_minutes")
    assert got == [(FIRST, 1, 1, 870), (FIRST, 2, 1, 870), (THIRD, 1, 2, 2310)]


def test_resent_lines_count_at_their_first_arrival(feed):
    got = _rows(quality.telemetry_dedup(feed), "feed_path", "line_no", "copies")
    assert got == [(FIRST, 1, 3), (FIRST, 3, 1), (FIRST, 6, 1), (SECOND, 1, 1)]


def test_first_and_last_seen_leave_out_unreadable_times(feed):
    got = _rows(quality.vehicle_first_last_seen(feed), "vehicle_key", "first_seen", "last_seen", "days_seen", "record_count")
    only = dt.datetime(2016, 5, 27, 1)
    assert got == [("A1_1", dt.datetime(2016, 5, 26, 10), dt.datetime(2016, 5, 27, 0, 10), 2, 4), ("B2_1", only, only, 1, 1)]


def test_type_census_follows_the_last_catalog_line(spark, feed):
    listed = fx.catalog_df(spark, ["A1,1,bus", "B2,1,bus", "C3,1,van", "B2,1,taxi"])
    got = _rows(activity.vehicle_type_census(feed, listed), "vehicle_type", "listed_vehicles", "reporting_vehicles", "record_count")
    assert got == [("bus", 1, 1, 4), ("taxi", 1, 1, 2), ("van", 1, 0, 0)]


def test_catalog_history_starts_a_version_at_each_change(spark):
    lines = ["A,1,bus", "A,1,bus", "A,1,taxi", "B,1,van", "A,1,bus", "A,1"]
    got = catalog.catalog_history(fx.catalog_df(spark, lines)).orderBy("vehicle_key", "version").collect()
    assert [tuple(r) for r in got] == [
        ("A_1", 1, "bus", 10, 30, False),
        ("A_1", 2, "taxi", 30, 50, False),
        ("A_1", 3, "bus", 50, None, True),
        ("B_1", 1, "van", 40, None, True),
    ]


def test_plate_mentions_are_whole_words(spark, feed):
    sent = dt.datetime(2016, 5, 26, 8)
    about_a1 = (1, sent, "A1", "app", "A1 and A1, then B2 A1")
    notes = [about_a1, about_a1, (2, sent, None, "app", "C3 a1 B2."), (3, sent, None, "sms", "B2"), (4, sent, "B2", "sms", None)]
    df = spark.createDataFrame(notes, "note_id long, sent_at timestamp_ntz, plate string, channel string, body string")
    got = _rows(words.note_plate_mentions(df, feed), "note_id", "mentioned_plate", "mentions", "about_same")
    assert got == [(1, "A1", 2, True), (1, "B2", 1, False), (3, "B2", 1, False)]
