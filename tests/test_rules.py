"""The jobs' rules on hand-made rows: fields, catalog, times, slots, flags, tokens."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import fixtures as fx
from wayline.plans import activity, catalog, flags, reports, telemetry, words


def test_activity_report_golden(spark):
    feed, cat = fx.feed_df(spark), fx.catalog_df(spark)
    lines = reports.activity_report_lines(feed, cat).orderBy("pos").collect()
    assert [r.line for r in lines] == fx.EXPECTED_ACTIVITY_REPORT
    assert [r.pos for r in lines] == list(range(1, len(lines) + 1))


def test_activity_empty_key_has_null_parts(spark):
    rows = {r.activity_key: r for r in activity.vehicle_activity(fx.feed_df(spark), fx.catalog_df(spark)).collect()}
    empty = rows[""]
    assert (empty.day, empty.slot, empty.vehicle_type) == (None, None, None)
    assert rows["2016-05-26_288_coach"].slot == 288
    assert rows["2016-05-26_12_null"].vehicle_type == "null"


def test_histograms_golden(spark):
    feed = fx.feed_df(spark)
    status = sorted(tuple(r) for r in flags.status_bit_histogram(feed).collect())
    alarm = sorted(tuple(r) for r in flags.alarm_bit_histogram(feed).collect())
    assert status == fx.EXPECTED_STATUS
    assert alarm == fx.EXPECTED_ALARM


def test_word_count_golden(spark):
    got = sorted(tuple(r) for r in words.word_count(fx.notes_df(spark)).collect())
    assert got == sorted(fx.EXPECTED_WORDS)


def test_note_tokens_positions(spark):
    rows = words.note_tokens(fx.notes_df(spark)).where("note_id = 1").orderBy("token_pos").collect()
    assert [(r.token_pos, r.token) for r in rows] == [(1, "the"), (2, "bus"), (3, "the"), (4, "Bus")]


def test_field_counts_and_rejects(spark):
    lines = ["a,b,c,,", "a,b,", "a,b,c,d", "", ",,,", ",b,c", "plate,color,type"]
    cat = fx.catalog_df(spark, lines)
    loaded = {r.line_no: r for r in catalog.catalog_load(cat).collect()}
    rejected = {r.line_no: r.field_count for r in catalog.catalog_rejects(cat).collect()}
    assert sorted(loaded) == [10, 60, 70]
    assert loaded[60].plate == "" and loaded[60].vehicle_key == "_b"
    assert rejected == {20: 2, 30: 4, 40: 0, 50: 0}


def test_telemetry_rejects_cover_the_rest(spark):
    feed = fx.feed_df(spark)
    loaded = {r.line_no for r in telemetry.telemetry_load(feed).collect()}
    rejected = {r.line_no: r.field_count for r in telemetry.telemetry_rejects(feed).collect()}
    assert rejected == {15: 17, 16: 2}
    assert loaded | set(rejected) == set(range(1, 17)) and not loaded & set(rejected)


def test_catalog_current_last_line_wins_and_collisions(spark):
    cur = {r.vehicle_key: r.vehicle_type for r in catalog.catalog_current(fx.catalog_df(spark)).collect()}
    assert cur["B2_1"] == "truck"
    assert cur["F_6_1"] == "tanker"
    assert cur["H8_1"] == "null"
    assert "C3_1" not in cur and "D4_1" not in cur


@pytest.mark.parametrize(
    "ts, day, minute, slot",
    [
        ("2016-05-26 00:03:59", "2016-05-26", 3, 0),
        ("2016-05-26 00:04:00", "2016-05-26", 4, 1),
        ("2016-05-26 23:59:00", "2016-05-26", 1439, 288),
        ("2016-05-26 24:10:00", "2016-05-26", 10, 2),
        ("2016-5-26 7:5:0", "2016-5-26", 425, 85),
        ("2016-05-26 01:00:00.750", "2016-05-26", 60, 12),
        (" 2016-05-26 01:00:00", "", 60, 12),
        ("2016-05-26  \t1: 2:\t3xyz", "2016-05-26", 62, 12),
        ("2016-05-26 0000000000000000000001:00:00", "2016-05-26", 60, 12),
        ("2016-05-26 2147483647:00:00", "2016-05-26", (2147483647 * 3600 % 86400) // 60, None),
        ("2016-05-26 2147483648:00:00", None, None, None),
        ("2016-05-26T10:00:00", None, None, None),
        ("2016-05-26 10:00", None, None, None),
        ("", None, None, None),
        ("NULL", None, None, None),
    ],
)
def test_report_time_reading(spark, ts, day, minute, slot):
    df = spark.createDataFrame([(ts,)], "ts_raw string")
    r = telemetry.with_report_time(df).first()
    assert r.day == day
    assert r.minute_of_day == minute
    if slot is not None:
        assert r.slot == slot
    assert r.time_valid == (day is not None)


def _typed(spark, raw):
    df = spark.createDataFrame([(raw,)], "status_raw string").withColumn("alarm_raw", F.lit("0"))
    return telemetry.with_flag_words(df, strict=False).first().status_word


@pytest.mark.parametrize(
    "raw, value",
    [
        ("0", 0), ("5", 5), ("+5", 5), ("005", 5), ("2147483647", 2147483647),
        ("2147483648", 2147483648), ("-1", 4294967295), ("-2147483648", 2147483648),
        ("4294967295", 4294967295), ("0000000000000000000000007", 7),
        ("", None), (" 5", None), ("5.0", None), ("0x10", None), ("4294967296", None),
        ("-2147483649", None), ("1e3", None), ("+", None),
    ],
)
def test_flag_word_typing(spark, raw, value):
    assert _typed(spark, raw) == value


def test_invalid_status_word_fails_strict_and_is_skipped_lenient(spark):
    bad = fx.feed_df(spark, ["P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,5.0,0", "Q,1,,,,,,2016-05-26 00:00:00,,,,,,,,,5,0"])
    with pytest.raises(PySparkException):
        flags.status_bit_histogram(bad).collect()
    lenient = sorted(tuple(r) for r in flags.status_histogram_lenient(bad).collect())
    assert lenient == [(0, 1), (2, 1)]
    quarantine = telemetry.flag_word_quarantine(bad).collect()
    assert [(r.line_no, r.bad) for r in quarantine] == [(1, "status")]


def test_short_line_flag_word_is_never_validated(spark):
    feed = fx.feed_df(spark, ["P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,oops,", "Q,1,,,,,,2016-05-26 00:00:00,,,,,,,,,-1,0"])
    hist = dict(tuple(r) for r in flags.status_bit_histogram(feed).collect())
    assert hist == {b: 1 for b in range(32)}


def test_alarm_bit_pairs_and_set_bits(spark):
    feed = fx.feed_df(spark, [
        "P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,5,7",
        "P,1,,,,,,2016-05-26 00:01:00,,,,,,,,,0,5",
        "P,1,,,,,,2016-05-26 00:02:00,,,,,,,,,3,0",
    ])
    pairs = sorted(tuple(r) for r in flags.alarm_bit_pairs(feed).collect())
    assert pairs == [(0, 1, 1), (0, 2, 2), (1, 2, 1)]
    bits = sorted((r.line_no, r.bit_index) for r in telemetry.status_set_bits(feed).collect())
    assert bits == [(1, 0), (1, 2), (3, 0), (3, 1)]


def test_jobs_reading_both_words_fail_on_either(spark):
    bad_alarm = fx.feed_df(spark, ["P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,5,x"])
    assert sorted(tuple(r) for r in flags.status_bit_histogram(bad_alarm).collect()) == [(0, 1), (2, 1)]
    for job in (flags.status_bits_by_day, flags.alarm_bit_pairs, flags.frequent_status_bitsets):
        with pytest.raises(PySparkException):
            job(bad_alarm).collect()


def test_words_and_lines_with_line_ends_are_invalid(spark):
    """Line ends at the end of a field, made up for the test."""
    from wayline.functions.fields import has_exact_fields
    from wayline.functions.flags import with_typed_word

    words = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("5\u2028",)], "raw string")
    assert [r[0] for r in with_typed_word(words, "raw", "word").select("word").collect()] == [5, None, None, None]
    lines = spark.createDataFrame([("a,b,c",), ("a,b,c,\u2028",), ("a,b,c,\x85",), ("a,b,c\n",)], "line string")
    assert [r[0] for r in lines.select(has_exact_fields(lines["line"], 3)).collect()] == [True, False, False, True]


def test_a_bad_word_fails_alarm_timelines_even_at_a_bad_time(spark):
    import fixtures as fx
    import pytest
    from wayline.plans.timeline import alarm_onsets

    feed = fx.feed_df(spark, ["P,1,,,,,,never,,,,,,,,,0,oops", "P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,0,1"])
    with pytest.raises(Exception, match="oops"):
        alarm_onsets(feed).collect()


def test_ordered_scans_keep_rows_with_null_keys(spark):
    from wayline.operators.sequence import ordered_scan

    rows = spark.createDataFrame([(None, 1), ("a", 2), (None, 3)], "k string, v int")
    got = ordered_scan(rows, ["k"], ["v"], previous=["v"], position="pos").select("v", "prev_v", "pos").collect()
    assert sorted(map(tuple, got)) == [(1, None, 1), (2, None, 1), (3, 1, 2)]
