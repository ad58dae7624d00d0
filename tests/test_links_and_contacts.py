"""Linked groups and next events against plain versions, on rows made up for the tests."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

import fixtures as fx
from wayline.operators.asof import next_event
from wayline.operators.components import linked_groups
from wayline.plans.flags import both_words_checked
from wayline.plans.identity import vehicle_identity_groups
from wayline.plans.telemetry import on_timeline, telemetry_load, with_flag_words
from wayline.plans.timeline import online_vehicles_peak


def plain_groups(pairs):
    root = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_long_chains_and_busy_members(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(120)]
    random.Random(1).shuffle(chain)
    star = [("hub", f"s{i}") for i in range(500)] + [("s7", "zz"), ("zz", "é"), ("é", "É")]
    pairs = chain + star + [("alone", "alone"), ("b", "a"), ("a", "b")]
    links = spark.createDataFrame([*pairs, (None, "x"), ("y", None)], "a string, b string")
    got = [tuple(r) for r in linked_groups(links).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == plain_groups(pairs)
    assert linked_groups(links.limit(0)).count() == 0


def line(plate, device, time="2024-03-01 00:00:00", color="1"):
    return f"{plate},{color},{device},,,,,{time},,,,,,,,,0,0"


def feed(spark, lines):
    rows = [("/landing/20240302/gw/a.data", i, dt.datetime(2024, 3, 2), x) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_path string, line_no long, landed_at timestamp_ntz, line string")


def test_vehicles_that_share_terminals(spark):
    lines = [line("A", "d1"), line("B", "d1"), line("B", "d2"), line("C", "d2"), line("C", "d2"), line("", "d2"), line("0", "d3"), line("D", "d3"), line("E", ""), line("A", "d9", color="2")]
    got = {tuple(r) for r in vehicle_identity_groups(feed(spark, lines)).collect()}
    assert got == {("A_1", "A_1", 3, 2), ("B_1", "A_1", 3, 2), ("C_1", "A_1", 3, 2), ("D_1", "D_1", 1, 1), ("A_2", "A_2", 1, 1)}


def test_next_event_of_busy_and_silent_keys(spark):
    draw = random.Random(2)
    keys = ["busy"] * 8 + ["b", "c", None]
    rows = [(draw.choice(keys), draw.randrange(500), i) for i in range(300)] + [("silent", 5, 999)]
    events = [(draw.choice(keys), draw.randrange(500), draw.randrange(9)) for i in range(120)]
    events += events[:20]
    asked, known = spark.createDataFrame(rows, "k string, t long, next long"), spark.createDataFrame(events, "k string, s long, id long")
    got = next_event(asked.withColumnRenamed("next", "n"), known, "k", "t", "s", F.floor(F.col("_time") / 7), "id").collect()
    assert len(got) == len(rows)
    for row in got:
        following = [(s, i) for k, s, i in events if k is not None and k == row.k and s >= row.t]
        assert (row.next and tuple(row.next)) == min(following, default=None)


def test_online_at_midnight_and_at_once(spark):
    reports = {
        "A": ["2024-03-01 23:55:00", "2024-03-02 00:00:00", "2024-03-02 00:05:00"],
        "B": ["2024-03-01 23:58:00", "2024-03-01 23:58:00", "2024-03-02 00:04:00"],
        "C": ["2024-03-01 10:00:00", "2024-03-03 23:59:59"],
    }
    got = {r.day.day: (r.peak_vehicles, r.peak_time, r.online_seconds) for r in online_vehicles_peak(feed(spark, [line(p, "d", t) for p, ts in reports.items() for t in ts])).collect()}
    assert got == {
        1: (2, dt.datetime(2024, 3, 1, 23, 58), 1 + 300 + 120),
        2: (2, dt.datetime(2024, 3, 2), 301 + 241),
        3: (1, dt.datetime(2024, 3, 3, 23, 59, 59), 1),
    }


def test_alarm_timeline_is_short_enough_for_the_jvm_to_compile(spark, capsys, tmp_path):
    fx.feed_df(spark, fx.FEED_LINES).write.parquet(f"{tmp_path}/feed")
    records = telemetry_load(spark.read.parquet(f"{tmp_path}/feed"))
    on_timeline(both_words_checked(with_flag_words(records))).drop("day", "slot", "minute_of_day").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    # HotSpot only interprets longer methods.
    assert sizes
    assert max(sizes) < 8000
