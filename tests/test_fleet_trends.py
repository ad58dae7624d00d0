"""Durations, precursors, gaps, retention, tiles and trends on rows made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from math import log

import pytest

from wayline.plans.coverage import missing_feed_files, vehicle_retention
from wayline.plans.states import alarm_precursors, status_bit_durations
from wayline.plans.tiles import fleet_map_tiles
from wayline.plans.words import trending_words

SCHEMA = "feed_path string, line_no long, landed_at timestamp_ntz, line string"
DAY = dt.datetime(2024, 3, 1)


def line(plate, time=DAY, status=0, alarm=0, place=","):
    return f"{plate},1,dev,{place},,,{time},,,,,,,,,{status},{alarm}"


def feed(spark, lines, path="/landing/20240302/gw/a.data", landed=DAY):
    return spark.createDataFrame([(path, i, landed, x) for i, x in enumerate(lines)], SCHEMA)


def test_bits_stay_on_across_midnight_but_not_offline(spark):
    late = DAY + dt.timedelta(hours=23, minutes=58)
    # Two words in one second: only the last holds.
    reports = [(0, 1), (0, 2), (300, 3), (400, 1), (1001, 1), (1002, 0)]
    got = status_bit_durations(feed(spark, [line("A", late + dt.timedelta(seconds=s), w) for s, w in reports])).collect()
    assert {(r.day.day, r.bit_index, r.seconds_on, r.online_seconds) for r in got} == {(1, 1, 120, 120), (2, 0, 101, 281), (2, 1, 280, 281)}


def test_alarms_that_announce_others(spark):
    draw = random.Random(4)
    lines, onsets = [], []
    for plate in "AAAAB":
        start, before = DAY + dt.timedelta(days=draw.randrange(99)), 0
        for step in sorted(draw.sample(range(20000), 60)):
            word = draw.choice([0, 0, 1, 2, 5, 1 << 31])
            lines.append(line(f"{plate}{start:%j}", start + dt.timedelta(seconds=step), alarm=word))
            onsets += [(f"{plate}{start:%j}", step, b) for b in range(32) if word & ~before & 1 << b]
            before = word
    total = Counter(b for _, _, b in onsets)
    followed = Counter()
    for plate, step, a in onsets:
        followed.update((a, b) for b in {b for p, s, b in onsets if p == plate and step < s <= step + 1800} - {a})
    got = {(r.bit_a, r.bit_b): r for r in alarm_precursors(feed(spark, lines)).collect()}
    assert {k: (r.onsets, r.followed) for k, r in got.items()} == {(a, b): (total[a], n) for (a, b), n in followed.items()}
    for (_, b), r in got.items():
        usual = sum(n for (_, other), n in followed.items() if other == b) / (len(onsets) - total[b])
        assert r.usual_share == pytest.approx(usual) and r.lift == pytest.approx(r.share / usual)
    assert alarm_precursors(feed(spark, lines).limit(0)).count() == 0


def test_files_that_never_landed(spark):
    days = {"gw/a": (1, 2, 5), "gw/b": (3, 6), "x/a": (6,), "y/a": (4,)}
    paths = [f"/landing/2024030{d}/{pair}.data" for pair, ds in days.items() for d in ds] + ["/landing/20240399/gw/a.data", "/other/20240309/gw/a.data", "/landing/20240309/a.data"]
    rows = spark.createDataFrame([(p, i, DAY, "") for p in paths for i in (1, 2)], SCHEMA)
    got = {(r.gateway, r.region, r.first_missing.day, r.last_missing.day, r.missing_files, r.ongoing) for r in missing_feed_files(rows).collect()}
    assert got == {("gw", "a", 3, 4, 2, False), ("gw", "a", 6, 6, 1, True), ("gw", "b", 4, 5, 2, False), ("y", "a", 5, 6, 2, True)}
    assert missing_feed_files(rows.limit(0)).count() == 0


def test_vehicles_that_stay(spark):
    seen = {"A": (0, 0, 2), "B": (0, 3), "C": (2,)}
    rows = spark.createDataFrame([("f", i, DAY + dt.timedelta(days=d), line(p)) for p, ds in seen.items() for i, d in enumerate(ds)] + [("f", 9, DAY + dt.timedelta(days=9), "short")], SCHEMA)
    got = {(r.cohort.day, r.days_after): (r.cohort_vehicles, r.active_vehicles, r.share) for r in vehicle_retention(rows).collect()}
    assert got == {(1, 0): (2, 2, 1), (1, 1): (2, 0, 0), (1, 2): (2, 1, 0.5), (1, 3): (2, 1, 0.5), (3, 0): (1, 1, 1), (3, 1): (1, 0, 0)}


def test_tiles_add_up_over_zooms(spark):
    places = ["0,0", "-180,85.05", "179.99,-85.05", "13.4,52.5", "13.4,52.5", "180,0", "1e1,5", "5.,5", " 5,5", "0,86", ","]
    lines = [line(f"P{i % 4}", place=p) for i, p in enumerate(places)]
    tiles = {(r.zoom, r.x, r.y): (r.record_count, r.vehicle_count) for r in fleet_map_tiles(feed(spark, lines)).collect()}
    assert tiles[0, 0, 0] == (5, 4)
    assert tiles[1, 1, 1] == (2, 2) and tiles[1, 0, 0] == (1, 1) and tiles[10, 550, 335] == (2, 2)
    for zoom in range(10):
        parents = defaultdict(int)
        for (z, x, y), (n, _) in tiles.items():
            if z == zoom + 1:
                parents[zoom, x // 2, y // 2] += n
        assert parents == {k: n for k, (n, _) in tiles.items() if k[0] == zoom}


def test_words_that_rise(spark):
    first, second = [f"road {i}" for i in range(20)], ["jam jam road"] * 5 + ["road", None, ""]
    bodies = [(DAY, b) for b in first] + [(DAY + dt.timedelta(days=1), b) for b in second]
    rows = [(i, t, None, None, b) for i, (t, b) in enumerate(bodies)]
    notes = spark.createDataFrame(rows + rows[-8:], "note_id long, sent_at timestamp_ntz, plate string, channel string, body string")
    (found,) = trending_words(notes).collect()
    assert (found.date.day, found.word, found.notes, found.notes_before) == (2, "jam", 5, 0)
    # 5 of 8 messages after 0 of 20, against 5 of 28.
    assert found.score == pytest.approx(2 * (5 * log(5 / 8) + 3 * log(3 / 8) - 5 * log(5 / 28) - 23 * log(23 / 28)))


def test_map_tiles_repeat_no_rows_of_vehicles(spark):
    plan = fleet_map_tiles(feed(spark, []))._jdf.queryExecution().analyzed().toString()
    wider, smallest = plan.split("Generate explode")
    assert "vehicle_key" in smallest
    assert "vehicle_key" not in wider


def test_map_tiles_count_each_vehicle_once_at_every_zoom(spark):
    rng = random.Random(5)
    places = [(rng.randrange(6), rng.choice([-179.9, -60.2, 0.0, 0.3, 0.31, 100.5, 179.99]), rng.choice([-85.0, -0.2, 0.0, 40.1, 40.4, 85.05])) for _ in range(300)]
    lines = [line(f"P{v}", place=f"{x},{y}", alarm=1) for v, x, y in places]
    want = {}
    for v, x, y in places:
        angle = math.radians(y)
        for z in range(11):
            tile = (z, math.floor(2**z * (x + 180) / 360), math.floor(2**z * (1 - math.log(math.tan(angle) + 1 / math.cos(angle)) / math.pi) / 2))
            want.setdefault(tile, []).append(v)
    got = {(r.zoom, r.x, r.y): (r.record_count, r.vehicle_count) for r in fleet_map_tiles(feed(spark, lines)).collect()}
    assert got == {tile: (len(vs), len(set(vs))) for tile, vs in want.items()}
