"""Operators checked against brute force on small made-up rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

import fixtures as fx
from wayline.operators.position import with_position
from wayline.operators.sequence import ordered_scan
from wayline.operators.sketches import heavy_hitters
from wayline.plans import flags, quality, timeline


def test_ordered_scan_matches_pandas_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(500), i, rng.randrange(10)))
    df = spark.createDataFrame(rows, "k string, t long, tie long, v long")
    def rises(prev, cur):
        return F.when(prev("v").isNull() | (cur("v") > prev("v")), 1).otherwise(0)

    got = ordered_scan(df, ["k"], ["t", "tie"], previous=["v"], running=["v"], position="pos", step=("up", rises))
    assert got.select("_chunk").where("k = 'hot'").distinct().count() > 1
    pdf = pd.DataFrame(rows, columns=["k", "t", "tie", "v"]).sort_values(["k", "t", "tie"])
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    pdf["run_v"] = pdf.groupby("k")["v"].cumsum()
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    pdf["up"] = (pdf["prev_v"].isna() | (pdf["v"] > pdf["prev_v"])).astype(int)
    pdf["run_up"] = pdf.groupby("k")["up"].cumsum()
    want = {
        (r.k, r.tie): (None if pd.isna(r.prev_v) else int(r.prev_v), r.run_v, r.pos, r.run_up)
        for r in pdf.itertuples()
    }
    have = {(r.k, r.tie): (r.prev_v, r.run_v, r.pos, r.run_up) for r in got.collect()}
    assert have == want


def test_global_position(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "B", "é", "aa", ""]], "w string")
    got = [r.w for r in with_position(df, ["w"]).orderBy("pos").collect()]
    assert got == sorted(["b", "a", "B", "é", "aa", ""], key=lambda s: s.encode())


def test_sessions_split_only_on_gaps_over_ten_minutes(spark):
    times = ["00:00:00", "00:10:00", "00:20:01", "00:20:01", "23:59:59"]
    lines = [f"P,1,,,,,,2024-03-01 {t},,,,,,,,,0,0" for t in times] + ["P,1,,,,,,2024-03-02 00:00:30,,,,,,,,,0,0"]
    rows = timeline.vehicle_sessions(fx.feed_df(spark, lines)).orderBy("session_no").collect()
    assert [(r.session_no, r.records, r.duration_s) for r in rows] == [(1, 2, 600), (2, 2, 0), (3, 2, 31)]


def test_alarm_onsets_and_episodes_agree(spark):
    words = [1, 3, 3, 0, 2, 2, 1]
    lines = [f"P,1,,,,,,2024-03-01 00:0{i}:00,,,,,,,,,0,{w}" for i, w in enumerate(words)]
    feed = fx.feed_df(spark, lines)
    onsets = sorted((r.bit_index, r.line_no) for r in timeline.alarm_onsets(feed).collect())
    assert onsets == [(0, 1), (0, 7), (1, 2), (1, 5)]
    episodes = sorted((r.bit_index, r.records) for r in timeline.alarm_episodes(feed).collect())
    assert episodes == [(0, 1), (0, 3), (1, 2), (1, 2)]


def test_frequent_bitsets_match_brute_force(spark):
    rng = random.Random(5)
    words = [rng.choice([0b1011, 0b0011, 0b1110, 0b1, 0b10000, 0b1111, 0]) for _ in range(400)]
    words += [0b1 << 31] * 3 + [4294967295]
    lines = [f"P,1,,,,,,2024-03-01 00:00:00,,,,,,,,,{w},0" for w in words]
    got = {tuple(r.bits): r.record_count for r in flags.frequent_status_bitsets(fx.feed_df(spark, lines), 0.05).collect()}
    n = len(words)
    want = {}
    for size in range(1, 33):
        found = False
        for combo in itertools.combinations(range(32), size):
            mask = sum(1 << b for b in combo)
            c = sum(1 for w in words if w & mask == mask)
            if c >= 0.05 * n:
                want[combo] = c
                found = True
        if not found or size >= 5:
            break
    assert got == want


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    data = rng.choices(vocab, weights, k=60000)
    df = spark.createDataFrame([(w,) for w in data], "word string").repartition(6)
    k = 100
    est = {r.word: r.est_count for r in heavy_hitters(df, "word", k).collect()}
    true = Counter(data)
    bound = len(data) / (k + 1)
    for w, c in true.items():
        e = est.get(w, 0)
        assert e <= c and c - e <= bound


def test_alarm_episode_lengths(spark):
    # Made-up alarm words, a minute apart: bit 0 has episodes of 3, 1 and 1 records, bit 1 of 2 records.
    words = [1, 3, 3, 0, 1, 0, 1]
    lines = [f"B2,1,,,,,,2024-03-01 00:0{i}:00,,,,,,,,,0,{w}" for i, w in enumerate(words)]
    rows = timeline.alarm_episode_lengths_by_type(fx.feed_df(spark, lines), fx.catalog_df(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [("truck", 0, 3, 2, 1, 3, 3, 0, 120, 120), ("truck", 1, 1, 0, 2, 2, 2, 60, 60, 60)]


def test_report_day_completeness(spark):
    def line(plate):
        return f"{plate},1,,,,,,2024-03-01 00:00:00,,,,,,,,,0,0"

    # Made-up landings: two records on the next day, then one known and one new plate two days later.
    first = fx.feed_df(spark, [line("A"), line("A")], landed=dt.datetime(2024, 3, 2, 1))
    feed = first.union(fx.feed_df(spark, [line("A"), line("B")], "/landing/20240303/g/a.data", dt.datetime(2024, 3, 4)))
    rows = quality.report_day_completeness(feed).orderBy("landed_on").collect()
    assert [tuple(r)[1:] for r in rows] == [(dt.date(2024, 3, 2), 2, 2, 1, 0.5, 0.5), (dt.date(2024, 3, 4), 2, 4, 2, 1.0, 1.0)]
