"""Learned queries on made-up fleets whose structure is known."""

import random
from collections import defaultdict

import fixtures as fx
from wayline.plans import learn

# Made-up vehicle types: each sets its own status bit and works its own hours.
TYPES = {"tanker": (3, range(0, 6)), "van": (5, range(8, 18)), "tractor": (7, range(18, 24))}


def _fleet(spark, vehicles=150, seed=1):
    rng = random.Random(seed)
    feed, catalog, kinds = [], [], {}
    for i in range(vehicles):
        kind = list(TYPES)[i % 3]
        bit, hours = TYPES[kind]
        plate = f"T{i:04d}"
        kinds[plate] = kind
        catalog.append(f"{plate},1,{kind}")
        for _ in range(25):
            status = (1 << bit) | (1 << rng.randrange(0, 3))
            day, hour, minute = rng.randrange(1, 10), rng.choice(list(hours)), rng.randrange(60)
            feed.append(f"{plate},1,,,,,,2024-03-{day:02d} {hour:02d}:{minute:02d}:00,,,,,,,,,{status},0")
    numbered = spark.createDataFrame([(i + 1, c) for i, c in enumerate(catalog)], "line_no long, line string")
    return fx.feed_df(spark, feed), numbered, kinds


def test_classifier_held_out_accuracy(spark):
    feed, catalog, _ = _fleet(spark)
    # Catalog lines are numbered 1..150, so every fifth vehicle is held out.
    rows = learn.vehicle_type_classifier(feed, catalog).collect()
    assert len(rows) == 150
    test = [r for r in rows if r.in_test]
    train_labels = {r.label for r in rows if not r.in_test}
    assert len(test) == 30
    assert all(r.predicted_type in train_labels for r in rows)
    assert sum(r.predicted_type == r.label for r in test) / len(test) >= 0.9


def test_clusters_keep_day_and_night_vehicles_apart(spark):
    feed, _, kinds = _fleet(spark, vehicles=60)
    rows = learn.vehicle_profile_clusters(feed, k=3).collect()
    members = defaultdict(set)
    for r in rows:
        members[r.cluster].add(kinds[r.vehicle_key.split("_")[0]])
    assert len(rows) == 60
    assert all(len(kinds_in) == 1 for kinds_in in members.values())


def test_forecast_not_worse_than_yesterday(spark):
    rng = random.Random(4)
    lines = []
    for day in range(1, 15):
        for slot in range(0, 289, 7):
            hour, minute = divmod(slot * 5, 60)
            for v in range(rng.randrange(2, 7)):
                lines.append(f"V{v},1,,,,,,2024-03-{day:02d} {hour:02d}:{minute:02d}:00,,,,,,,,,1,0")
    feed, catalog = fx.feed_df(spark, lines), fx.catalog_df(spark, ["V0,1,van"])
    rows = learn.slot_activity_forecast(feed, catalog).collect()
    assert len(rows) == 289 * 2
    assert all(r.forecast >= 0 for r in rows)
    yesterday = defaultdict(int)
    for line in lines:
        if "2024-03-13" in line:
            hour, minute = map(int, line.split(",")[7].split(" ")[1].split(":")[:2])
            yesterday[((hour * 60 + minute + 1) // 5, "van" if line.startswith("V0,") else "null")] += 1
    mae = sum(abs(r.forecast - r.actual) for r in rows) / len(rows)
    naive = sum(abs(yesterday[(r.slot, r.vehicle_type)] - r.actual) for r in rows) / len(rows)
    assert mae <= naive
