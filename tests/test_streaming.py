"""Streaming jobs on small landed files made up for the tests."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import fixtures as fx
from wayline.functions.times import VALID_TIME_PATTERN
from wayline.plans import activity, flags, telemetry
from wayline.streaming import activity as act
from wayline.streaming import alerts, counts, ingest, lateness
from wayline.streaming.sources import feed_stream

SCHEMA = pa.schema([("feed_path", pa.string()), ("line_no", pa.int64()),
                    ("landed_at", pa.timestamp("us")), ("line", pa.string())])


class Landing:
    """A landing folder receiving feed files with increasing modification times."""

    def __init__(self):
        self.root = tempfile.mkdtemp(prefix="wayline-landing-")
        self.count = 0
        self.base = time.time() - 1000

    def land(self, path, lines, landed):
        rows = {"feed_path": [path] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                "landed_at": [landed] * len(lines), "line": lines}
        target = os.path.join(self.root, f"file-{self.count:04d}.parquet")
        pq.write_table(pa.Table.from_pydict(rows, schema=SCHEMA), target)
        os.utime(target, (self.base + self.count, self.base + self.count))
        self.count += 1


def _run(query):
    query.awaitTermination()
    if query.exception():
        raise query.exception()


LINES_A = fx.FEED_LINES[:8]
LINES_B = fx.FEED_LINES[8:]
LINES_C = ["A1,1,,,,,,2016-05-26 00:01:00,,,,,,,,,3,1", "Z9,1,,,,,,2016-05-27 00:00:00,,,,,,,,,1,0"]


def _land_all(landing, waves):
    for i, lines in enumerate(waves):
        landing.land(f"/landing/2016052{6 + i}/gw/410000.data", lines, dt.datetime(2016, 5, 27 + i))


def test_activity_stream_equals_batch_after_restart(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-stream-")
    catalog = fx.catalog_df(spark)
    state, out, ckpt = f"{tmp}/state", f"{tmp}/out", f"{tmp}/ckpt"
    _land_all(landing, [LINES_A, LINES_B])
    _run(act.start_vehicle_activity_stream(feed_stream(spark, landing.root, 1), catalog, state, out, ckpt))
    landing.land("/landing/20160528/gw/410000.data", LINES_C, dt.datetime(2016, 5, 29))
    _run(act.start_vehicle_activity_stream(feed_stream(spark, landing.root, 1), catalog, state, out, ckpt))
    _run(act.start_vehicle_activity_stream(feed_stream(spark, landing.root, 1), catalog, state, out, ckpt))
    feed = spark.read.parquet(landing.root)
    want = sorted(tuple(r) for r in activity.vehicle_activity(feed, catalog).collect())
    got = sorted(tuple(r) for r in act.read_activity(spark, out).collect())
    assert got == want


def test_status_stream_stops_on_invalid_word_before_commit(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-hist-")
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    _land_all(landing, [LINES_A])
    _run(counts.start_status_histogram_stream(feed_stream(spark, landing.root, 1), out, ckpt))
    before = sorted(tuple(r) for r in counts.read_counts(spark, out).collect())
    landing.land("/landing/20160530/gw/410000.data", ["Q,1,,,,,,2016-05-26 00:00:00,,,,,,,,,0x10,0"], dt.datetime(2016, 5, 31))
    with pytest.raises(Exception):
        _run(counts.start_status_histogram_stream(feed_stream(spark, landing.root, 1), out, ckpt))
    assert sorted(tuple(r) for r in counts.read_counts(spark, out).collect()) == before
    want = sorted(tuple(r) for r in flags.status_bit_histogram(fx.feed_df(spark, LINES_A)).collect())
    assert before == want


def test_status_counts_add_up_over_batches_without_a_state_store(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-sums-")
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    _land_all(landing, [LINES_A, LINES_B, LINES_C])
    _run(counts.start_status_histogram_stream(feed_stream(spark, landing.root, 1), out, ckpt))
    want = sorted(tuple(r) for r in flags.status_bit_histogram(spark.read.parquet(landing.root)).collect())
    assert sorted(tuple(r) for r in counts.read_counts(spark, out).collect()) == want
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1", "batch_id=2"]
    assert not os.path.exists(f"{ckpt}/state")


def _land_many_small_files(landing):
    for i in range(24):
        landing.land(f"/landing/20160526/gw-{i:02d}/410000.data", [LINES_A, LINES_B, LINES_C][i % 3], dt.datetime(2016, 5, 27))


def _batches(ckpt):
    return sorted(name for name in os.listdir(f"{ckpt}/commits") if name.isdigit())


def test_activity_takes_many_small_files_in_one_batch(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-small-")
    catalog, ckpt = fx.catalog_df(spark), f"{tmp}/ckpt"
    _land_many_small_files(landing)
    _run(act.start_vehicle_activity_stream(feed_stream(spark, landing.root), catalog, f"{tmp}/state", f"{tmp}/out", ckpt))
    want = sorted(tuple(r) for r in activity.vehicle_activity(spark.read.parquet(landing.root), catalog).collect())
    assert sorted(tuple(r) for r in act.read_activity(spark, f"{tmp}/out").collect()) == want
    assert _batches(ckpt) == ["0"]


def test_lateness_takes_many_small_files_in_one_batch(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-small-")
    catalog = fx.catalog_df(spark)
    _land_many_small_files(landing)
    found = []
    for name, max_files in (("whole", None), ("single", 5)):
        folders = [f"{tmp}/{name}-{what}" for what in ("state", "out", "ckpt")]
        _run(lateness.start_activity_with_lateness(feed_stream(spark, landing.root, max_files), catalog, *folders))
        found.append(sorted(tuple(r) for r in lateness.read_lateness(spark, folders[1]).collect()))
    assert found[0] and found[0] == found[1]
    assert _batches(f"{tmp}/whole-ckpt") == ["0"]


def test_alerts_take_many_small_files_in_one_batch(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-small-")
    _land_many_small_files(landing)
    found = []
    for name, max_files in (("whole", None), ("single", 5)):
        folders = [f"{tmp}/{name}-{what}" for what in ("state", "out", "ckpt")]
        _run(alerts.start_alarm_alerts(feed_stream(spark, landing.root, max_files), *folders))
        found.append(sorted(tuple(r) for r in alerts.read_alerts(spark, folders[1]).collect()))
    assert found[0] and found[0] == found[1]
    assert _batches(f"{tmp}/whole-ckpt") == ["0"]


def test_alarm_state_carries_across_batches(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-alerts-")
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    landing.land("/landing/20240301/gw/a.data", ["P,1,,,,,,2024-03-01 00:00:00,,,,,,,,,0,1"], dt.datetime(2024, 3, 2))
    landing.land("/landing/20240302/gw/a.data", ["P,1,,,,,,2024-03-01 00:01:00,,,,,,,,,0,3"], dt.datetime(2024, 3, 3))
    landing.land("/landing/20240303/gw/a.data", ["P,1,,,,,,2024-03-01 00:02:00,,,,,,,,,0,0",
                                                 "P,1,,,,,,2024-03-01 00:03:00,,,,,,,,,0,1"], dt.datetime(2024, 3, 4))
    _run(alerts.start_alarm_alerts(feed_stream(spark, landing.root, 1), f"{tmp}/state", out, ckpt))
    got = sorted((r.feed_path, r.line_no, r.bit_index) for r in alerts.read_alerts(spark, out).collect())
    assert got == [("/landing/20240301/gw/a.data", 1, 0), ("/landing/20240302/gw/a.data", 1, 1),
                   ("/landing/20240303/gw/a.data", 2, 0)]


def test_ingest_lands_each_file_once(spark):
    landing, tmp = Landing(), tempfile.mkdtemp(prefix="wayline-ingest-")
    tel, rej, ckpt = f"{tmp}/tel", f"{tmp}/rej", f"{tmp}/ckpt"
    _land_all(landing, [LINES_A, LINES_B])
    for _ in range(2):
        _run(ingest.start_feed_ingest(feed_stream(spark, landing.root, 1), tel, rej, ckpt))
    feed = spark.read.parquet(landing.root)
    assert ingest.read_ingested(spark, tel).count() == telemetry.telemetry_load(feed).count() == 14
    assert sorted(r.line_no for r in ingest.read_rejected(spark, rej).collect()) == [7, 8]


def test_daily_refresh_counts_files_that_land_late_or_out_of_order(spark):
    tmp = tempfile.mkdtemp(prefix="wayline-daily-")
    catalog = fx.catalog_df(spark)
    late = ["L1,1,,,,,,2016-05-26 00:01:00,,,,,,,,,3,1"]
    waves = [
        [("/landing/20160526/gw/a.data", LINES_A), ("/landing/20160528/gw/a.data", LINES_B)],
        [("/landing/20160527/gw/a.data", LINES_C)],  # a day between two finished ones
        [("/landing/20160526/gw/b.data", late)],  # a second file for a finished day
        [],
    ]
    landing = Landing()
    for wave in waves:
        for path, lines in wave:
            landing.land(path, lines, dt.datetime(2016, 5, 29))
        feed = spark.read.parquet(landing.root)
        act.refresh_by_landing_day(feed, catalog, f"{tmp}/state", f"{tmp}/out", f"{tmp}/done")
        want = sorted(tuple(r) for r in activity.vehicle_activity(feed, catalog).collect())
        assert sorted(tuple(r) for r in act.read_activity(spark, f"{tmp}/out").collect()) == want


def test_daily_refresh_passes_over_what_a_stopped_run_left(spark):
    tmp = tempfile.mkdtemp(prefix="wayline-stopped-")
    catalog, feed = fx.catalog_df(spark), fx.feed_df(spark, LINES_A)
    act.upsert_activity_batch(feed, 7, catalog, f"{tmp}/state", f"{tmp}/out")  # stopped before it was recorded
    act.refresh_by_landing_day(feed, catalog, f"{tmp}/state", f"{tmp}/out", f"{tmp}/done")
    want = sorted(tuple(r) for r in activity.vehicle_activity(feed, catalog).collect())
    assert sorted(tuple(r) for r in act.read_activity(spark, f"{tmp}/out").collect()) == want


def test_daily_refresh_merges_its_batches(spark, monkeypatch):
    tmp = tempfile.mkdtemp(prefix="wayline-merged-")
    catalog, landing = fx.catalog_df(spark), Landing()
    folders = [f"{tmp}/{name}" for name in ("state", "out", "done")]

    def refresh_after(day, lines):
        landing.land(f"/landing/201605{day}/gw/a.data", lines, dt.datetime(2016, 5, day + 1))
        feed = spark.read.parquet(landing.root)
        act.refresh_by_landing_day(feed, catalog, *folders, most_batches=2)
        want = sorted(tuple(r) for r in activity.vehicle_activity(feed, catalog).collect())
        assert sorted(tuple(r) for r in act.read_activity(spark, folders[1]).collect()) == want
        return act._finished(spark, folders[2]).select("batch_id").distinct().count()

    assert [refresh_after(20, LINES_A), refresh_after(21, LINES_B)] == [1, 2]
    with monkeypatch.context() as stopped:
        stopped.setattr(act, "merge_batches", lambda *args: None)
        assert refresh_after(22, LINES_C) == 3
    # The state now has a merged batch that does not count yet, as after a stop.
    with monkeypatch.context() as stopped:
        stopped.setattr(act, "_finish", lambda *args: None)
        act.merge_batches(spark, folders[0], folders[2])
    assert refresh_after(23, LINES_A) == 1
    assert refresh_after(24, LINES_B) == 2


def test_report_times_are_read_once_per_record(spark, capsys, tmp_path):
    fx.feed_df(spark, fx.FEED_LINES).write.parquet(f"{tmp_path}/feed")
    lateness.lateness_cells(spark.read.parquet(f"{tmp_path}/feed"), fx.catalog_df(spark)).explain("extended")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert plan.count(VALID_TIME_PATTERN) == 1
    assert "gettimestamp" not in plan
