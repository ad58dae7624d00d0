"""Merging of a stored table's files, and pseudonyms of the shared tables; all rows are made up for the tests."""

import datetime as dt
import shutil
import uuid

import pytest

from fixtures import catalog_df, feed_df, notes_df
from wayline.plans.sharing import export_shared, shared_feed
from wayline.session import checkpoint_root
from wayline.sources import stored
from wayline.sources.tables import parquet_files

SCHEMA = "feed_path string, line_no long, plate string"


@pytest.fixture
def store(spark):
    return f"{checkpoint_root(spark)}/store-{uuid.uuid4().hex}"


def land(spark, store, day, start, rows=40):
    table = spark.createDataFrame([(f"f{start}", i, f"P{i}") for i in range(rows)], SCHEMA)
    table.coalesce(1).write.mode("append").parquet(f"{store}/landed/landed_on={dt.date(2024, 3, day)}")
    return [(f"f{start}", i, f"P{i}") for i in range(rows)]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def per_date(spark, store):
    return {r.landed_on.day: (r["count"], r["sum(record_rows)"]) for r in stored.stored_files(spark, store, SCHEMA).groupBy("landed_on").agg({"*": "count", "record_rows": "sum"}).withColumnRenamed("count(1)", "count").collect()}


def test_merge_keeps_every_record_once(spark, store):
    assert rows_of(stored.read_stored(spark, store, SCHEMA)) == [] and stored.merge_small_files(spark, store, SCHEMA) == 0
    rows = [r for day, start in ((1, 0), (1, 1), (1, 1), (2, 3), (3, 4), (3, 5)) for r in land(spark, store, day, start)]
    earlier = stored.read_stored(spark, store, SCHEMA)
    assert per_date(spark, store) == {1: (3, 120), 2: (1, 40), 3: (2, 80)}
    assert stored.merge_small_files(spark, store, SCHEMA) == 2
    assert per_date(spark, store) == {1: (1, 120), 2: (1, 40), 3: (1, 80)}
    assert rows_of(earlier) == rows_of(stored.read_stored(spark, store, SCHEMA)) == sorted(rows)
    assert len(stored.replaced_files(spark, store)) == 5
    assert stored.merge_small_files(spark, store, SCHEMA) == 0
    # The next night's arrivals join an already merged date.
    rows += land(spark, store, 1, 6)
    assert stored.merge_small_files(spark, store, SCHEMA) == 1
    assert rows_of(stored.read_stored(spark, store, SCHEMA)) == sorted(rows)


def test_stopped_merge_and_arrivals_meanwhile(spark, store, monkeypatch):
    rows = land(spark, store, 1, 0) + land(spark, store, 1, 1)
    listed = stored.stored_files

    def land_after_listing(*args):
        files = listed(*args)
        rows.extend(land(spark, store, 1, 2))
        return files

    monkeypatch.setattr(stored, "stored_files", land_after_listing)
    assert stored.merge_small_files(spark, store, SCHEMA) == 1
    monkeypatch.undo()
    assert rows_of(stored.read_stored(spark, store, SCHEMA)) == sorted(rows)
    # A merge that stopped before its list was written has left files that nobody reads.
    (run,) = {f.split("/merged/")[1].split("/")[0] for f in parquet_files(spark, f"{store}/merged")}
    folder = store.removeprefix("file:")
    shutil.copytree(f"{folder}/merged/{run}", f"{folder}/merged/run=stopped")
    assert rows_of(stored.read_stored(spark, store, SCHEMA)) == sorted(rows)


def test_large_dates_keep_several_files(spark, store):
    rows = [r for start in range(8) for r in land(spark, store, 1, start, rows=3000)]
    size = stored.stored_files(spark, store, SCHEMA).agg({"bytes": "sum"}).first()[0]
    assert stored.merge_small_files(spark, store, SCHEMA, file_bytes=size // 5) == 1
    ((files, count),) = per_date(spark, store).values()
    assert 1 < files <= 3 and count == len(rows)
    assert rows_of(stored.read_stored(spark, store, SCHEMA)) == sorted(rows)


def test_pseudonyms_join_and_name_nobody(spark, store):
    secret = b"made up for the test"
    plates = ["A", "A ", "a", "", "A", "京G7"]
    lines = [f"{p},1,{'A' if i else ''},x,,z,,t,,,,,,,,,5,0,later,{p}" for i, p in enumerate(plates)] + ["A,1,short"]
    got = export_shared(feed_df(spark, lines), catalog_df(spark, ["A,1,bus", "B,1,bus", "A,1"]), notes_df(spark), secret, store).orderBy("line_no").collect()
    ids = [r.plate_id for r in got]
    assert len(got) == 6 and ids[0] == ids[4] == got[1].device_id and len(set(ids)) == 5 and ids[3] == got[0].device_id == ""
    assert {r.readings for r in got} == {"1,x,,z,,t,,,,,,,,,5,0"}
    catalog = spark.read.parquet(f"{store}/catalog")
    assert ids[0] in {r.plate_id for r in catalog.collect()} and not {"plate", "vehicle_key"} & set(catalog.columns)
    notes = spark.read.parquet(f"{store}/notes")
    assert notes.columns == ["note_id", "sent_at", "channel", "plate_id"] and notes.where("plate_id IS NULL").count() == notes.count()
    other = shared_feed(feed_df(spark, lines), b"another secret of the test")
    assert not {r.plate_id for r in other.collect()} & set(ids) - {""}
    assert "made up" not in shared_feed(feed_df(spark, lines), secret)._jdf.queryExecution().toString()
    for none in (None, b"", b"short"):
        with pytest.raises(ValueError):
            shared_feed(feed_df(spark, lines), none)
