"""Nightly runs, report comparison and stored reports under a changing catalog, on rows made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

import fixtures as fx
from wayline.plans import activity, nightly, refresh
from wayline.plans.catalog import catalog_current
from wayline.plans.catalog_merge import merge_catalog_batch, read_catalog_version
from wayline.plans.jobs import run_vehicle_activity
from wayline.plans.report_diff import activity_report_diff, read_activity_report
from wayline.sources.tables import parquet_files
from wayline.streaming import activity as act

LATE = ["A1,1,,,,,,2016-05-26 00:01:00,,,,,,,,,3,-1", "Z9,1,,,,,,2016-05-27 00:00:00,,,,,,,,,1,0", "B2,1,,,,,,bad,,,,,,,,,x,y", "short"]


def two_nights(spark):
    first = fx.feed_df(spark)
    return first.unionByName(fx.feed_df(spark, LATE, "/landing/20160528/gw-a/410000.data", dt.datetime(2016, 5, 29, 0, 5)))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_night_can_be_run_again_alone(spark):
    out, feed, catalog = tempfile.mkdtemp(prefix="wayline-nights-"), two_nights(spark), fx.catalog_df(spark)
    accounts = {r.landed_on: r for r in nightly.run_nights(feed, catalog, out).collect()}
    first, second = dt.date(2016, 5, 27), dt.date(2016, 5, 29)
    assert tuple(accounts[second])[1:] == (4, 3, 4, 3, 3, 32)
    assert accounts[first].line_count == 16 and accounts[first].record_rows == 14
    with open(next(f.path for f in os.scandir(f"{out}/activity/landed_on={first}") if f.name.startswith("part-"))) as f:
        whole = f.read()
    assert read_activity_report(spark, f"{out}/activity/landed_on={first}").count() == accounts[first].activity_rows
    # The second night is corrected: its bad record and short line are gone.
    nightly.run_night(fx.feed_df(spark, LATE[:2], "/landing/20160528/gw-a/410000.data", dt.datetime(2016, 5, 29, 0, 5)), catalog, out, second)
    again = {r.landed_on: r for r in nightly.night_accounts(feed, out).collect()}
    assert tuple(again[second])[2:] == (2, 0, 2, 3, 32) and again[first] == accounts[first]
    with open(next(f.path for f in os.scandir(f"{out}/activity/landed_on={first}") if f.name.startswith("part-"))) as f:
        assert f.read() == whole


def test_a_night_does_not_replace_its_input_or_other_files(spark):
    root = tempfile.mkdtemp(prefix="wayline-refused-")
    fx.feed_df(spark).write.parquet(f"{root}/in/feed")
    stored, catalog = spark.read.parquet(f"{root}/in/feed"), fx.catalog_df(spark)
    with pytest.raises(ValueError):
        nightly.run_night(stored, catalog, f"{root}/in", dt.date(2016, 5, 27))
    os.makedirs(f"{root}/out/records/landed_on=2016-05-27")
    with open(f"{root}/out/records/landed_on=2016-05-27/letters.txt", "w") as f:
        f.write("keep")
    with pytest.raises(ValueError):
        nightly.run_night(stored, catalog, f"{root}/out", dt.date(2016, 5, 27))
    assert os.path.exists(f"{root}/out/records/landed_on=2016-05-27/letters.txt") and stored.count() == 16


def test_no_nights_without_lines(spark):
    nothing = nightly.run_nights(fx.feed_df(spark, []), fx.catalog_df(spark), tempfile.mkdtemp(prefix="wayline-none-"))
    assert nothing.count() == 0 and nothing.columns[0] == "landed_on"


def test_reports_are_compared_by_group(spark):
    root, feed = tempfile.mkdtemp(prefix="wayline-diff-"), fx.feed_df(spark)
    run_vehicle_activity(feed, fx.catalog_df(spark), f"{root}/old")
    run_vehicle_activity(feed, fx.catalog_df(spark, [*fx.CATALOG_LINES, "D4,1,bus", "B2,1,bus"]), f"{root}/new")
    old, new = (read_activity_report(spark, f"{root}/{name}") for name in ("old", "new"))
    assert activity_report_diff(old, old).count() == 0
    changes = {r.activity_key: tuple(r)[1:] for r in activity_report_diff(old, new).collect()}
    assert changes["2016-05-26_12_null"] == ("changed", 3, 2, 3, 2)
    assert changes["2016-05-26_12_bus"] == ("added", None, 1, None, 1)
    assert changes["2016-05-26_10_truck"] == ("removed", 1, None, 1, None)
    assert rows(activity_report_diff(new, old).select("activity_key")) == rows(activity_report_diff(old, new).select("activity_key"))
    with open(f"{root}/letter.txt", "w") as f:
        f.write("no report\n")
    with pytest.raises(Exception, match="not a line of an activity report"):
        read_activity_report(spark, f"{root}/letter.txt").collect()


RETYPED = [*fx.CATALOG_LINES, "Z9,1,bus", "A1,1,truck"]


def test_a_stored_report_follows_the_catalog(spark):
    blank_day = fx.feed_df(spark, ["Z9,1,,,,,, 2016-05-27 00:00:00,,,,,,,,,1,0"], "/landing/20160529/gw-a/1.data")
    store, feed = tempfile.mkdtemp(prefix="wayline-store-") + "/report", two_nights(spark).unionByName(blank_day)
    old, only_z9, new = fx.catalog_df(spark), fx.catalog_df(spark, [*fx.CATALOG_LINES, "Z9,1,bus"]), fx.catalog_df(spark, RETYPED)
    with pytest.raises(FileNotFoundError):
        refresh.read_stored_activity(spark, store)
    refresh.store_activity(feed, old, store)
    first = refresh.read_stored_activity(spark, store)
    assert rows(first.drop("version")) == rows(activity.vehicle_activity(feed, old))
    (version,) = first.select("version").distinct().first()
    assert refresh.refresh_activity(feed, old, only_z9, store) == 2
    second = refresh.read_stored_activity(spark, store)
    assert rows(second.drop("version")) == rows(activity.vehicle_activity(feed, only_z9))
    assert {r.day for r in second.where(second.version != version).collect()} == {"2016-05-27", ""}
    # A refresh that stopped before its list was complete does not count.
    listed = f"{store}/versions/{max(os.listdir(store + '/versions'), key=int)}"
    os.rename(f"{listed}/_SUCCESS", f"{listed}/_stopped")
    assert rows(refresh.read_stored_activity(spark, store).drop("version")) == rows(activity.vehicle_activity(feed, old))
    assert refresh.refresh_activity(feed, old, new, store) == 3
    assert rows(refresh.read_stored_activity(spark, store).drop("version")) == rows(activity.vehicle_activity(feed, new))
    assert refresh.refresh_activity(feed, new, new, store) == 0


def test_daily_refresh_follows_the_catalog(spark):
    tmp = tempfile.mkdtemp(prefix="wayline-retyped-")
    feed, first = two_nights(spark), fx.feed_df(spark)
    for lines, catalog in ((first, fx.CATALOG_LINES), (feed, RETYPED), (feed, fx.CATALOG_LINES), (feed, fx.CATALOG_LINES)):
        catalog = fx.catalog_df(spark, catalog)
        act.refresh_by_landing_day(lines, catalog, f"{tmp}/state", f"{tmp}/out", f"{tmp}/done")
        assert rows(act.read_activity(spark, f"{tmp}/out")) == rows(activity.vehicle_activity(lines, catalog))


def test_catalog_merge_writes_only_the_parts_it_changes(spark):
    table = tempfile.mkdtemp(prefix="wayline-catalog-")
    lines = [(i, f"P{i % 50},1,type{i}") for i in range(120)] + [(200, "no catalog line")]
    batches = [lines[60:], lines[:60], [(300, "P7,1,last")], [(1, "P7,1,first")], [(301, "none")]]
    for version, batch in enumerate(batches):
        merge_catalog_batch(spark, table, version, spark.createDataFrame(batch, "line_no long, line string"), parts=8)
        seen = spark.createDataFrame([x for b in batches[: version + 1] for x in b], "line_no long, line string")
        want = catalog_current(seen).select("vehicle_key", "vehicle_type", "line_no").collect()
        got = read_catalog_version(spark, table, version).select("vehicle_key", "vehicle_type", "line_no").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    parts = [len({f.split("/part=")[1].split("/")[0] for f in parquet_files(spark, f"{table}/v={v}") if "/part=" in f}) for v in range(5)]
    assert parts == [8, 8, 1, 1, 0]
    assert read_catalog_version(spark, table, 1).where("vehicle_type = 'last'").count() == 0
