"""Invariants of the main jobs on the sample tables, and plan properties."""

from pyspark.sql import functions as F

from compare import data_dir
from wayline import run
from wayline.plans import telemetry
from wayline.sources.tables import read_feed

SF = "sf0.01"


def test_activity_counts_add_up(spark):
    folder = data_dir(SF)
    act = run.vehicle_activity(spark, folder)
    accepted = telemetry.telemetry_load(read_feed(spark, folder)).count()
    totals = act.agg(F.sum("record_count").alias("r"), F.min("vehicle_count").alias("v")).first()
    assert totals.r == accepted
    assert totals.v >= 1
    assert act.where(F.col("vehicle_count") > F.col("record_count")).count() == 0


def test_histogram_sums_to_set_bits(spark):
    folder = data_dir(SF)
    hist = run.status_bit_histogram(spark, folder).agg(F.sum("record_count")).first()[0]
    words = telemetry.flag_words_typed(read_feed(spark, folder))
    assert hist == words.agg(F.sum(F.bit_count("status_word"))).first()[0]


def test_results_do_not_depend_on_partitions_or_time_zone(spark):
    folder = data_dir(SF)
    names = [
        "vehicle_activity", "vehicle_sessions", "late_reports", "activity_report_lines", "report_gap_stats",
        "vehicle_first_last_seen", "notes_vs_activity", "top_words_per_day", "alarm_episodes", "activity_day_over_day",
    ]
    base = {n: sorted(tuple(r) for r in getattr(run, n)(spark, folder).collect()) for n in names}
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for n in names:
            assert sorted(tuple(r) for r in getattr(run, n)(spark, folder).collect()) == base[n]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_flagship_plan_broadcasts_small_catalog_and_runs_no_python(spark):
    df = run.vehicle_activity(spark, data_dir(SF))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_merged_daily_sketches_estimate_distinct_vehicles(spark):
    from wayline.plans.activity import typed_cells
    from wayline.plans.approx import approx_vehicles_per_type
    from wayline.sources.tables import read_catalog

    folder = data_dir(SF)
    feed, catalog = read_feed(spark, folder), read_catalog(spark, folder)
    exact = {
        r.vehicle_type: (r.n, r.records)
        for r in typed_cells(feed, catalog).groupBy("vehicle_type").agg(
            F.count_distinct("plate").alias("n"), F.sum("records").alias("records")
        ).collect()
    }
    got = {r.vehicle_type: r for r in approx_vehicles_per_type(feed, catalog).collect()}
    assert set(got) == set(exact)
    for vtype, (n, records) in exact.items():
        assert got[vtype].record_count == records
        assert abs(got[vtype].vehicle_count_est - n) <= max(1, 0.05 * n)
