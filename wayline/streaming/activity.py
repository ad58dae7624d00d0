"""Vehicle activity kept current as feed files land.

Each micro-batch (or each batch of files in a daily refresh) is folded into
*cells*: record counts per vehicle and slot, stored in a state table
partitioned by report day and batch. The output table is partitioned by
report day; after each batch only the report days the batch touched are
recomputed from the state table, with the vehicle types that the catalog has by
then, and replaced with dynamic partition overwrite. Writing a batch twice
(after a restart) rewrites the same partitions, so nothing is counted twice, and
distinct plates stay exact because the cells keep the plates.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wayline import session
from wayline.plans.activity import activity_of_cells, slot_cells
from wayline.plans.refresh import retyped_vehicles

DAY_PART = "day_part"


def _write_partitions(df: DataFrame, path: str, *parts: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_state(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """The cells of all batches; an empty day, which a folder name cannot hold, is restored."""
    return spark.read.schema(schema).parquet(state).withColumn(DAY_PART, F.coalesce(DAY_PART, F.lit("")))


def touched_days(stored: DataFrame, batch_id: int) -> DataFrame:
    """Report days that a batch has written to the state."""
    return stored.where(F.col("batch_id") == batch_id).select(DAY_PART).distinct()


def batch_cells(feed_batch: DataFrame) -> DataFrame:
    """Activity cells of a batch of feed lines, without the vehicles' types, which may change."""
    return slot_cells(feed_batch, valid_only=False).withColumn(DAY_PART, F.coalesce("day", F.lit("")))


def activity_from_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Activity rows (one per activity_key) from accumulated cells and the catalog as it is now."""
    return activity_of_cells(cells, catalog).withColumn(DAY_PART, F.coalesce("day", F.lit("")))


def upsert_activity_batch(
    feed_batch: DataFrame, batch_id: int, catalog: DataFrame, state: str, out: str, earlier: DataFrame | None = None
) -> None:
    """Fold one batch of feed lines into the state and refresh its report days.

    ``earlier``, if given, lists in ``batch_id`` the earlier batches that count;
    what a stopped run has left in the state is then passed over.
    """
    spark = feed_batch.sparkSession
    cells = batch_cells(feed_batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    _write_partitions(cells, state, DAY_PART, "batch_id")
    stored = read_state(spark, state, cells.schema)
    days = touched_days(stored, batch_id)
    if earlier is not None:
        counted = earlier.select("batch_id").union(spark.range(batch_id, batch_id + 1)).distinct()
        stored = stored.join(counted, "batch_id", "left_semi")
    touched = stored.join(days, DAY_PART, "left_semi")
    _write_partitions(activity_from_cells(touched, catalog), out, DAY_PART)


def start_vehicle_activity_stream(
    feed: DataFrame, catalog: DataFrame, state: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the incremental activity job over a stream of landed feed files."""
    writer = (
        feed.writeStream.foreachBatch(
            lambda batch, batch_id: upsert_activity_batch(batch, batch_id, catalog, state, out)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    """The current activity table written by the incremental jobs."""
    return spark.read.parquet(out).select(
        "activity_key", "day", "slot", "vehicle_type", "vehicle_count", "record_count"
    )


#: Finished files, each with the batch that holds it.
_FILES = "feed_path string, batch_id long"

#: Batches that a refresh may leave in the state before it merges them.
MOST_BATCHES = 30

_CATALOGS = "line_no long, line string, version long"


def _keep_catalog(catalog: DataFrame, used: str) -> None:
    catalog.select("line_no", "line", F.lit(time.time_ns()).alias("version")).write.mode("append").parquet(used)


def _catalog_in_use(spark: SparkSession, catalog: DataFrame, used: str) -> DataFrame:
    """The catalog of the last complete refresh; at first, ``catalog`` itself."""
    spark.createDataFrame([], _CATALOGS).write.mode("append").parquet(used)
    if not spark.read.schema(_CATALOGS).parquet(used).take(1):
        _keep_catalog(catalog, used)
    stored = spark.read.schema(_CATALOGS).parquet(used)
    return stored.where(F.col("version") == stored.agg(F.max("version")).first()[0])


def _finished(spark: SparkSession, done: str) -> DataFrame:
    """Each finished file with its latest batch; merging the state moves files to a new one."""
    return spark.read.schema(_FILES).parquet(done).groupBy("feed_path").agg(F.max("batch_id").alias("batch_id"))


def _finish(files: DataFrame, batch_id: int, done: str) -> None:
    # One file, so that after a stop either all of these files are in the batch or none.
    files.select("feed_path", F.lit(batch_id).cast("long").alias("batch_id")).coalesce(1).write.mode("append").parquet(done)


def _state_schema(spark: SparkSession) -> StructType:
    lines = spark.createDataFrame([], "feed_path string, line_no long, landed_at timestamp_ntz, line string")
    return batch_cells(lines).schema.add("batch_id", "long")


def merge_batches(spark: SparkSession, state: str, done: str) -> None:
    """Add up the cells of all finished batches in one new batch, which counts in their place.

    The new batch counts from the moment ``done`` names it for their files;
    a stop before that leaves the old ones in use.
    """
    files = session.checkpoint(_finished(spark, done))
    cells = read_state(spark, state, _state_schema(spark)).join(files.select("batch_id").distinct(), "batch_id", "left_semi")
    keys = [c for c in cells.columns if c not in ("batch_id", "records")]
    batch_id = time.time_ns()
    merged = cells.groupBy(*keys).agg(F.sum("records").alias("records")).withColumn("batch_id", F.lit(batch_id))
    # Days are gathered in files of even size; a large one is split.
    _write_partitions(merged.hint("rebalance", DAY_PART), state, DAY_PART, "batch_id")
    _finish(files, batch_id, done)


def _retype(catalog: DataFrame, before: DataFrame, state: str, out: str, finished: DataFrame) -> None:
    """Recompute the report days of vehicles to which ``catalog`` gives another type than ``before``."""
    spark = catalog.sparkSession
    counted = read_state(spark, state, _state_schema(spark)).join(finished.select("batch_id").distinct(), "batch_id", "left_semi")
    days = counted.where("day is not null").join(retyped_vehicles(before, catalog), "vehicle_key", "left_semi").select(DAY_PART).distinct()
    days = session.checkpoint(days)
    if days.take(1):
        _write_partitions(activity_from_cells(counted.join(days, DAY_PART, "left_semi"), catalog), out, DAY_PART)


def refresh_by_landing_day(feed: DataFrame, catalog: DataFrame, state: str, out: str, done: str, most_batches: int = MOST_BATCHES) -> None:
    """Daily refresh: fold in the files that are new, by landing day, and refresh their report days.

    Report days of vehicles that the catalog gives another type than at the last
    refresh are recomputed too; the folder ``done`` with ``-catalogs`` keeps those used.

    ``done`` is a table of the finished files and the batch that holds each, so
    a file is counted once however late it lands, also on a landing day that
    was refreshed before. A batch counts only once its files are in ``done``:
    after a stop they are folded in again under a new number. More than
    ``most_batches`` of them are merged into one.
    """
    spark = feed.sparkSession
    spark.createDataFrame([], _FILES).write.mode("append").parquet(done)
    used = f"{done.rstrip('/')}-catalogs"
    before = _catalog_in_use(spark, catalog, used)
    landing = F.regexp_extract("feed_path", r"/landing/([0-9]{8})(/|$)", 1)
    files = feed.select("feed_path", landing.alias("landing_day")).distinct()
    new = session.checkpoint(files.join(_finished(spark, done), "feed_path", "left_anti"))
    for (day,) in new.select("landing_day").distinct().orderBy("landing_day").collect():
        finished = _finished(spark, done)
        batch_id = time.time_ns()
        of_day = new.where(F.col("landing_day") == day).select("feed_path")
        upsert_activity_batch(feed.join(of_day, "feed_path", "left_semi"), batch_id, catalog, state, out, finished)
        _finish(of_day, batch_id, done)
    finished = _finished(spark, done)
    if retyped_vehicles(before, catalog).take(1) and finished.take(1):
        _retype(catalog, before, state, out, finished)
        # Kept last: after a stop the same days are recomputed.
        _keep_catalog(catalog, used)
    if finished.select("batch_id").distinct().count() > most_batches:
        merge_batches(spark, state, done)
