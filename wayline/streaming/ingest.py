"""Exactly-once landing of feed files into typed telemetry and reject tables.

Every micro-batch appends its accepted records and its rejected lines as a
partition named by the batch id. The stream's checkpoint fixes which files
make up each batch id, and a batch that is run again after a stop rewrites
its own partition (dynamic partition overwrite), so no file is ever
appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.plans.telemetry import RECORD_COLUMNS, telemetry_load, telemetry_rejects
from wayline.streaming.activity import _write_partitions

REJECT_COLUMNS = ["feed_path", "line_no", "landed_at", "line", "field_count"]


def ingest_batch(feed_batch: DataFrame, batch_id: int, telemetry_out: str, rejects_out: str) -> None:
    feed_batch = feed_batch.persist()
    try:
        _write_partitions(telemetry_load(feed_batch).withColumn("batch_id", F.lit(batch_id)), telemetry_out, "batch_id")
        _write_partitions(telemetry_rejects(feed_batch).withColumn("batch_id", F.lit(batch_id)), rejects_out, "batch_id")
    finally:
        feed_batch.unpersist()


def start_feed_ingest(feed: DataFrame, telemetry_out: str, rejects_out: str, checkpoint: str) -> StreamingQuery:
    """Start landing the feed stream into the telemetry and reject tables."""
    return (
        feed.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, telemetry_out, rejects_out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, telemetry_out: str) -> DataFrame:
    return spark.read.parquet(telemetry_out).select(*RECORD_COLUMNS)


def read_rejected(spark: SparkSession, rejects_out: str) -> DataFrame:
    return spark.read.parquet(rejects_out).select(*REJECT_COLUMNS)
