"""Running counts kept current as files land.

The word count is a plain streaming aggregation: each micro-batch is partially
aggregated and merged into Structured Streaming's own state store, and the
counts that it changed are written out. The status bit histogram has 32 counts
at most, too few to be worth a state store with its many partitions: each batch
adds its records to the counts that the batch before it has written. An invalid
status word raises inside the batch, so the batch is never committed and the
stream stops with the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.tokens import tokens
from wayline.operators.bits import bit_counts
from wayline.plans.telemetry import telemetry_load, with_flag_words


def _upsert(changed: DataFrame, batch_id: int, out: str) -> None:
    """Write the new counts of what a batch has changed; a batch done again replaces its own."""
    changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def add_status_bits(feed_batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the status bit histogram of all feed lines up to and including this batch."""
    counts = bit_counts(with_flag_words(telemetry_load(feed_batch)).select("status_word"), "status_word")
    if batch_id > 0:
        before = feed_batch.sparkSession.read.schema(counts.schema).parquet(f"{out}/batch_id={batch_id - 1}")
        counts = counts.unionByName(before).groupBy("bit_index").agg(F.sum("record_count").alias("record_count"))
    _upsert(counts, batch_id, out)


def start_status_histogram_stream(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Status bit histogram over a stream of landed feed files."""
    return (
        feed.writeStream.foreachBatch(lambda batch, batch_id: add_status_bits(batch, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_word_count_stream(notes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running word count over a stream of dispatch notes."""
    counts = (
        notes.select(F.explode(tokens(F.col("body"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _upsert(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: each key's largest, as a running count never falls."""
    written = spark.read.parquet(out)
    key, count = written.columns[:2]
    return written.groupBy(key).agg(F.max(count).alias(count))
