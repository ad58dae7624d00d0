"""Streaming sources: landed feed files and dispatch notes as Structured Streams.

Files are picked up in modification-time order and whole. A micro-batch takes
about ``BATCH_BYTES`` of them, so the number of batches, each with its fixed
cost, follows the data and not the number of files it came in; ``max_files``
sets a number of files instead. The stream's checkpoint records which files
were read, so a restarted query neither skips nor re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FEED_SCHEMA = "feed_path string, line_no long, landed_at timestamp_ntz, line string"
NOTES_SCHEMA = "note_id long, sent_at timestamp_ntz, plate string, channel string, body string"

#: Size of the landed files that one micro-batch takes.
BATCH_BYTES = 512 * 2**20


def _landed(spark: SparkSession, schema: str, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", max_files)


def feed_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed feed files (Parquet with the feed columns) below ``landing`` as a stream."""
    return _landed(spark, FEED_SCHEMA, max_files).parquet(landing)


def notes_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed dispatch-note files below ``landing`` as a stream."""
    return _landed(spark, NOTES_SCHEMA, max_files).parquet(landing)
