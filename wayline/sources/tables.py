"""Reading the landed tables.

Each table is a Parquet dataset named after the table inside a folder. Only
the columns a query selects are read: Spark prunes the scan to them and
pushes filters on plain columns into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED = "telemetry_feed"
CATALOG = "vehicle_catalog"
NOTES = "dispatch_notes"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: feed_path, line_no, landed_at, line."""
    return read_table(spark, folder, FEED)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog lines: line_no, line."""
    return read_table(spark, folder, CATALOG)


def read_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch messages: note_id, sent_at, plate, channel, body."""
    return read_table(spark, folder, NOTES)


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Full names of the Parquet files below ``folder``, from Spark's own listing; none where it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema("_ string").parquet(folder).inputFiles()
