"""End-to-end report jobs: read inputs, compute, write one sorted text report.

Inputs are either raw text (landed feed files below a root, selected by a
base-name glob; catalog and note text files) or the landed Parquet tables.
Every job checks that its output folder does not overlap its input before
anything is deleted, then replaces the folder's contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.plans.activity import vehicle_activity
from wayline.plans.catalog import catalog_rejects
from wayline.plans.flags import alarm_bit_histogram, status_bit_histogram
from wayline.plans.reports import activity_lines, histogram_lines, word_lines
from wayline.plans.telemetry import bad_time_records, flag_word_quarantine, telemetry_rejects
from wayline.plans.words import word_count
from wayline.sources.reports import check_output_path, check_replaceable, write_report
from wayline.sources.text_files import scan_lines, scan_named_files, with_line_numbers


def feed_from_text(spark: SparkSession, root: str, name: str | None = None, numbered: bool = False) -> DataFrame:
    """Feed lines from the files below ``root`` (only base names matching ``name``).

    The reports do not need the lines' numbers, which cost a second reading;
    with ``numbered`` they are there, to find quarantined lines again.
    """
    lines = scan_named_files(spark, root, name, numbered) if name else scan_lines(spark, root, numbered)
    return lines.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))


def catalog_from_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Catalog lines from text files; ``line_no`` follows file then line order."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    numbered = with_line_numbers(raw)
    # Files are ranked by path (one row per file); a line's position is its
    # file's rank times 2^32 plus its line number within the file.
    files = numbered.select("file_path").distinct().withColumn(
        "_file_rank", F.dense_rank().over(Window.orderBy("file_path"))
    )
    return numbered.join(files, "file_path").select(
        (F.col("_file_rank").cast("long") * F.lit(1 << 32) + F.col("line_no")).alias("line_no"), "line"
    )


def notes_from_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Each text line as a note body."""
    return spark.read.text(paths).select(F.col("value").alias("body"))


def _inputs(*frames: DataFrame) -> list[str]:
    files: list[str] = []
    for df in frames:
        files.extend(df.inputFiles())
    return files


def run_vehicle_activity(feed: DataFrame, catalog: DataFrame, out: str) -> None:
    """Write the vehicle activity report of ``feed`` and ``catalog`` to ``out``."""
    inputs = _inputs(feed, catalog)
    check_output_path(feed.sparkSession, out, inputs)
    write_report(activity_lines(vehicle_activity(feed, catalog)), out, ["activity_key"], inputs)


def run_bit_histogram(feed: DataFrame, out: str, word: str = "status") -> None:
    """Write the status (or alarm) bit histogram report of ``feed`` to ``out``."""
    inputs = _inputs(feed)
    check_output_path(feed.sparkSession, out, inputs)
    hist = status_bit_histogram(feed) if word == "status" else alarm_bit_histogram(feed)
    write_report(histogram_lines(hist), out, ["bit_index"], inputs)


def run_word_count(notes: DataFrame, out: str) -> None:
    """Write the word count report of the note bodies to ``out``."""
    inputs = _inputs(notes)
    check_output_path(notes.sparkSession, out, inputs)
    write_report(word_lines(word_count(notes)), out, ["word"], inputs)


def run_quarantine(feed: DataFrame, catalog: DataFrame, out: str) -> None:
    """Write the input that the other jobs leave out, one Parquet table per reason below ``out``.

    A rerun replaces the tables, so no row is quarantined twice.
    """
    tables = {
        "telemetry_rejects": telemetry_rejects(feed),
        "catalog_rejects": catalog_rejects(catalog),
        "bad_time_records": bad_time_records(feed),
        "flag_word_quarantine": flag_word_quarantine(feed),
    }
    check_output_path(feed.sparkSession, out, _inputs(feed, catalog))
    for name, rows in tables.items():
        check_replaceable(feed.sparkSession, f"{out}/{name}")
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
