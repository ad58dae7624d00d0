"""A stored table that many small arrivals fill and a merge keeps in few large files.

The table is a folder of Parquet files::

    landed/landed_on=2024-03-01/...           written by whoever brings new records
    merged/run=<id>/landed_on=2024-03-01/...  written by merges
    merges/run=<id>/part-...                  the files that a merge has replaced

A merge counts from the moment its list of replaced files appears, one file that
the committer moves into place at once. :func:`read_stored` takes the lists first and the
files after them, so at any moment it sees each record once: before that moment in
the old files, from then on in the new ones. A merge that stops midway leaves no
list, and files that land while it runs are in none.

Merges must not overlap each other. They remove nothing; :func:`replaced_files` lists what no
reader that starts now needs, for the retention job of the storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.sources.tables import parquet_files

LANDED = "landed"
MERGED = "merged"
MERGES = "merges"
DATE = "landed_on"

#: A date's data is in one file, and one more for each full so many bytes.
FILE_BYTES = 128 * 1024 * 1024

#: Lines of a landed file that stay together in a merged one.
_LINES_TOGETHER = 10_000

#: A file's name below the table's folder.
_NAME = rf"((?:{LANDED}|{MERGED}/run=[^/]+)/{DATE}=[^/]+/[^/]+)$"


def _replaced(spark: SparkSession, store: str) -> tuple[set[str], set[str]]:
    """Finished merges, and the names of the files that they have replaced."""
    lists = parquet_files(spark, f"{store}/{MERGES}")
    if not lists:
        return set(), set()
    rows = spark.read.schema("file string").parquet(*lists).collect()
    return {re.search(r"/run=([^/]+)/", f)[1] for f in lists}, {r.file for r in rows}


def _live(spark: SparkSession, store: str) -> list[str]:
    merges, replaced = _replaced(spark, store)
    names = [re.search(_NAME, f)[1] for part in (LANDED, MERGED) for f in parquet_files(spark, f"{store}/{part}")]
    finished = [n for n in names if n.startswith(f"{LANDED}/") or n.split("/")[1].removeprefix("run=") in merges]
    return [n for n in finished if n not in replaced]


def _read(spark: SparkSession, store: str, names: list[str], schema: str) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit("").alias("file_path"), F.lit(0).alias("file_size")))
    return spark.read.schema(schema).parquet(*[f"{store}/{name}" for name in names])


def read_stored(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Every record of the table once, as it is now; later arrivals and merges do not change the result.

    Names of files pass through Spark's driver, as they do in any listing; records do not.
    """
    return _read(spark, store, _live(spark, store), schema).select("*")


def stored_files(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Each file that readers use now and has records: ``landed_on``, its ``file`` name, ``bytes`` and ``record_rows``."""
    found = _read(spark, store, _live(spark, store), schema).select(F.regexp_extract("_metadata.file_path", _NAME, 1).alias("file"), F.col("_metadata.file_size").alias("bytes"))
    date = F.regexp_extract("file", f"{DATE}=([^/]+)/", 1).try_cast("date")
    return found.groupBy("file", "bytes").agg(F.count(F.lit(1)).alias("record_rows")).select(date.alias(DATE), "file", "bytes", "record_rows")


def replaced_files(spark: SparkSession, store: str) -> list[str]:
    """Files still stored that finished merges have replaced; only readers that started before those merges need them."""
    _, replaced = _replaced(spark, store)
    names = {re.search(_NAME, f)[1] for part in (LANDED, MERGED) for f in parquet_files(spark, f"{store}/{part}")}
    return sorted(names & replaced)


def merge_small_files(spark: SparkSession, store: str, schema: str, order: tuple[str, str] = ("feed_path", "line_no"), file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the files of each date that has more than it needs; returns the number of dates rewritten.

    A date with many bytes is written by several tasks, one for each of its new
    files; these are planned at twice ``file_bytes``, so that a date stays within its number of
    files even where the same records take less space together.
    """
    live = stored_files(spark, store, schema)
    dates = live.groupBy(DATE).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sort_array(F.collect_list("file")).alias("names"))
    # One row per date, with the names that the listing above has brought here already.
    due = [r for r in dates.collect() if r.files > 1 + r.bytes // file_bytes]
    if not due:
        return 0
    parts, first = [], 0
    for row in sorted(due, key=lambda r: str(r[DATE])):
        count = 1 + row.bytes // (2 * file_bytes)
        parts.append((row[DATE], first, count))
        first += count
    plan = spark.createDataFrame(parts, f"{DATE} date, _first int, _count int")
    names = [name for row in due for name in row.names]
    by_date = F.regexp_extract("_metadata.file_path", f"{DATE}=([^/]+)/", 1).cast("date")
    records = _read(spark, store, names, schema).withColumn(DATE, by_date).join(F.broadcast(plan), DATE)
    path, line = order
    spread = F.pmod(F.xxhash64(path, F.floor(F.col(line) / _LINES_TOGETHER)), "_count")
    placed = records.repartitionById(first, (F.col("_first") + spread).cast("int")).drop("_first", "_count")
    run = uuid.uuid4().hex
    placed.sortWithinPartitions(DATE, *order).write.partitionBy(DATE).parquet(f"{store}/{MERGED}/run={run}")
    spark.createDataFrame([(n,) for n in names], "file string").coalesce(1).write.parquet(f"{store}/{MERGES}/run={run}")
    return len(due)
