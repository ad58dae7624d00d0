"""Merging batches of catalog lines into a current-catalog table.

The table is cut into parts by a hash of the vehicle key. A merge reads the newest
version of the parts that its lines fall in, keeps, per key, the line with the
largest line_no, and writes those parts under the next version; all other parts
stay as they are. Because "largest line_no wins" is associative and
commutative, batches may come in any size and order and the final table
equals the current catalog of all lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.latest import latest_per_key
from wayline.plans.catalog import catalog_load
from wayline.session import checkpoint
from wayline.sources.tables import parquet_files

CURRENT = "vehicle_key string, plate string, plate_color string, vehicle_type string, line_no long"

#: Parts of a table, the same for all its versions; a part should fit a task.
PARTS = 64


def _newest_files(spark: SparkSession, table: str, version: int) -> dict[int, list[str]]:
    """For each part, its files of the newest version up to ``version``."""
    newest: dict[int, tuple[int, list[str]]] = {}
    for file in parquet_files(spark, table):
        found = re.search(r"/v=(\d+)/part=(\d+)/", file)
        if not found or int(found[1]) > version:
            continue
        written, part = int(found[1]), int(found[2])
        if part not in newest or newest[part][0] < written:
            newest[part] = (written, [])
        if newest[part][0] == written:
            newest[part][1].append(file)
    return {part: files for part, (_, files) in newest.items()}


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.schema(CURRENT).parquet(*files) if files else spark.createDataFrame([], CURRENT)


def merge_catalog_batch(spark: SparkSession, table: str, version: int, batch_lines: DataFrame, parts: int = PARTS) -> None:
    """Write as ``version`` the parts of the table at ``table`` that ``batch_lines`` change.

    A version that was stopped midway can be written again.
    """
    columns = spark.createDataFrame([], CURRENT).columns
    part = F.pmod(F.xxhash64("vehicle_key"), F.lit(parts)).cast("int").alias("part")
    incoming = checkpoint(latest_per_key(catalog_load(batch_lines).select(*columns), ["vehicle_key"], "line_no").select(*columns, part))
    touched = {r.part for r in incoming.select("part").distinct().collect()}
    files = [f for p, of_part in _newest_files(spark, table, version - 1).items() if p in touched for f in of_part]
    merged = latest_per_key(_read(spark, files).unionByName(incoming.select(*columns)), ["vehicle_key"], "line_no")
    merged.select(*columns, part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{table}/v={version}")


def read_catalog_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The current catalog as it was after ``version``."""
    return _read(spark, [f for files in _newest_files(spark, table, version).values() for f in files])
