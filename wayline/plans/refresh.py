"""A stored activity report that follows the catalog.

The report is stored by report day. A refresh writes the days that have changed
as a new version and then lists, in one small table, which version of each day
counts. Readers follow the newest complete list, so they see the report from
before a refresh or from after it, and days without a change are not written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.plans.activity import NULL_TYPE, activity_of_cells, record_cells
from wayline.plans.catalog import catalog_current
from wayline.plans.telemetry import telemetry_load
from wayline.session import checkpoint

#: The report day as a folder name; records with a bad time have none, others may have an empty one.
_DAY = "day_part"
_LIST = f"{_DAY} string, version long"


def retyped_vehicles(old: DataFrame, new: DataFrame) -> DataFrame:
    """``vehicle_key`` of all vehicles whose type differs between two catalogs; an unlisted one has the type ``null``."""

    def types(catalog: DataFrame, name: str) -> DataFrame:
        return catalog_current(catalog).select("vehicle_key", F.col("vehicle_type").alias(name))

    both = types(old, "old").join(types(new, "new"), "vehicle_key", "full")
    return both.where(F.coalesce("old", F.lit(NULL_TYPE)) != F.coalesce("new", F.lit(NULL_TYPE))).select("vehicle_key")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_DAY, F.coalesce(F.concat(F.lit("day "), "day"), F.lit("no day")))


def _newest_list(spark: SparkSession, store: str) -> tuple[int, DataFrame] | None:
    """Number and rows of the newest complete list of versions."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/versions")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    complete = [int(n) for n in names if n.isdigit() and fs.exists(path.suffix(f"/{n}/_SUCCESS"))]
    return (max(complete), spark.read.schema(_LIST).parquet(f"{store}/versions/{max(complete)}")) if complete else None


def _publish(store: str, cells: DataFrame, catalog: DataFrame, days: DataFrame) -> None:
    """Work out ``days`` from ``cells`` and let them replace what is stored for them."""
    spark, known, version = cells.sparkSession, _newest_list(cells.sparkSession, store), time.time_ns()
    rows = activity_of_cells(_with_day(cells).join(days, _DAY, "left_semi"), catalog)
    _with_day(rows).write.partitionBy(_DAY).parquet(f"{store}/rows/version={version}")
    listed = days.select(_DAY, F.lit(version).alias("version"))
    if known:
        listed = known[1].join(days, _DAY, "left_anti").unionByName(listed)
    # One row per report day; the list counts once this write is complete.
    listed.coalesce(1).write.parquet(f"{store}/versions/{version}")


def store_activity(feed: DataFrame, catalog: DataFrame, store: str) -> None:
    """Store the activity report of ``feed`` as a new version of all its days."""
    cells = checkpoint(record_cells(telemetry_load(feed)))
    _publish(store, cells, catalog, checkpoint(_with_day(cells).select(_DAY).distinct()))


def refresh_activity(feed: DataFrame, old: DataFrame, new: DataFrame, store: str) -> int:
    """Bring a report stored under the catalog ``old`` up to ``new``; returns the number of days written.

    Only days on which a retyped vehicle has a record with a readable time
    are worked out again. Without any the store is left as it is.
    """
    cells = checkpoint(record_cells(telemetry_load(feed)))
    retyped = retyped_vehicles(old, new)
    days = checkpoint(_with_day(cells.where("day is not null").join(retyped, "vehicle_key", "left_semi")).select(_DAY).distinct())
    count = days.count()
    if count:
        _publish(store, cells, new, days)
    return count


def read_stored_activity(spark: SparkSession, store: str) -> DataFrame:
    """The stored report, with ``version``, a number that rises with every refresh of the row's day."""
    known = _newest_list(spark, store)
    if known is None:
        raise FileNotFoundError(f"no activity report is stored in {store}")
    columns = "activity_key string, day string, slot int, vehicle_type string, vehicle_count long, record_count long"
    rows = spark.read.schema(f"{columns}, {_LIST}").parquet(f"{store}/rows")
    return rows.join(known[1], [_DAY, "version"], "left_semi").drop(_DAY)
