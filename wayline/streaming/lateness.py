"""Streaming vehicle activity with a lateness limit on landing time.

A slot ends at day midnight + min(5 * slot + 4, 1440) minutes. A record is
on time when its file landed at most ``limit_hours`` after its slot's end;
later records are dropped from the counts and only counted as late. The
decision depends on the record alone, so the result does not depend on how
files are batched. State and output follow the day-partitioned upsert of
:mod:`wayline.streaming.activity`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.plans.activity import NULL_TYPE
from wayline.plans.catalog import catalog_current, enrich_vehicle_type
from wayline.plans.telemetry import timeline_records
from wayline.streaming.activity import DAY_PART, _write_partitions, read_state, touched_days

LATENESS_HOURS = 24


def lateness_cells(feed_batch: DataFrame, catalog: DataFrame, limit_hours: int = LATENESS_HOURS) -> DataFrame:
    """Per (day, slot, type, plate, late): record counts of a batch."""
    recs = timeline_records(feed_batch)
    end_minute = F.least(F.col("slot") * 5 + 4, F.lit(1440))
    deadline = F.col("event_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(limit_hours), end_minute, F.lit(0)
    )
    recs = recs.withColumn("late", F.col("landed_at") > deadline)
    cells = recs.groupBy("vehicle_key", "plate", "day", "slot", "late").agg(F.count(F.lit(1)).alias("records"))
    typed = enrich_vehicle_type(cells, catalog_current(catalog)).withColumn(
        "vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE))
    )
    return typed.select("day", "slot", "vehicle_type", "plate", "late", "records").withColumn(DAY_PART, F.col("day"))


def lateness_from_cells(cells: DataFrame) -> DataFrame:
    on_time = ~F.col("late")
    return cells.groupBy(DAY_PART, "day", "slot", "vehicle_type").agg(
        F.count_distinct(F.when(on_time, F.col("plate"))).alias("vehicle_count"),
        F.coalesce(F.sum(F.when(on_time, F.col("records"))), F.lit(0)).cast("long").alias("record_count"),
        F.coalesce(F.sum(F.when(~on_time, F.col("records"))), F.lit(0)).cast("long").alias("late_records"),
    )


def upsert_lateness_batch(feed_batch: DataFrame, batch_id: int, catalog: DataFrame, state: str, out: str) -> None:
    spark = feed_batch.sparkSession
    cells = lateness_cells(feed_batch, catalog).withColumn("batch_id", F.lit(batch_id))
    _write_partitions(cells, state, DAY_PART, "batch_id")
    stored = read_state(spark, state, cells.schema)
    touched = stored.join(touched_days(stored, batch_id), DAY_PART, "left_semi")
    _write_partitions(lateness_from_cells(touched), out, DAY_PART)


def start_activity_with_lateness(
    feed: DataFrame, catalog: DataFrame, state: str, out: str, checkpoint: str
) -> StreamingQuery:
    """Start the lateness-limited activity stream over landed feed files."""
    return (
        feed.writeStream.foreachBatch(
            lambda batch, batch_id: upsert_lateness_batch(batch, batch_id, catalog, state, out)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_lateness(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        "day", "slot", "vehicle_type", "vehicle_count", "record_count", "late_records"
    )


def _lateness_sql() -> str:
    from wayline.plans.catalog import CATALOG_CTES_SQL
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + "," + CATALOG_CTES_SQL + """,
typed AS (
  SELECT t.*, coalesce(c.vehicle_type, 'null') AS vtype,
         t.landed_at > CAST(t.event_date AS TIMESTAMP) + to_minutes(least(t.slot * 5 + 4, 1440))
                       + INTERVAL 24 HOUR AS late
  FROM timeline t LEFT JOIN cat_current c ON t.vehicle_key = c.vehicle_key
)
SELECT day, slot, vtype AS vehicle_type,
       count(DISTINCT CASE WHEN NOT late THEN plate END) AS vehicle_count,
       count(*) FILTER (WHERE NOT late) AS record_count,
       count(*) FILTER (WHERE late) AS late_records
FROM typed GROUP BY 1, 2, 3
"""


# Reference SQL (DuckDB) for the final lateness-limited activity table.
ACTIVITY_WITH_LATENESS_SQL = _lateness_sql()
