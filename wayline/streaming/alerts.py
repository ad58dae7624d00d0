"""Alarm alerts in arrival order, with each vehicle's last alarm word as state.

An alert is raised for every bit that is set in a record and was not set in
the vehicle's previous record (or for every set bit of the vehicle's first
record). Each micro-batch is scanned in order of landing time, file and line
by :func:`wayline.operators.sequence.ordered_scan`, so a vehicle that floods
the feed is spread over many tasks. The last words that the batch before it
has left stand in front of its records. Alerts and words are written under the
batch's number: a batch done again after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.flags import set_bits
from wayline.operators.sequence import ordered_scan
from wayline.plans.flags import both_words_checked
from wayline.plans.telemetry import telemetry_load, with_flag_words, with_vehicle_key

ALERT_COLUMNS = ["vehicle_key", "bit_index", "feed_path", "line_no", "landed_at", "ts_raw"]

# Words kept from earlier batches have a null ``fresh``, which sorts first.
_ARRIVAL = ["fresh", "landed_at", "feed_path", "line_no"]


def raise_alerts(feed_batch: DataFrame, batch_id: int, state: str, out: str) -> None:
    """Write the alerts of one batch of feed lines, and every vehicle's last alarm word after it."""
    typed = both_words_checked(with_flag_words(with_vehicle_key(telemetry_load(feed_batch))))
    records = typed.withColumn("fresh", F.lit(True)).select("vehicle_key", *_ARRIVAL, "ts_raw", "alarm_word")
    if batch_id > 0:
        kept = feed_batch.sparkSession.read.parquet(f"{state}/batch_id={batch_id - 1}")
        records = records.unionByName(kept, allowMissingColumns=True)
    records = records.persist()
    try:
        last = records.groupBy("vehicle_key").agg(F.max_by("alarm_word", F.struct(*_ARRIVAL)).alias("alarm_word"))
        last.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        scanned = ordered_scan(
            records, ["vehicle_key"], _ARRIVAL, previous=["alarm_word"], part=F.struct("fresh", "landed_at", "feed_path")
        )
        before = F.coalesce("prev_alarm_word", F.lit(0).cast("long"))
        onset = F.col("alarm_word").bitwiseAND(F.bitwise_not(before))
        alerts = scanned.where("fresh").withColumn("bit_index", F.explode(set_bits(onset)))
        alerts.select(ALERT_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    finally:
        records.unpersist()


def start_alarm_alerts(feed: DataFrame, state: str, out: str, checkpoint: str) -> StreamingQuery:
    """Start writing alarm alerts of the feed stream to the table ``out``."""
    return (
        feed.writeStream.foreachBatch(lambda batch, batch_id: raise_alerts(batch, batch_id, state, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(out).select(ALERT_COLUMNS)


def _alerts_sql() -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + """,
seq AS (
  SELECT *, lag(alarm_word) OVER (PARTITION BY vehicle_key ORDER BY landed_at, feed_path, line_no) AS prev
  FROM records
)
SELECT vehicle_key, CAST(b AS INTEGER) AS bit_index, feed_path, line_no, landed_at, ts_raw
FROM seq, range(32) AS r(b)
WHERE (alarm_word >> b) & 1 = 1 AND (prev IS NULL OR (prev >> b) & 1 = 0)
"""


# Reference SQL (DuckDB) for the final alert set: onsets in arrival order.
ALARM_ALERT_STREAM_SQL = _alerts_sql()
