"""The nightly run: what landed on one date becomes records, a quarantine and three reports.

Each output is a folder with a part for each landing date, so a date can be run
again without touching the others, and Spark reads the date as a column.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.operators.bits import bit_counts
from wayline.plans.activity import activity_of_records
from wayline.plans.reports import activity_lines, histogram_lines
from wayline.plans.telemetry import telemetry_load, with_flag_words, with_report_time
from wayline.sources.reports import check_output_path, check_replaceable, write_report

OUTPUTS = ("records", "quarantine", "activity", "status_bits", "alarm_bits")

#: Nights that run side by side when several are asked for.
_AT_ONCE = 8


def _of_night(feed: DataFrame, date: dt.date) -> DataFrame:
    # A range of times, unlike a function of them, is checked by the Parquet reader.
    start = dt.datetime.combine(date, dt.time())
    landed = F.col("landed_at")
    return feed.where((landed >= F.lit(start).cast("timestamp_ntz")) & (landed < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))


def faults(lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row per line and fault: too few ``fields``, or an invalid ``time``, ``status`` or ``alarm`` of a record."""
    short = lines.where(~fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS)).select("feed_path", "line_no", F.lit("fields").alias("fault"), F.col("line").alias("found"))
    typed = with_report_time(with_flag_words(records, strict=False))
    checks = {"time": (~F.col("time_valid"), "ts_raw"), "status": (F.col("status_word").isNull(), "status_raw"), "alarm": (F.col("alarm_word").isNull(), "alarm_raw")}
    found = F.array(*[F.when(bad, F.struct(F.lit(name).alias("fault"), F.col(text).alias("found"))) for name, (bad, text) in checks.items()])
    return short.unionByName(typed.select("feed_path", "line_no", F.inline(F.array_compact(found))))


def run_night(feed: DataFrame, catalog: DataFrame, out: str, date: dt.date) -> None:
    """Write every output of the lines that landed on ``date``, replacing those of an earlier run for it.

    An invalid flag word leaves its record out of that word's histogram only.
    Raises ValueError where ``out`` is or holds an input, or where a part to be
    replaced holds anything but the files of an earlier run.
    """
    spark, inputs = feed.sparkSession, [*feed.inputFiles(), *catalog.inputFiles()]
    check_output_path(spark, out, inputs)
    part = {name: f"{out.rstrip('/')}/{name}/landed_on={date}" for name in OUTPUTS}
    for folder in part.values():
        check_replaceable(spark, folder)
    lines = _of_night(feed, date)
    telemetry_load(lines).write.mode("overwrite").parquet(part["records"])
    # Everything else starts from the stored records, so lines are split once.
    records = spark.read.schema(telemetry_load(feed).schema).parquet(part["records"])
    faults(lines, records).write.mode("overwrite").parquet(part["quarantine"])
    write_report(activity_lines(activity_of_records(records, catalog)), part["activity"], ["activity_key"], inputs)
    typed = with_flag_words(records, strict=False)
    for word in ("status", "alarm"):
        counts = bit_counts(typed.where(F.col(f"{word}_word").isNotNull()), f"{word}_word")
        write_report(histogram_lines(counts), part[f"{word}_bits"], ["bit_index"], inputs)


def _by_date(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rows of an output in all its parts, with ``landed_on``; report lines are in ``value``."""
    reader = spark.read.option("basePath", f"{out}/{name}")
    rows = reader.parquet(f"{out}/{name}") if name in ("records", "quarantine") else reader.text(f"{out}/{name}")
    return rows.withColumn("landed_on", F.col("landed_on").cast("date"))


def night_accounts(feed: DataFrame, out: str) -> DataFrame:
    """Per landing date of ``feed``: its lines, and what the run for it has written to each output."""
    accounts = feed.where("landed_at is not null").groupBy(F.to_date("landed_at").alias("landed_on")).agg(F.count(F.lit(1)).alias("line_count"))
    rows = F.count(F.lit(1))
    bits = F.sum(F.substring_index("value", "\t", -1).cast("long"))
    measures = {"record_rows": ("records", rows), "quarantine_rows": ("quarantine", rows), "activity_rows": ("activity", rows), "status_bits": ("status_bits", bits), "alarm_bits": ("alarm_bits", bits)}
    for measure, (name, value) in measures.items():
        accounts = accounts.join(_by_date(feed.sparkSession, out, name).groupBy("landed_on").agg(value.alias(measure)), "landed_on", "left")
    return accounts.na.fill(0, list(measures))


def run_nights(feed: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Run every landing date of ``feed`` and account for its lines; lines without a landing time belong to no night."""
    dates = [r[0] for r in feed.select(F.to_date("landed_at").alias("date")).dropna().distinct().orderBy("date").collect()]
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        for run in [pool.submit(run_night, feed, catalog, out, date) for date in dates]:
            run.result()
    if not dates:
        kinds = "landed_on date, line_count long, record_rows long, quarantine_rows long, activity_rows long, status_bits long, alarm_bits long"
        return feed.sparkSession.createDataFrame([], kinds)
    return night_accounts(feed, out)


def _nightly_feed_run_sql() -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    bits = ", ".join(
        f"sum(CASE WHEN {word}_word IS NULL THEN 0 ELSE bit_count({word}_word) END) AS {word}_bits" for word in ("status", "alarm")
    )
    return f"""
WITH {RECORDS_CTES_SQL},
current AS (
  SELECT f[1] || '_' || f[2] AS vehicle_key, arg_max(f[3], line_no) AS vehicle_type
  FROM (SELECT line_no, string_split(rtrim(line, ','), ',') AS f FROM vehicle_catalog) WHERE len(f) = 3 GROUP BY 1
),
keyed AS (
  SELECT CAST(landed_at AS DATE) AS landed_on, r.*,
         CASE WHEN time_valid THEN day || '_' || slot || '_' || coalesce(vehicle_type, 'null') ELSE '' END AS activity_key
  FROM records r LEFT JOIN current USING (vehicle_key)
),
nights AS (SELECT CAST(landed_at AS DATE) AS landed_on, count(*) AS line_count, count(*) FILTER (WHERE len(f) < 18) AS short FROM raw_lines GROUP BY 1),
kept AS (
  SELECT landed_on, count(*) AS record_rows, count(DISTINCT activity_key) AS activity_rows, {bits},
         count(*) FILTER (WHERE NOT time_valid) + count(*) FILTER (WHERE status_word IS NULL) + count(*) FILTER (WHERE alarm_word IS NULL) AS bad
  FROM keyed GROUP BY landed_on
)
SELECT landed_on, line_count, coalesce(record_rows, 0) AS record_rows, short + coalesce(bad, 0) AS quarantine_rows,
       coalesce(activity_rows, 0) AS activity_rows, CAST(coalesce(status_bits, 0) AS BIGINT) AS status_bits, CAST(coalesce(alarm_bits, 0) AS BIGINT) AS alarm_bits
FROM nights LEFT JOIN kept USING (landed_on)
"""


# Reference SQL for nightly_feed_run.
NIGHTLY_FEED_RUN_SQL = _nightly_feed_run_sql()
