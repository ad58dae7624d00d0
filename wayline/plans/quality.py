"""Feed quality: resent copies, late landings and per-file health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.functions import times as tm
from wayline.plans.catalog import catalog_current, enrich_vehicle_type
from wayline.plans.telemetry import (
    telemetry_load,
    timeline_records,
    with_report_time,
    with_vehicle_key,
)

# Landing day in a landed file's path: /landing/yyyyMMdd/...
LANDING_DAY_PATTERN = r"/landing/([0-9]{8})(/|$)"


def telemetry_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct accepted line text, at its first arrival, with its copies."""
    accepted = (
        feed.select("feed_path", "line_no", "landed_at", "line")
        .where(fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS))
    )
    first = F.min_by(
        F.struct("feed_path", "line_no", "landed_at"), F.struct("landed_at", "feed_path", "line_no")
    )
    return (
        accepted.groupBy("line")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("_f.feed_path").alias("feed_path"),
            F.col("_f.line_no").alias("line_no"),
            F.col("_f.landed_at").alias("landed_at"),
            "line",
            "copies",
        )
    )


def landing_day(feed_path: F.Column) -> F.Column:
    """The date in the path segment after ``/landing/``."""
    return F.try_to_date(F.regexp_extract(feed_path, LANDING_DAY_PATTERN, 1), "yyyyMMdd")


def report_day_completeness(feed: DataFrame) -> DataFrame:
    """How much of each report day's records and vehicles has landed by each landing date."""
    landed = timeline_records(feed).select(F.col("event_date").alias("day"), "plate", F.to_date("landed_at").alias("landed_on"))
    by_plate = landed.groupBy("day", "plate", "landed_on").agg(F.count(F.lit(1)).alias("records"))
    # A plate counts on the first date that brings it; it has one row per landing date.
    nth = F.row_number().over(Window.partitionBy("day", "plate").orderBy("landed_on"))
    by_date = by_plate.withColumn("is_new", (nth == 1).cast("long")).groupBy("day", "landed_on").agg(
        F.sum("records").alias("new_records"), F.sum("is_new").alias("new_vehicles")
    )
    day = Window.partitionBy("day")
    so_far = day.orderBy("landed_on")
    return by_date.select(
        "day",
        "landed_on",
        "new_records",
        F.sum("new_records").over(so_far).alias("records_so_far"),
        F.sum("new_vehicles").over(so_far).alias("vehicles_so_far"),
        (F.sum("new_records").over(so_far) / F.sum("new_records").over(day)).alias("record_share"),
        (F.sum("new_vehicles").over(so_far) / F.sum("new_vehicles").over(day)).alias("vehicle_share"),
    )


def late_reports(feed: DataFrame) -> DataFrame:
    """Accepted reports landed after their report day, with how late they were."""
    recs = timeline_records(feed).withColumn("landing_day", landing_day(F.col("feed_path")))
    slot_start = F.make_timestamp_ntz(
        F.year("event_date"),
        F.month("event_date"),
        F.dayofmonth("event_date"),
        F.floor(F.col("minute_of_day") / 60),
        F.col("minute_of_day") % 60,
        F.lit(0),
    )
    seconds = tm.seconds_between(slot_start, F.col("landed_at"))
    return recs.where(F.col("event_date") < F.col("landing_day")).select(
        "feed_path",
        "line_no",
        "plate",
        F.col("event_date").alias("day"),
        "landing_day",
        F.datediff("landing_day", "event_date").cast("int").alias("late_days"),
        F.floor(seconds / 60).cast("long").alias("late_minutes"),
    )


def feed_file_quality(feed: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, rejected, blank, unreadable times, resent copies."""
    lines = feed.select(
        "feed_path",
        "landed_at",
        "line",
        fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS).alias("_acc"),
        fx.field(fx.split_fields(F.col("line")), fx.TIME_FIELD).alias("ts_raw"),
    )
    with_time = with_report_time(lines)
    return (
        with_time.groupBy("feed_path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(F.col("_acc"), 1)).alias("accepted"),
            F.count(F.when(F.col("line") == "", 1)).alias("blank_lines"),
            F.count(F.when(F.col("_acc") & ~F.col("time_valid"), 1)).alias("invalid_time"),
            # Digests, so that whole lines are not shuffled only to be counted.
            F.count_distinct(F.when(F.col("_acc"), F.unhex(F.sha2("line", 256)))).alias("_distinct"),
        )
        .select(
            "feed_path",
            "landed_at",
            "line_count",
            "accepted",
            (F.col("line_count") - F.col("accepted")).alias("rejected"),
            "blank_lines",
            "invalid_time",
            (F.col("accepted") - F.col("_distinct")).alias("repeated_lines"),
        )
    )


# Gateway folder of a landed file: /landing/yyyyMMdd/<gateway>/...
GATEWAY_PATTERN = r"/landing/[0-9]{8}/([^/]+)/"


def gateway_health(feed: DataFrame) -> DataFrame:
    """Per landing day and gateway: files, lines, rejects, unreadable times, late records.

    A gateway is the folder below the landing day in a file's path. Late
    records are accepted records whose report day is a real date before the
    landing day. One aggregation over the lines, so a gateway that floods
    the feed is folded on every task before the shuffle.
    """
    lines = feed.select(
        "feed_path",
        fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS).alias("_acc"),
        fx.field(fx.split_fields(F.col("line")), fx.TIME_FIELD).alias("ts_raw"),
    )
    timed = with_report_time(lines).withColumn("_date", tm.calendar_day(F.col("day")))
    keyed = timed.select(
        landing_day(F.col("feed_path")).alias("landing_day"),
        F.regexp_extract("feed_path", GATEWAY_PATTERN, 1).alias("gateway"),
        "feed_path",
        "_acc",
        "time_valid",
        "_date",
    )
    accepted = F.col("_acc")
    return keyed.groupBy("landing_day", "gateway").agg(
        F.count_distinct("feed_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & ~F.col("time_valid"), 1)).alias("invalid_time"),
        F.count(F.when(accepted & (F.col("_date") < F.col("landing_day")), 1)).alias("late_records"),
    )


def telemetry_enriched(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every accepted record with its current catalog type (null when unlisted)."""
    recs = with_vehicle_key(telemetry_load(feed))
    return enrich_vehicle_type(recs, catalog_current(catalog)).select(
        "feed_path", "line_no", "plate", "plate_color", "vehicle_key", "vehicle_type"
    )


def vehicle_first_last_seen(feed: DataFrame) -> DataFrame:
    """Per vehicle: first and last report time, days seen and records."""
    return timeline_records(feed).groupBy("vehicle_key").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("event_date").cast("int").alias("days_seen"),
        F.count(F.lit(1)).alias("record_count"),
    )


def _quality_sql(body: str) -> str:
    from wayline.plans.catalog import CATALOG_CTES_SQL
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + "," + CATALOG_CTES_SQL + body


# Reference SQL for telemetry_dedup.
TELEMETRY_DEDUP_SQL = _quality_sql("""
SELECT arg_min(feed_path, (landed_at, feed_path, line_no)) AS feed_path,
       arg_min(line_no, (landed_at, feed_path, line_no)) AS line_no,
       min(landed_at) AS landed_at, line, count(*) AS copies
FROM accepted GROUP BY line
""")

# Reference SQL for late_reports.
LATE_REPORTS_SQL = _quality_sql("""
SELECT feed_path, line_no, plate, event_date AS day, landing_day,
       CAST(landing_day - event_date AS INTEGER) AS late_days,
       CAST(floor(epoch(landed_at - (CAST(event_date AS TIMESTAMP) + to_minutes(minute_of_day))) / 60) AS BIGINT)
         AS late_minutes
FROM (SELECT *, TRY_CAST(strptime(regexp_extract(feed_path, '/landing/([0-9]{8})(/|$)', 1), '%Y%m%d') AS DATE)
                  AS landing_day FROM timeline)
WHERE event_date < landing_day
""")

# Reference SQL for feed_file_quality.
FEED_FILE_QUALITY_SQL = _quality_sql("""
SELECT l.feed_path, max(l.landed_at) AS landed_at, count(*) AS line_count,
       count(r.line_no) AS accepted, count(*) - count(r.line_no) AS rejected,
       count(*) FILTER (WHERE l.line = '') AS blank_lines,
       count(*) FILTER (WHERE r.line_no IS NOT NULL AND NOT r.time_valid) AS invalid_time,
       count(r.line_no) - count(DISTINCT r.line) AS repeated_lines
FROM telemetry_feed l LEFT JOIN records r ON l.feed_path = r.feed_path AND l.line_no = r.line_no
GROUP BY l.feed_path
""")

# Reference SQL for gateway_health.
GATEWAY_HEALTH_SQL = _quality_sql("""
SELECT CAST(try_strptime(regexp_extract(l.feed_path, '/landing/([0-9]{8})(/|$)', 1), '%Y%m%d') AS DATE) AS landing_day,
       regexp_extract(l.feed_path, '/landing/[0-9]{8}/([^/]+)/', 1) AS gateway,
       count(DISTINCT l.feed_path) AS files, count(*) AS lines,
       count(*) - count(r.line_no) AS rejected,
       count(*) FILTER (WHERE r.line_no IS NOT NULL AND NOT r.time_valid) AS invalid_time,
       count(*) FILTER (WHERE t.line_no IS NOT NULL AND t.event_date <
           CAST(try_strptime(regexp_extract(l.feed_path, '/landing/([0-9]{8})(/|$)', 1), '%Y%m%d') AS DATE)) AS late_records
FROM telemetry_feed l
LEFT JOIN records r ON l.feed_path = r.feed_path AND l.line_no = r.line_no
LEFT JOIN timeline t ON l.feed_path = t.feed_path AND l.line_no = t.line_no
GROUP BY 1, 2
""")

# Reference SQL for telemetry_enriched.
TELEMETRY_ENRICHED_SQL = _quality_sql("""
SELECT r.feed_path, r.line_no, r.plate, r.plate_color, r.vehicle_key, c.vehicle_type
FROM records r LEFT JOIN cat_current c ON r.vehicle_key = c.vehicle_key
""")

# Reference SQL for vehicle_first_last_seen.
VEHICLE_FIRST_LAST_SEEN_SQL = _quality_sql("""
SELECT vehicle_key, min(event_time) AS first_seen, max(event_time) AS last_seen,
       CAST(count(DISTINCT event_date) AS INTEGER) AS days_seen, count(*) AS record_count
FROM timeline GROUP BY vehicle_key
""")

# Reference SQL for report_day_completeness.
REPORT_DAY_COMPLETENESS_SQL = _quality_sql("""
SELECT d.day, d.landed_on, count(*) FILTER (WHERE t.landed_at::DATE = d.landed_on) AS new_records,
       count(*) FILTER (WHERE t.landed_at::DATE <= d.landed_on) AS records_so_far,
       count(DISTINCT plate) FILTER (WHERE t.landed_at::DATE <= d.landed_on) AS vehicles_so_far,
       count(*) FILTER (WHERE t.landed_at::DATE <= d.landed_on) / count(*) AS record_share,
       count(DISTINCT plate) FILTER (WHERE t.landed_at::DATE <= d.landed_on) / count(DISTINCT plate) AS vehicle_share
FROM (SELECT DISTINCT event_date AS day, landed_at::DATE AS landed_on FROM timeline) d
JOIN timeline t ON t.event_date = d.day GROUP BY d.day, d.landed_on
""")
