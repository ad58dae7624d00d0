"""What is missing over the days: feed files that never landed, and vehicles that stopped reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.plans.telemetry import telemetry_load, with_vehicle_key

#: Date, gateway and region in the path of a landed file.
LANDED_FILE = r"\A/landing/([0-9]{8})/([^/]+)/([^/]+)\.data\z"


def _path_part(group: int) -> Column:
    return F.regexp_extract("feed_path", LANDED_FILE, group)


def missing_feed_files(feed: DataFrame) -> DataFrame:
    """Runs of dates on which a gateway's file for a region did not land.

    Each pair of gateway and region should have a file a day, from its own first
    date to the latest date of any file. Paths of another form are left out.
    """
    landed = feed.select("feed_path").distinct().select(
        _path_part(2).alias("gateway"), _path_part(3).alias("region"), F.try_to_date(F.nullif(_path_part(1), F.lit("")), "yyyyMMdd").alias("date")
    ).where("date IS NOT NULL")
    latest = landed.select(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("gateway", "region").orderBy("date"))
    gaps = landed.select("gateway", "region", "date", following.alias("next"), latest.alias("latest"))
    # After a pair's last file, dates are missing up to and including the latest.
    gaps = gaps.withColumns({"first_missing": F.date_add("date", 1), "last_missing": F.date_sub(F.coalesce("next", F.date_add("latest", 1)), 1)})
    return gaps.where("first_missing <= last_missing").select(
        "gateway",
        "region",
        "first_missing",
        "last_missing",
        (F.datediff("last_missing", "first_missing") + 1).cast("long").alias("missing_files"),
        F.col("next").isNull().alias("ongoing"),
    )


def vehicle_retention(feed: DataFrame) -> DataFrame:
    """Per first date of vehicles and number of days since: how many of them reported on that day.

    Dates are those on which records landed, so wrong terminal clocks do not matter.
    A vehicle is one row with its dates after the first shuffle, however much it
    reports; what remains after the second grows with the square of the dates only.
    """
    records = with_vehicle_key(telemetry_load(feed)).select("vehicle_key", F.to_date("landed_at").alias("date"))
    vehicles = records.where("date IS NOT NULL").groupBy("vehicle_key").agg(F.collect_set("date").alias("dates"))
    days = vehicles.select(F.array_min("dates").alias("cohort"), F.explode("dates").alias("date"))
    active = days.groupBy("cohort", F.datediff("date", "cohort").alias("days_after")).agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("days_after", "n"))).alias("active"), F.max(F.date_add("cohort", F.col("days_after"))).alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))
    filled = cohorts.withColumn("latest", latest).select("cohort", "active", F.explode(F.sequence(F.lit(0), F.datediff("latest", "cohort"))).alias("days_after"))
    counted = filled.select(
        "cohort", "days_after", F.col("active")[0].alias("cohort_vehicles"), F.coalesce(F.col("active")[F.col("days_after")], F.lit(0)).alias("active_vehicles")
    )
    return counted.withColumn("share", F.col("active_vehicles") / F.col("cohort_vehicles"))


# Reference SQL for missing_feed_files: every expected date without a file, grouped into runs.
MISSING_FEED_FILES_SQL = r"""
WITH files AS (
  SELECT DISTINCT p[3] AS gateway, regexp_replace(p[4], '\.data$', '') AS region, CAST(try_strptime(p[2], '%Y%m%d') AS DATE) AS date
  FROM (SELECT string_split(ltrim(feed_path, '/'), '/') AS p FROM telemetry_feed
        WHERE regexp_full_match(feed_path, '/landing/[0-9]{8}/[^/]+/[^/]+\.data'))
  WHERE try_strptime(p[2], '%Y%m%d') IS NOT NULL
),
latest AS (SELECT max(date) AS latest FROM files),
expected AS (
  SELECT gateway, region, latest, CAST(unnest(generate_series(first, latest, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT gateway, region, min(date) AS first FROM files GROUP BY ALL), latest
),
missing AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY gateway, region ORDER BY date) AS INTEGER) AS run
  FROM expected ANTI JOIN files USING (gateway, region, date)
)
SELECT gateway, region, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_files, max(date) = any_value(latest) AS ongoing
FROM missing GROUP BY gateway, region, run
"""


def _vehicle_retention_sql() -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return f"""
WITH {RECORDS_CTES_SQL},
active AS (SELECT DISTINCT vehicle_key, CAST(landed_at AS DATE) AS date FROM records),
firsts AS (SELECT vehicle_key, min(date) AS cohort FROM active GROUP BY 1),
cohorts AS (SELECT cohort, count(*) AS cohort_vehicles FROM firsts GROUP BY 1),
spans AS (
  SELECT cohort, cohort_vehicles, unnest(range(0, (SELECT max(date) FROM active) - cohort + 1)) AS days_after FROM cohorts
),
seen AS (SELECT cohort, date - cohort AS days_after, count(*) AS n FROM active JOIN firsts USING (vehicle_key) GROUP BY ALL)
SELECT cohort, CAST(days_after AS INTEGER) AS days_after, cohort_vehicles, coalesce(n, 0) AS active_vehicles, coalesce(n, 0) / cohort_vehicles AS share
FROM spans LEFT JOIN seen USING (cohort, days_after)
"""


# Reference SQL for vehicle_retention.
VEHICLE_RETENTION_SQL = _vehicle_retention_sql()
