"""Vehicle activity: distinct vehicles and records per report day, slot and type.

Records are first folded into *slot cells*, one row per vehicle, plate,
report day and slot with its record count. Map-side partial aggregation
builds the cells, so a terminal that floods the feed contributes one row per
slot and task rather than one per record, and every later join and
aggregation works on the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wayline.operators.topk import top_n_per_group
from wayline.plans.catalog import catalog_current, enrich_vehicle_type
from wayline.plans.telemetry import telemetry_load, with_report_time, with_vehicle_key

NULL_TYPE = "null"


def _keyed_timed(feed: DataFrame) -> DataFrame:
    return with_report_time(with_vehicle_key(telemetry_load(feed)))


def record_cells(records: DataFrame) -> DataFrame:
    """Record counts per vehicle_key, plate, day and slot of accepted records; day and slot are null for a bad time."""
    return _cells(with_report_time(with_vehicle_key(records)))


def _cells(timed: DataFrame) -> DataFrame:
    return timed.groupBy("vehicle_key", "plate", "plate_color", "day", "slot").agg(F.count(F.lit(1)).alias("records"))


def slot_cells(feed: DataFrame, valid_only: bool = True) -> DataFrame:
    """Record counts per vehicle_key, plate, day and slot.

    With ``valid_only`` false, records with an unreadable time form cells
    with null day and slot.
    """
    recs = _keyed_timed(feed)
    if valid_only:
        recs = recs.where("time_valid")
    return _cells(recs)


def typed_cells(feed: DataFrame, catalog: DataFrame, valid_only: bool = True) -> DataFrame:
    """Slot cells with the current catalog type; a miss is the text ``null``."""
    return with_type(slot_cells(feed, valid_only), catalog)


def with_type(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """``cells`` with the current type of their vehicle_key, or the text ``null``."""
    cells = enrich_vehicle_type(cells, catalog_current(catalog))
    return cells.withColumn("vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE)))


def activity_key(day: F.Column, slot: F.Column, vehicle_type: F.Column) -> F.Column:
    """``day_slot_type``, or the empty text when the time was unreadable."""
    return F.when(day.isNull(), F.lit("")).otherwise(F.concat_ws("_", day, slot.cast("string"), vehicle_type))


def vehicle_activity(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flagship activity table, one row per activity_key.

    vehicle_count counts distinct plates (a plate in two colours counts
    once), record_count counts records including resent copies. Records with
    an unreadable time share the empty key with null day, slot and type.
    """
    return activity_of_records(telemetry_load(feed), catalog)


def activity_of_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`vehicle_activity` of accepted records, as stored by an earlier run."""
    return activity_of_cells(record_cells(records), catalog)


def activity_of_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`vehicle_activity` of slot cells; several cells of one vehicle and slot are added up."""
    return activity_groups(with_type(cells, catalog)).agg(
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
    )


def activity_groups(cells: DataFrame) -> GroupedData:
    """Typed cells grouped by activity_key together with its day, slot and type.

    A readable day text holds only digits, dashes and blanks, and the slot is
    a number, so the key determines all three and the extra grouping columns
    add no groups; they let Spark use hash aggregation throughout.
    """
    valid = F.col("day").isNotNull()
    keyed = cells.select(
        activity_key(F.col("day"), F.col("slot"), F.col("vehicle_type")).alias("activity_key"),
        "day",
        "slot",
        F.when(valid, F.col("vehicle_type")).alias("vehicle_type"),
        "plate",
        "records",
    )
    return keyed.groupBy("activity_key", "day", "slot", "vehicle_type")


def activity_by_day_type(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per report day and type: distinct plates, records and active slots."""
    return typed_cells(feed, catalog).groupBy("day", "vehicle_type").agg(
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
        F.count_distinct("slot").cast("int").alias("active_slots"),
    )


def activity_by_hour(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per report day, hour of day and type: distinct plates and records."""
    # The hour is taken from the minute of day, since a slot can straddle
    # two hours (slot 12 is 00:59-01:03).
    recs = enrich_vehicle_type(
        _keyed_timed(feed).where("time_valid")
        .groupBy("vehicle_key", "plate", "day", F.floor(F.col("minute_of_day") / 60).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records")),
        catalog_current(catalog),
    ).withColumn("vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE)))
    return recs.groupBy("day", "hour", "vehicle_type").agg(
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
    )


def fleet_daily_summary(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per report day: records, vehicles, and the part the catalog cannot type."""
    cells = enrich_vehicle_type(slot_cells(feed), catalog_current(catalog))
    listed = F.col("vehicle_type").isNotNull()
    return (
        cells.groupBy("day")
        .agg(
            F.sum("records").cast("long").alias("record_count"),
            F.count_distinct("plate").alias("vehicle_count"),
            F.sum(F.when(~listed, F.col("records")).otherwise(0)).cast("long").alias("unlisted_records"),
            F.count_distinct(F.when(listed, F.col("plate"))).alias("typed_vehicles"),
        )
        .withColumn("unlisted_share", F.col("unlisted_records") / F.col("record_count"))
        .select("day", "record_count", "vehicle_count", "unlisted_records", "unlisted_share", "typed_vehicles")
    )


def busiest_slots_top10(feed: DataFrame, n: int = 10) -> DataFrame:
    """Per report day, the ``n`` slots with the most distinct vehicles."""
    per_slot = slot_cells(feed).groupBy("day", "slot").agg(
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
    )
    order = Window.partitionBy("day").orderBy(
        F.desc("vehicle_count"), F.desc("record_count"), F.asc("slot")
    )
    return (
        per_slot.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "slot", "vehicle_count", "record_count")
    )


def activity_day_over_day(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per type and calendar day: distinct plates and change against the day before."""
    cells = typed_cells(feed, catalog).withColumn(
        "date", F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("day", "yyyy-MM-dd"))
    ).where(F.col("date").isNotNull())
    daily = cells.groupBy("vehicle_type", "date").agg(F.count_distinct("plate").alias("vehicle_count"))
    prev = daily.select(
        "vehicle_type",
        F.date_add("date", 1).alias("date"),
        F.col("vehicle_count").alias("prev_vehicle_count"),
    )
    return daily.join(prev, ["vehicle_type", "date"], "left").select(
        "vehicle_type",
        F.col("date").alias("day"),
        "vehicle_count",
        "prev_vehicle_count",
        (F.col("vehicle_count") - F.col("prev_vehicle_count")).alias("change"),
    )


def rolling_hour_vehicles(feed: DataFrame, catalog: DataFrame, width: int = 12) -> DataFrame:
    """Per active (day, slot, type): plates in the slot and in the trailing hour.

    Each vehicle's (day, type, slot) cell is copied to the ``width`` window
    ends it belongs to, marked when the end is its own slot. Counting per
    (end, plate) and then per end gives both the hour's and the slot's
    distinct plates without a join; an end is an active slot when some plate
    reported in it. Windows never cross days.
    """
    cells = typed_cells(feed, catalog)
    spread = cells.select(
        "day",
        "vehicle_type",
        "plate",
        "records",
        F.col("slot").alias("_own"),
        F.explode(F.sequence(F.col("slot"), F.col("slot") + (width - 1))).alias("slot"),
    )
    per_plate = spread.groupBy("day", "slot", "vehicle_type", "plate").agg(
        F.sum("records").alias("records"),
        F.max((F.col("_own") == F.col("slot")).cast("int")).alias("_in_slot"),
    )
    return (
        per_plate.groupBy("day", "slot", "vehicle_type")
        .agg(
            F.sum("_in_slot").cast("long").alias("slot_vehicles"),
            F.count(F.lit(1)).alias("hour_vehicles"),
            F.sum("records").cast("long").alias("hour_records"),
        )
        .where(F.col("slot_vehicles") > 0)
        .select("day", "slot", "vehicle_type", "slot_vehicles", "hour_vehicles", "hour_records")
    )


def unlisted_vehicles(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reporting vehicles without an accepted catalog line, with their volume."""
    from wayline.plans.catalog import catalog_load

    cells = slot_cells(feed, valid_only=False)
    per_vehicle = cells.groupBy("vehicle_key").agg(
        F.min(F.struct("plate", "plate_color")).alias("_pc"),
        F.sum("records").cast("long").alias("record_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    listed = catalog_load(catalog).select("vehicle_key").distinct()
    return (
        per_vehicle.join(listed, "vehicle_key", "left_anti")
        .select(
            "vehicle_key",
            F.col("_pc.plate").alias("plate"),
            F.col("_pc.plate_color").alias("plate_color"),
            "record_count",
            "first_day",
            "last_day",
        )
    )


def vehicle_report_share_top5(feed: DataFrame, n: int = 5) -> DataFrame:
    """Per report day, the ``n`` vehicles sending most reports and their share."""
    per_vehicle = slot_cells(feed).groupBy("day", "vehicle_key").agg(
        F.sum("records").cast("long").alias("record_count")
    )
    day_totals = per_vehicle.groupBy("day").agg(F.sum("record_count").alias("_day_total"))
    top = top_n_per_group(
        per_vehicle, ["day"], [F.desc("record_count"), F.asc("vehicle_key")], n, ["vehicle_key"]
    )
    return top.join(day_totals, "day").select(
        "day",
        "rank",
        "vehicle_key",
        "record_count",
        (F.col("record_count") / F.col("_day_total")).alias("share"),
    )


def activity_rollup(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Activity per (day, type), per day and over the whole feed, in one result."""
    cells = typed_cells(feed, catalog).groupBy("day", "vehicle_type", "plate").agg(
        F.sum("records").alias("records")
    )
    rolled = cells.rollup("day", "vehicle_type").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
    )
    level = F.when(F.col("_gid") == 0, "day_type").when(F.col("_gid") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "vehicle_type", "vehicle_count", "record_count")


def vehicle_day_presence(feed: DataFrame) -> DataFrame:
    """Per vehicle and report day: records, active slots, first and last slot."""
    return slot_cells(feed).groupBy("vehicle_key", "day").agg(
        F.sum("records").cast("long").alias("record_count"),
        F.count_distinct("slot").cast("int").alias("active_slots"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )


def vehicle_type_census(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per current catalog type: listed keys, those reporting, and their records."""
    per_key = slot_cells(feed, valid_only=False).groupBy("vehicle_key").agg(
        F.sum("records").alias("records")
    )
    current = catalog_current(catalog).select("vehicle_key", "vehicle_type")
    joined = current.join(per_key, "vehicle_key", "left")
    return joined.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("listed_vehicles"),
        F.count("records").alias("reporting_vehicles"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("record_count"),
    )


def region_of(feed_path: F.Column) -> F.Column:
    """The landing region of a feed file: its base name up to the first dot."""
    return F.substring_index(F.substring_index(feed_path, "/", -1), ".", 1)


def activity_by_region(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per landing region, report day and type: distinct plates and records.

    The region is the feed file's base name (``410000`` for
    ``.../410000.data``), the unit in which feeds are landed and reports are
    often run; only records with a readable time count.
    """
    recs = _keyed_timed(feed).where("time_valid").withColumn("region", region_of(F.col("feed_path")))
    cells = recs.groupBy("region", "vehicle_key", "plate", "day").agg(F.count(F.lit(1)).alias("records"))
    typed = enrich_vehicle_type(cells, catalog_current(catalog)).withColumn(
        "vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE))
    )
    return typed.groupBy("region", "day", "vehicle_type").agg(
        F.count_distinct("plate").alias("vehicle_count"),
        F.sum("records").cast("long").alias("record_count"),
    )


def silent_listed_vehicles(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current catalog vehicles with no accepted record in the feed."""
    reporting = slot_cells(feed, valid_only=False).select("vehicle_key").distinct()
    return catalog_current(catalog).join(reporting, "vehicle_key", "left_anti").select(
        "vehicle_key", "plate", "plate_color", "vehicle_type", "line_no"
    )


def plate_multi_color(feed: DataFrame) -> DataFrame:
    """Plates reported under two or more colour texts."""
    return (
        slot_cells(feed, valid_only=False)
        .groupBy("plate")
        .agg(
            F.array_sort(F.collect_set("plate_color")).alias("colors"),
            F.sum("records").cast("long").alias("record_count"),
        )
        .withColumn("color_count", F.size("colors"))
        .where(F.col("color_count") >= 2)
        .select("plate", "color_count", "colors", "record_count")
    )


def _typed_sql(body: str) -> str:
    from wayline.plans.catalog import CATALOG_CTES_SQL
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    typed = """,
typed AS (
  SELECT r.*, c.vehicle_key IS NOT NULL AS listed, coalesce(c.vehicle_type, 'null') AS vtype
  FROM records r LEFT JOIN cat_current c ON r.vehicle_key = c.vehicle_key
)
"""
    return "WITH " + RECORDS_CTES_SQL + "," + CATALOG_CTES_SQL + typed + body


# Reference SQL for vehicle_activity.
VEHICLE_ACTIVITY_SQL = _typed_sql("""
SELECT CASE WHEN time_valid THEN day || '_' || CAST(slot AS VARCHAR) || '_' || vtype ELSE '' END AS activity_key,
       min(day) AS day, min(slot) AS slot, min(CASE WHEN time_valid THEN vtype END) AS vehicle_type,
       count(DISTINCT plate) AS vehicle_count, count(*) AS record_count
FROM typed GROUP BY 1
""")

# Reference SQL for activity_by_day_type.
ACTIVITY_BY_DAY_TYPE_SQL = _typed_sql("""
SELECT day, vtype AS vehicle_type, count(DISTINCT plate) AS vehicle_count, count(*) AS record_count,
       CAST(count(DISTINCT slot) AS INTEGER) AS active_slots
FROM typed WHERE time_valid GROUP BY 1, 2
""")

# Reference SQL for activity_by_hour.
ACTIVITY_BY_HOUR_SQL = _typed_sql("""
SELECT day, CAST(minute_of_day // 60 AS INTEGER) AS hour, vtype AS vehicle_type,
       count(DISTINCT plate) AS vehicle_count, count(*) AS record_count
FROM typed WHERE time_valid GROUP BY 1, 2, 3
""")

# Reference SQL for fleet_daily_summary.
FLEET_DAILY_SUMMARY_SQL = _typed_sql("""
SELECT day, count(*) AS record_count, count(DISTINCT plate) AS vehicle_count,
       CAST(sum(CASE WHEN listed THEN 0 ELSE 1 END) AS BIGINT) AS unlisted_records,
       sum(CASE WHEN listed THEN 0 ELSE 1 END) / count(*) AS unlisted_share,
       count(DISTINCT CASE WHEN listed THEN plate END) AS typed_vehicles
FROM typed WHERE time_valid GROUP BY 1
""")

# Reference SQL for busiest_slots_top10.
BUSIEST_SLOTS_TOP10_SQL = _typed_sql("""
SELECT day, rank, slot, vehicle_count, record_count FROM (
  SELECT day, slot, vehicle_count, record_count,
         CAST(row_number() OVER (PARTITION BY day ORDER BY vehicle_count DESC, record_count DESC, slot) AS INTEGER) AS rank
  FROM (SELECT day, slot, count(DISTINCT plate) AS vehicle_count, count(*) AS record_count
        FROM records WHERE time_valid GROUP BY 1, 2)
) WHERE rank <= 10
""")

# Reference SQL for activity_day_over_day.
ACTIVITY_DAY_OVER_DAY_SQL = _typed_sql("""
SELECT a.vehicle_type, a.day, a.vehicle_count, b.vehicle_count AS prev_vehicle_count,
       a.vehicle_count - b.vehicle_count AS change
FROM (SELECT vtype AS vehicle_type, d AS day, count(DISTINCT plate) AS vehicle_count
      FROM (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE) END AS d
            FROM typed WHERE time_valid)
      WHERE d IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT vtype AS vehicle_type, d AS day, count(DISTINCT plate) AS vehicle_count
      FROM (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE) END AS d
            FROM typed WHERE time_valid)
      WHERE d IS NOT NULL GROUP BY 1, 2) b
  ON a.vehicle_type = b.vehicle_type AND b.day = CAST(a.day - INTERVAL 1 DAY AS DATE)
""")

# Reference SQL for rolling_hour_vehicles.
ROLLING_HOUR_VEHICLES_SQL = _typed_sql("""
SELECT a.day, a.slot, a.vtype AS vehicle_type, a.slot_vehicles,
       count(DISTINCT t.plate) AS hour_vehicles, count(*) AS hour_records
FROM (SELECT day, slot, vtype, count(DISTINCT plate) AS slot_vehicles
      FROM typed WHERE time_valid GROUP BY 1, 2, 3) a
JOIN typed t ON t.time_valid AND t.day = a.day AND t.vtype = a.vtype
            AND t.slot BETWEEN a.slot - 11 AND a.slot
GROUP BY 1, 2, 3, 4
""")

# Reference SQL for unlisted_vehicles.
UNLISTED_VEHICLES_SQL = _typed_sql("""
SELECT vehicle_key, min(plate) AS plate, min(plate_color) AS plate_color, count(*) AS record_count,
       min(day) AS first_day, max(day) AS last_day
FROM records
WHERE vehicle_key NOT IN (SELECT vehicle_key FROM cat_lines)
GROUP BY 1
""")

# Reference SQL for vehicle_report_share_top5.
VEHICLE_REPORT_SHARE_TOP5_SQL = _typed_sql("""
SELECT day, rank, vehicle_key, record_count, share FROM (
  SELECT day, vehicle_key, record_count,
         record_count / sum(record_count) OVER (PARTITION BY day) AS share,
         CAST(row_number() OVER (PARTITION BY day ORDER BY record_count DESC, vehicle_key) AS INTEGER) AS rank
  FROM (SELECT day, vehicle_key, count(*) AS record_count FROM records WHERE time_valid GROUP BY 1, 2)
) WHERE rank <= 5
""")

# Reference SQL for activity_rollup.
ACTIVITY_ROLLUP_SQL = _typed_sql("""
SELECT CASE grouping(day, vtype) WHEN 0 THEN 'day_type' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, vtype AS vehicle_type, count(DISTINCT plate) AS vehicle_count, count(*) AS record_count
FROM typed WHERE time_valid GROUP BY ROLLUP (day, vtype)
""")

# Reference SQL for vehicle_day_presence.
VEHICLE_DAY_PRESENCE_SQL = _typed_sql("""
SELECT vehicle_key, day, count(*) AS record_count, CAST(count(DISTINCT slot) AS INTEGER) AS active_slots,
       min(slot) AS first_slot, max(slot) AS last_slot
FROM records WHERE time_valid GROUP BY 1, 2
""")

# Reference SQL for vehicle_type_census.
VEHICLE_TYPE_CENSUS_SQL = _typed_sql("""
SELECT c.vehicle_type, count(*) AS listed_vehicles, count(r.n) AS reporting_vehicles,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS record_count
FROM cat_current c
LEFT JOIN (SELECT vehicle_key, count(*) AS n FROM records GROUP BY 1) r ON c.vehicle_key = r.vehicle_key
GROUP BY 1
""")

# Reference SQL for activity_by_region.
ACTIVITY_BY_REGION_SQL = _typed_sql("""
SELECT split_part(regexp_extract(feed_path, '[^/]*$'), '.', 1) AS region, day, vtype AS vehicle_type,
       count(DISTINCT plate) AS vehicle_count, count(*) AS record_count
FROM typed WHERE time_valid GROUP BY 1, 2, 3
""")

# Reference SQL for silent_listed_vehicles.
SILENT_LISTED_VEHICLES_SQL = _typed_sql("""
SELECT vehicle_key, plate, plate_color, vehicle_type, line_no FROM cat_current
WHERE vehicle_key NOT IN (SELECT vehicle_key FROM records)
""")

# Reference SQL for plate_multi_color.
PLATE_MULTI_COLOR_SQL = _typed_sql("""
SELECT plate, CAST(count(DISTINCT plate_color) AS INTEGER) AS color_count,
       list_sort(list(DISTINCT plate_color)) AS colors, count(*) AS record_count
FROM records GROUP BY 1 HAVING count(DISTINCT plate_color) >= 2
""")
