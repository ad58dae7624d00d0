"""Vehicle catalog: raw ``plate,plate_colour,vehicle_type`` lines.

Only lines of exactly three fields (trailing empty fields dropped) are
accepted. The lookup key is the text ``plate_colour``, so plate ``F_6`` with
colour ``1`` and plate ``F`` with colour ``6_1`` share a key. When a key is
registered several times, the line with the largest ``line_no`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.operators.latest import latest_per_key
from wayline.operators.sequence import ordered_scan


def catalog_load(catalog: DataFrame) -> DataFrame:
    """Accepted catalog lines split into plate, colour and type, with vehicle_key."""
    f = F.col("_fields")
    return (
        catalog.where(fx.has_exact_fields(F.col("line"), fx.CATALOG_FIELDS))
        .select("line_no", fx.split_fields(F.col("line")).alias("_fields"))
        .select(
            "line_no",
            fx.field(f, 0).alias("plate"),
            fx.field(f, 1).alias("plate_color"),
            fx.field(f, 2).alias("vehicle_type"),
        )
        .withColumn("vehicle_key", F.concat_ws("_", "plate", "plate_color"))
    )


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Catalog lines without exactly three fields, with their field count."""
    return (
        catalog.select("line_no", "line", fx.field_count(fx.split_fields(F.col("line"))).alias("field_count"))
        .where(F.col("field_count") != fx.CATALOG_FIELDS)
    )


def catalog_current(catalog: DataFrame) -> DataFrame:
    """One row per vehicle_key: the accepted line with the largest line_no."""
    return latest_per_key(catalog_load(catalog), ["vehicle_key"], "line_no").select(
        "vehicle_key", "plate", "plate_color", "vehicle_type", "line_no"
    )


def catalog_type_conflicts(catalog: DataFrame) -> DataFrame:
    """Keys whose accepted lines carry two or more distinct type texts."""
    return (
        catalog_load(catalog)
        .groupBy("vehicle_key")
        .agg(
            F.array_sort(F.collect_set("vehicle_type")).alias("types"),
            F.max_by("vehicle_type", "line_no").alias("current_type"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .withColumn("type_count", F.size("types"))
        .where(F.col("type_count") >= 2)
        .select("vehicle_key", "type_count", "types", "current_type", "line_count")
    )


def catalog_history(catalog: DataFrame) -> DataFrame:
    """Each key's succession of types in line order, with the lines each version held.

    A new version starts only where the type text changes; repeats extend
    the current version. Versions are numbered by an ordered scan over
    (key, line_no) that is cut into chunks, so a key registered very many
    times is not ordered in one task; each version's end is the start of
    the next one, found by an equi-join on (key, version + 1).
    """
    lines = catalog_load(catalog).select("vehicle_key", "line_no", "vehicle_type")

    def changes(prev, cur):
        return F.when(prev("vehicle_type").isNull() | (prev("vehicle_type") != cur("vehicle_type")), 1).otherwise(0)

    scanned = ordered_scan(lines, ["vehicle_key"], ["line_no"], previous=["vehicle_type"], step=("_start", changes))
    starts = scanned.where(
        F.col("prev_vehicle_type").isNull() | (F.col("prev_vehicle_type") != F.col("vehicle_type"))
    ).select(
        "vehicle_key",
        F.col("run__start").cast("int").alias("version"),
        "vehicle_type",
        F.col("line_no").alias("from_line_no"),
    )
    following = starts.select(
        "vehicle_key", (F.col("version") - 1).alias("version"), F.col("from_line_no").alias("to_line_no")
    )
    return starts.join(following, ["vehicle_key", "version"], "left").select(
        "vehicle_key",
        "version",
        "vehicle_type",
        "from_line_no",
        "to_line_no",
        F.col("to_line_no").isNull().alias("is_current"),
    )


def enrich_vehicle_type(records: DataFrame, current: DataFrame) -> DataFrame:
    """Left join of records (with vehicle_key) to the current catalog's type.

    Records whose vehicle the catalog lacks keep a null type; the catalog has
    one row per key, so records are never multiplied. No join strategy is
    forced: Spark broadcasts the catalog when its measured size is under the
    broadcast threshold and otherwise shuffles both sides, with adaptive
    execution splitting a skewed vehicle's partition.
    """
    return records.join(current.select("vehicle_key", "vehicle_type"), "vehicle_key", "left")


# Reference SQL (DuckDB) CTEs for the catalog rules: ``cat_lines`` (accepted
# lines), ``cat_rejects`` and ``cat_current`` (one row per key, last line wins).
CATALOG_CTES_SQL = r"""
cat_split AS (
  SELECT line_no, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM vehicle_catalog
),
cat_lines AS (
  SELECT line_no, f[1] AS plate, f[2] AS plate_color, f[3] AS vehicle_type,
         f[1] || '_' || f[2] AS vehicle_key
  FROM cat_split WHERE len(f) = 3
),
cat_current AS (
  SELECT vehicle_key, arg_max(plate, line_no) AS plate, arg_max(plate_color, line_no) AS plate_color,
         arg_max(vehicle_type, line_no) AS vehicle_type, max(line_no) AS line_no
  FROM cat_lines GROUP BY vehicle_key
)
"""

# Reference SQL for catalog_load.
CATALOG_LOAD_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT line_no, plate, plate_color, vehicle_type, vehicle_key FROM cat_lines
"""

# Reference SQL for catalog_rejects.
CATALOG_REJECTS_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT line_no, line, CAST(len(f) AS INTEGER) AS field_count FROM cat_split WHERE len(f) <> 3
"""

# Reference SQL for catalog_current.
CATALOG_CURRENT_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT vehicle_key, plate, plate_color, vehicle_type, line_no FROM cat_current
"""

# Reference SQL for catalog_type_conflicts.
CATALOG_TYPE_CONFLICTS_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT vehicle_key, CAST(count(DISTINCT vehicle_type) AS INTEGER) AS type_count,
       list_sort(list(DISTINCT vehicle_type)) AS types,
       arg_max(vehicle_type, line_no) AS current_type, count(*) AS line_count
FROM cat_lines GROUP BY vehicle_key HAVING count(DISTINCT vehicle_type) >= 2
"""

# Reference SQL for catalog_history.
CATALOG_HISTORY_SQL = "WITH " + CATALOG_CTES_SQL + """,
marked AS (
  SELECT *, lag(vehicle_type) OVER (PARTITION BY vehicle_key ORDER BY line_no) AS prev_type,
         row_number() OVER (PARTITION BY vehicle_key ORDER BY line_no) AS rn
  FROM cat_lines
),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev_type <> vehicle_type)
SELECT vehicle_key,
       CAST(row_number() OVER (PARTITION BY vehicle_key ORDER BY line_no) AS INTEGER) AS version,
       vehicle_type, line_no AS from_line_no,
       lead(line_no) OVER (PARTITION BY vehicle_key ORDER BY line_no) AS to_line_no,
       lead(line_no) OVER (PARTITION BY vehicle_key ORDER BY line_no) IS NULL AS is_current
FROM starts
"""
