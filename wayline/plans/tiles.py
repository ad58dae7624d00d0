"""Heat-map data for web maps: where vehicles report, per map tile and zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions import fields as fx

LONGITUDE_FIELD = 3
LATITUDE_FIELD = 4

#: Web maps end where the projected world is a square.
MAX_LATITUDE = 85.05

_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def reported_positions(feed: DataFrame) -> DataFrame:
    """``vehicle_key``, ``longitude`` and ``latitude`` of the accepted records that give a valid position."""
    f = F.col("_fields")
    texts = F.struct(*[fx.field(f, i).alias(n) for i, n in ((fx.PLATE_FIELD, "plate"), (fx.COLOR_FIELD, "color"), (LONGITUDE_FIELD, "x"), (LATITUDE_FIELD, "y"))])
    split = feed.select(fx.split_fields(F.col("line")).alias("_fields"))
    records = split.select(F.inline(F.when(F.size(f) >= fx.TELEMETRY_MIN_FIELDS, F.array(texts))))
    degrees = [F.when(F.col(c).rlike(_DECIMAL), F.col(c).try_cast("double")).alias(n) for c, n in (("x", "longitude"), ("y", "latitude"))]
    placed = records.select(F.concat_ws("_", "plate", "color").alias("vehicle_key"), *degrees)
    return placed.where((F.col("longitude") >= -180) & (F.col("longitude") < 180) & F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE))


def fleet_map_tiles(feed: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Records and distinct vehicles per tile of the usual web map, for every zoom from 0 to ``max_zoom``.

    Records are first counted per vehicle and smallest tile. A vehicle's tiles are then
    put in an order in which those of every wider tile stand together, so a tile tells
    from the one before it at which zooms the vehicle has not been counted yet. Only
    counts per smallest tile, of which the map has a fixed number, are repeated for the
    wider ones.
    """
    size, angle = 2**max_zoom, F.radians("latitude")
    x = F.floor(size * (F.col("longitude") + 180) / 360)
    y = F.floor(size * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2)
    cells = reported_positions(feed).groupBy("vehicle_key", x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    # Binary digits read as digits to base 4: one digit per zoom says which of four tiles it is.
    of_four = [F.conv(F.bin(c), 4, 10).cast("long") for c in ("x", "y")]
    placed = cells.withColumn("place", of_four[0] + 2 * of_four[1])
    before = F.lag("place").over(Window.partitionBy("vehicle_key").orderBy("place"))
    digits = F.length(F.conv(F.col("place").bitwiseXOR(before).cast("string"), 10, 4))
    new = placed.select("x", "y", "n", F.coalesce(max_zoom + 1 - digits, F.lit(0)).alias("new_from"))
    smallest = new.groupBy("x", "y", "new_from").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("vehicles"))
    zooms = smallest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    wider = F.lit(max_zoom) - F.col("zoom")
    tile = [F.call_function("shiftright", F.col(c), wider).cast("int").alias(c) for c in ("x", "y")]
    counted = F.when(F.col("new_from") <= F.col("zoom"), F.col("vehicles")).otherwise(0)
    return zooms.groupBy("zoom", *tile).agg(F.sum("n").alias("record_count"), F.sum(counted).alias("vehicle_count"))


# Reference SQL for fleet_map_tiles.
FLEET_MAP_TILES_SQL = r"""
WITH fields AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM telemetry_feed),
placed AS (
  SELECT f[1] || '_' || f[2] AS vehicle_key, TRY_CAST(f[4] AS DOUBLE) AS lon, TRY_CAST(f[5] AS DOUBLE) AS lat
  FROM fields WHERE len(f) >= 18
   AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
),
tiles AS (
  SELECT vehicle_key, CAST(z AS INTEGER) AS zoom, CAST(floor(2**z * (lon + 180) / 360) AS INTEGER) AS x,
         CAST(floor(2**z * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y
  FROM placed, range(11) AS r(z) WHERE lon >= -180 AND lon < 180 AND lat BETWEEN -85.05 AND 85.05
)
SELECT zoom, x, y, count(*) AS record_count, count(DISTINCT vehicle_key) AS vehicle_count FROM tiles GROUP BY ALL
"""
