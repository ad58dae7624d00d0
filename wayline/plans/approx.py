"""Approximate activity and text statistics for very large feeds.

Distinct vehicles are estimated with HyperLogLog sketches, which are
aggregated partially on every task and merged, so no set of plates is ever
held in one place. The daily estimate keeps DataSketches HLL sketches,
which can be stored and unioned later across days or feed parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.tokens import tokens
from wayline.operators.sketches import heavy_hitters
from wayline.plans.activity import NULL_TYPE, activity_groups, typed_cells

# Relative standard deviation of the per-slot distinct-plate estimate.
SLOT_RSD = 0.02
# log2 of the number of HLL buckets of the daily sketches (about 0.8% error).
DAILY_LG_K = 14


def approx_vehicles_per_slot(feed: DataFrame, catalog: DataFrame, rsd: float = SLOT_RSD) -> DataFrame:
    """The flagship groups with exact record counts and estimated distinct plates."""
    return activity_groups(typed_cells(feed, catalog, valid_only=False)).agg(
        F.approx_count_distinct("plate", rsd).cast("double").alias("vehicle_count_est"),
        F.sum("records").cast("long").alias("record_count"),
    )


def daily_vehicle_sketches(feed: DataFrame, catalog: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Per (day, vehicle_type): an HLL sketch of the plates and the record count.

    Sketches of different days or feed parts combine with ``hll_union_agg``.
    """
    cells = typed_cells(feed, catalog)
    return cells.groupBy("day", "vehicle_type").agg(
        F.hll_sketch_agg("plate", lg_k).alias("plates_sketch"),
        F.sum("records").cast("long").alias("record_count"),
    )


def approx_daily_vehicles(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimated distinct plates and exact records per report day and type."""
    sketches = daily_vehicle_sketches(feed, catalog)
    return sketches.select(
        "day",
        "vehicle_type",
        F.hll_sketch_estimate("plates_sketch").cast("double").alias("vehicle_count_est"),
        "record_count",
    )


def approx_vehicles_per_type(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimated distinct plates per type over all report days, from the daily sketches.

    The per-day sketches are unioned, as stored sketches of separate days or
    feed parts would be, so no plate set is rebuilt from the records.
    """
    sketches = daily_vehicle_sketches(feed, catalog)
    return sketches.groupBy("vehicle_type").agg(
        F.hll_sketch_estimate(F.hll_union_agg("plates_sketch")).cast("double").alias("vehicle_count_est"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("record_count").cast("long").alias("record_count"),
    )


def approx_top_words(notes: DataFrame, k: int = 100, eps: float = 0.001) -> DataFrame:
    """About the ``k`` most frequent note words, counts within ``eps`` * total words.

    Misra-Gries summaries of ``ceil(1 / eps)`` counters per partition bound
    the undercount by eps * N; ranking by the estimate then keeps every word
    clearly above the k-th count and no word clearly below it.
    """
    counters = int(-(-1 // eps))
    words = notes.select(F.explode(tokens(F.col("body"))).alias("word"))
    merged = heavy_hitters(words, "word", counters)
    top = merged.orderBy(F.desc("est_count"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("est_count"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "est_count")


__all__ = [
    "NULL_TYPE",
    "approx_daily_vehicles",
    "approx_top_words",
    "approx_vehicles_per_slot",
    "approx_vehicles_per_type",
    "daily_vehicle_sketches",
]
