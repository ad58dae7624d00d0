"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.session import checkpoint


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))


def _smaller_towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of those."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    others = links.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return others.unionByName(smallest.withColumnRenamed("root", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has the long columns ``low`` and ``high`` with ``low < high``.
    Alternating the two steps above turns each component into a star within
    about log(nodes)^2 rounds; a node with many links costs no more than its
    links. Each round is written to the checkpoint folder.
    """
    current, before = checkpoint(links.distinct()), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            break
        before = state
        current = checkpoint(_smaller_towards_smallest(_towards_smallest(current).distinct()).distinct())
    roots = current.select("low").distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots.select(F.col("low").alias("node"), F.col("low").alias("root")))
