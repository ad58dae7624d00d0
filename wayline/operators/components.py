"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.session import checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hung(ends: DataFrame) -> DataFrame:
    """Hang every ``b`` around an ``a``, and ``a`` itself, on the smallest of them all."""
    smallest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
    around = ends.join(smallest, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return around.unionByName(smallest.select("a", F.col("top").alias("b"))).where("a > b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, the smallest member of its group, for everything in ``links``.

    ``links`` has two columns ``a`` and ``b`` of one type that has an order; their
    direction does not matter, and nulls link nothing. Hanging the larger ends
    on the smallest neighbour, alternately from both sides of each link and from
    its larger side only, turns every group into a star. The number of rounds
    grows with the logarithm of the longest chain, and a member costs no more
    than its links however many those are. Each round is written to the
    checkpoint folder.
    """
    known = checkpoint(links.dropna().select("a", "b"))
    current, before = checkpoint(known.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
        # Around each node, larger neighbours go to the smallest; then each node and its smaller ones do.
        upper = _both_ways(current)
        tops = upper.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        raised = upper.join(tops, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        current = checkpoint(_hung(raised))
    everything = _both_ways(known).select(F.col("a").alias("member")).distinct()
    found = current.select(F.col("a").alias("member"), F.col("b").alias("group"))
    return everything.join(found, "member", "left").select("member", F.coalesce("group", "member").alias("group"))
