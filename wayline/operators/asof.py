"""Joins of each row with the next event after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, events: DataFrame, key: str, time: str, at: str, part: Column, *order: str) -> DataFrame:
    """``rows`` with ``next``: the first of ``events`` of the same ``key`` at or after ``time``.

    ``events`` has ``key``, its time ``at`` and the columns ``order``, which decide
    between events of one time; ``next`` is a struct of them and ``at``, null when no
    event follows. Rows with a null key have none.

    A key's rows and events are cut by ``part``, an expression over the column
    ``_time`` that never falls as it rises, so a busy key is dealt out to many
    tasks. Within a part a window looks ahead; a table of one row per key and
    part tells what comes first after it.
    """
    event = F.struct(F.col(at), *[F.col(c) for c in order])
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    known = events.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_time"), event.alias("_event"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_part", part)
    # At the same time, rows come before events and events in their own order.
    ahead = Window.partitionBy("_key", "_part").orderBy("_time", F.col("_event").isNotNull(), "_event")
    in_part = F.first("_event", ignorenulls=True).over(ahead.rowsBetween(0, Window.unboundedFollowing))
    later = Window.partitionBy("_key").orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    parts = both.groupBy("_key", "_part").agg(F.min("_event").alias("_first"))
    parts = parts.where("_key is not null").select("_key", "_part", F.first("_first", ignorenulls=True).over(later).alias("_later"))
    found = both.withColumn("_next", in_part).where("_row is not null").join(parts, ["_key", "_part"], "left")
    following = F.when(F.col("_key").isNotNull(), F.coalesce("_next", "_later"))
    return found.select("_row.*", following.alias("next"))
