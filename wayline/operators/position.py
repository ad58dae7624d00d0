"""Global row positions in a sort order, without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.sequence import ordered_scan


def with_position(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add the 1-based position ``name`` of each row in ``order`` (a total order).

    Rows are range-partitioned on ``order``; each partition numbers its rows
    and adds the row count of the partitions before it.
    """
    keyed = df.withColumn("_all", F.lit(0))
    return ordered_scan(keyed, ["_all"], order, position=name).drop("_all", "_chunk")
