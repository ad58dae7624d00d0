"""Exact top-n rows per group without sorting a whole group in one task.

A window partitioned by the group alone puts every row of a group (say,
every vehicle of a day) into one task. Here each group is first cut into
hash buckets and the top n of every bucket are kept; the top n of the group
are then among those candidates, at most ``n * buckets`` rows per group,
which the final window ranks. The order must be total (end in a unique
column) for the result to be exact and deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    spread_by: Sequence[str],
    rank_name: str = "rank",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order``, with the rank column.

    ``spread_by`` are the columns hashed into buckets (the row's identity
    within its group).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(final).cast("int"))
        .where(F.col(rank_name) <= n)
        .drop("_bucket", "_local")
    )
