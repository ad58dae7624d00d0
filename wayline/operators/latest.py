"""Latest row per key: the row with the largest order value wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order``.

    ``max_by`` is a partial aggregate, so each task keeps one candidate per
    key before the shuffle and a key repeated many times never gathers its
    rows in one place.
    """
    values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])
