"""Bounded-memory frequency summaries (Misra-Gries), built per partition.

Each partition keeps at most ``k`` counters while streaming over its Arrow
batches: a batch's exact counts are added to the summary, and when more
than ``k`` words are held, the (k+1)-th largest count is subtracted from
all of them and non-positive ones are dropped. This is the mergeable
Misra-Gries summary: a word's summed estimate over all partitions
undercounts its true count by at most ``N / (k + 1)`` for ``N`` words in
total, however the words are split among partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary_function(col: str, k: int):
    """The per-partition summary as a closure that needs only pandas on workers."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({col: summary.index.astype(str), "est_count": summary.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(df: DataFrame, col: str, k: int) -> DataFrame:
    """Merged Misra-Gries estimates of the frequent values of ``col``.

    Returns ``col`` and ``est_count`` (a lower bound of the true count, short
    by at most N / (k + 1)); at most ``k`` values per partition are shipped.
    """
    parts = df.select(col).mapInPandas(_summary_function(col, k), f"{col} string, est_count long")
    return parts.groupBy(col).agg(F.sum("est_count").cast("long").alias("est_count"))
