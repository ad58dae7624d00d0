"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def sample_per_label(rows: DataFrame, label: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows of each label value, or all where there are fewer.

    A row is in or out by the hash of ``key``, so the sample does not depend on
    how the rows are partitioned. The values of ``label`` are collected and
    must be few; rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(_STEPS, _STEPS * size // n))])
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < shares[F.col(label)])
