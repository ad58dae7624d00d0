"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside lambdas over arrays Spark would otherwise compute an outer
    expression again for every element.
    """
    return F.get(F.transform(F.array(value), use), 0)
