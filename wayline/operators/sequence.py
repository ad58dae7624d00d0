"""Ordered scans over each key's rows: previous-row values and running sums.

A window partitioned by a key sends all of a key's rows to one task; a
vehicle that floods the feed would then be one huge task. Here each key's
rows are cut into *chunks* that fall into different partitions. Each chunk is
scanned with windows of its own; a small per-chunk summary (its first and last
row and its totals), ordered by chunk within the key, carries values across
chunk boundaries. Every step is a DataFrame operation, and the summary has
one row per key and chunk.

Rows with a time are best cut by it, for example into hours: that takes one
shuffle by (key, hour). Without such a column the rows are range-partitioned
on (key, order), and written to the shared checkpoint folder so that both uses
read the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.session import checkpoint

CHUNK = "_chunk"


def with_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], part: Column | None = None) -> DataFrame:
    """Tag each row with its chunk, a struct of the keys and the part of the key's rows it is in.

    A struct is equal to another where both have nulls in the same places, so
    chunks of null keys can be joined like all others.
    """
    if part is not None:
        return df.withColumn(CHUNK, F.struct(*keys, part.alias("_part"))).repartition(CHUNK)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *keys, *order)
    return checkpoint(ranged.withColumn(CHUNK, F.struct(*keys, F.spark_partition_id().alias("_part"))))


StepFunction = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
    position: str | None = None,
    step: tuple[str, StepFunction] | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Per key, in ``order``: previous-row values and inclusive running sums.

    Adds ``prev_<c>`` for each column in ``previous`` (null on a key's first
    row), ``run_<c>`` for each column in ``running`` (sum over the key's rows
    up to and including this one) and, when ``position`` is given, the
    1-based row position within the key under that name.

    ``step = (name, fn)`` adds ``run_<name>``, the running sum of
    ``fn(prev, cur)``, where ``prev(c)`` and ``cur(c)`` give column ``c`` of
    ``previous`` on the previous row (null on a key's first row) and on this
    row; for example, counting gaps longer than a limit numbers sessions in
    the same pass. ``order`` must be a total order within each key.

    ``part`` cuts a key's rows into chunks; it must never fall as ``order`` rises.
    """
    if step and not previous:
        raise ValueError("a step function needs the previous-row columns it reads")
    chunked = with_chunks(df, keys, order, part)
    in_chunk = Window.partitionBy(CHUNK).orderBy(*order)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = chunked.select(
        "*",
        F.row_number().over(in_chunk).alias("_rn"),
        *[F.lag(c).over(in_chunk).alias(f"_lag_{c}") for c in previous],
        *[F.sum(c).over(upto).alias(f"_run_{c}") for c in running],
    )
    if step:
        name, fn = step
        local = fn(lambda c: F.col(f"_lag_{c}"), F.col)
        # The first row of a chunk gets its value after the join, once the
        # previous chunk's last row is known.
        scanned = scanned.withColumn("_step", F.when(F.col("_rn") == 1, F.lit(0)).otherwise(local))
        scanned = scanned.withColumn("_step_run", F.sum("_step").over(upto))
    source = scanned if step else chunked
    # Whole rows: both uses of the chunks then need the same columns, and Spark shuffles them once.
    first_last = [F.struct(*df.columns), F.struct(*order)]
    summary_aggs = [F.count(F.lit(1)).alias("_rows"), F.max_by(*first_last).alias("_last")]
    if step:
        summary_aggs.append(F.min_by(*first_last).alias("_first"))
    summary_aggs += [F.sum(c).alias(f"_tot_{c}") for c in running]
    if step:
        summary_aggs.append(F.sum("_step").alias("_step_total"))
    summary = source.groupBy(CHUNK).agg(*summary_aggs)
    by_chunk = Window.partitionBy(*[F.col(CHUNK)[k] for k in keys]).orderBy(F.col(CHUNK)["_part"])
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")]
    if previous:
        carried.append(F.lag("_last").over(by_chunk).alias("_prev_last"))
    carried += [F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in running]
    if step:
        carried += [F.col("_first"), F.col("_step_total")]
    summary = summary.select(CHUNK, *carried)
    if step:
        name, fn = step
        first_value = fn(lambda c: F.col(f"_prev_last.{c}"), lambda c: F.col(f"_first.{c}"))
        summary = summary.withColumn("_step_first", first_value).withColumn(
            "_step_before",
            F.coalesce(F.sum(F.col("_step_first") + F.col("_step_total")).over(before), F.lit(0)),
        )
    joined = scanned.join(summary, CHUNK)
    out: list[Column] = [F.col(c) for c in [*df.columns, CHUNK]]
    for c in previous:
        first_in_chunk = F.col("_rn") == 1
        out.append(
            F.when(first_in_chunk, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        )
    for c in running:
        out.append((F.col(f"_run_{c}") + F.col(f"_before_{c}")).alias(f"run_{c}"))
    if step:
        out.append((F.col("_step_before") + F.col("_step_first") + F.col("_step_run")).alias(f"run_{step[0]}"))
    if position:
        out.append((F.col("_rn") + F.col("_rows_before")).cast("long").alias(position))
    return joined.select(*out)
