"""Bit-set aggregation: histograms of set bits and co-occurring bit pairs.

A histogram is computed as 32 conditional sums in one aggregation, so each
task folds its records into one row per group before the shuffle, instead
of emitting one row per set bit. The sums are turned into rows only at the
end, for the few groups that remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.flags import WORD_BITS, bit_is_set, set_bits


def bit_counts(
    df: DataFrame,
    word: str,
    groups: Sequence[str] = (),
    total_name: str | None = None,
) -> DataFrame:
    """Per group and bit index set at least once: records with that bit set.

    One aggregation of 32 conditional sums: every task folds its records
    into one row per group, and only those rows are shuffled. ``word`` must
    be a column computed in an earlier projection (as the typed flag words
    are), so that each sum reads it instead of re-deriving it. Returns
    ``groups``, bit_index (int), record_count (long) and, when
    ``total_name`` is given, the group's record count under that name.
    """
    sums = [F.sum(bit_is_set(F.col(word), b)).cast("long").alias(f"_b{b}") for b in range(WORD_BITS)]
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), *sums)
    cells = F.array(
        *[
            F.struct(F.lit(b).alias("bit_index"), F.col(f"_b{b}").alias("record_count"))
            for b in range(WORD_BITS)
        ]
    )
    out = agg.select(*groups, "_n", F.inline(cells)).where(F.col("record_count") > 0)
    cols = [*groups, "bit_index", "record_count"]
    if total_name:
        cols.append(F.col("_n").alias(total_name))
    return out.select(*cols)


def bit_pair_counts(df: DataFrame, word: str) -> DataFrame:
    """Records per pair of bits (bit_a < bit_b) set together in ``word``.

    Records are first counted per distinct word, so the pairs are expanded
    once per distinct word rather than once per record.
    """
    per_word = (
        df.where(F.bit_count(F.col(word)) >= 2).groupBy(word).agg(F.count(F.lit(1)).alias("_n"))
    )
    bits = set_bits(F.col(word))
    pairs = F.flatten(
        F.transform(
            bits,
            lambda a: F.transform(
                F.filter(bits, lambda b: b > a),
                lambda b: F.struct(a.alias("bit_a"), b.alias("bit_b")),
            ),
        )
    )
    return (
        per_word.select("_n", F.inline(pairs))
        .groupBy("bit_a", "bit_b")
        .agg(F.sum("_n").cast("long").alias("record_count"))
    )
