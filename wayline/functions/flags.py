"""Status and alarm words: decimal text typed as unsigned 32-bit bit sets.

A word is valid when it is an optional ``+`` or ``-`` followed by ASCII digits
only (leading zeros allowed; no blanks, decimal point, exponent or hex) and
its value lies in [-2147483648, 4294967295]. A negative value is the signed
print of the same 32 bits, so it stands for ``value + 4294967296``. Bit 0 is
the least significant bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"\A[+-]?[0-9]+\z"
WORD_MIN = -2147483648
WORD_MAX = 4294967295
WORD_MODULUS = 4294967296
WORD_BITS = 32


def with_typed_word(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the unsigned value of ``raw_col``, or null when invalid."""
    raw = F.col(raw_col)
    value = F.when(F.coalesce(raw.rlike(WORD_PATTERN), F.lit(False)), raw.try_cast("long"))
    staged = df.withColumn(out_col, value)
    v = F.col(out_col)
    typed = F.when(
        (v >= F.lit(WORD_MIN)) & (v <= F.lit(WORD_MAX)),
        F.when(v < 0, v + F.lit(WORD_MODULUS)).otherwise(v),
    ).cast("long")
    return staged.withColumn(out_col, typed)


def fail_if_null(word: Column, raw: Column, what: str) -> Column:
    """``word``, raising an error that names ``what`` and the text when it is null."""
    message = F.concat(F.lit(f"invalid {what} word: '"), F.coalesce(raw, F.lit("null")), F.lit("'"))
    return F.when(word.isNotNull(), word).otherwise(F.raise_error(message)).cast("long")


def bit_is_set(word: Column, bit: int) -> Column:
    """1 when bit ``bit`` of ``word`` is set, else 0, as an int."""
    return F.shiftright(word, bit).bitwiseAND(F.lit(1)).cast("int")


def with_bit(word: Column, bit: Column) -> Column:
    """``word`` with bit ``bit`` (a column) set."""
    return word.bitwiseOR(F.pow(F.lit(2), bit).cast("long"))


def set_bits(word: Column) -> Column:
    """Array of the indexes of the set bits of ``word``, ascending; empty for 0."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda b: F.getbit(word, b) == 1,
    )
