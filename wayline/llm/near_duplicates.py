"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints at most 2r bits apart share a neighbour that is at most r bits
from each. Every distinct fingerprint therefore emits all variants within r
bits of itself; fingerprints that meet at a variant are compared and linked.
A variant has at most as many fingerprints as variants each emits, so no group
grows with the data however many copies there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.session import checkpoint

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes, words: int = 3) -> int:
    """64-bit fingerprint: each bit is set in over half the hashes of the text's word shingles.

    A-Z are lower-cased and ASCII white space separates words; a text of fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    tokens = text.translate(_LOWER).split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """:func:`simhash` of a text column as a signed long; null texts have no words."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).to_pylist()
            yield pa.array(np.array([simhash(t or b"", words) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(run, "long")(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``low`` < ``high`` that join the distinct longs in ``fingerprint`` at most ``max_bits`` apart.

    ``max_bits`` must be even. Where more than two meet at a variant, each is
    linked to the next only: they are all within reach of each other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = [_signed(sum(1 << b for b in bits)) for n in range(max_bits // 2 + 1) for bits in itertools.combinations(range(64), n)]
    variants = fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    meeting = variants.withColumn("low", F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint")))
    links = meeting.where("low is not null").select("low", F.col("fingerprint").alias("high"))
    return links.where(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (signed long) and ``component_id`` for every document row.

    ``component_id`` is the smallest key reachable through links of at most
    ``max_bits`` differing bits. Rows with a null key take part; it is null
    only where no reachable document has a key.
    """
    prints = documents.select(F.col(key).alias(key), fingerprint(F.col(text), words).alias("fingerprint"))
    prints = checkpoint(prints)
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    components = labelled.join(first, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with only the document of the smallest key of each group of near duplicates.

    Rows that repeat the key and the text count as one document. Rows without
    a key cannot be told apart and all stay.
    """
    kept = near_duplicates(documents, key, text, words, max_bits).where(F.col(key) == F.col("component_id")).select(key).distinct()
    named = documents.where(F.col(key).isNotNull()).join(kept, key, "left_semi")
    # The rows travel as one column, so that theirs may have any names.
    rows = named.select(F.struct(*named.columns).alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("sign"))
    single = rows.dropDuplicates(["key", "sign"]).select("row.*")
    return single.select(documents.columns).unionByName(documents.where(F.col(key).isNull()))
