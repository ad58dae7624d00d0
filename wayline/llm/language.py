"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A context
predicts the next byte from the counts seen after it; a byte it has not seen
costs an escape, after which the next shorter context predicts it among the
bytes still possible (escape method C with exclusion, down to equal chances).
The language whose frozen statistics give a text the shortest code is chosen.

Statistics do not change while scoring, so the code length of every byte in
every context is tabulated once, and scoring a text is a table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.sampling import sample_per_label

#: Longest context in bytes.
ORDER = 3

_PAD = b"\n" * ORDER
_SLICE = 2_000_000

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths of all languages for each known context and next byte.

    ``second`` maps the last two bytes, and ``third`` that result with the byte
    before them, to the longest known context. ``bits[context * 256 + byte]``
    holds one code length per language.
    """

    languages: list[str]
    second: np.ndarray
    third: np.ndarray
    bits: np.ndarray


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-byte strings per language: the last byte after its longest context."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_language.setdefault(language, []).append(text.encode())
        for language, texts in by_language.items():
            data = np.frombuffer(_PAD + _PAD.join(texts), np.uint8).astype(np.int64)
            grams, n = np.unique((data[:-3] << 24) + (data[1:-2] << 16) + (data[2:-1] << 8) + data[3:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams), pa.array(n)], ["language", "gram", "n"])


def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-byte chances in contexts with these counts, given those of the shorter contexts."""
    total = counts.sum(1, keepdims=True)
    seen = counts > 0
    kinds = seen.sum(1, keepdims=True)
    left = np.where(seen, 0, shorter)
    rest = left.sum(1, keepdims=True)
    escape = np.where(rest > 0, kinds, 0)
    chances = (counts + escape * left / np.where(rest > 0, rest, 1)) / np.maximum(total + escape, 1)
    return np.where(total > 0, chances, shorter)


def build_model(languages: list[str], language: np.ndarray, grams: np.ndarray, n: np.ndarray, max_contexts: int) -> LanguageModel:
    """Tabulate code lengths from counts of four-byte strings, in each language's ``max_contexts`` most frequent contexts."""
    context, byte = grams >> 8, grams & 255
    known = {}
    for order in (2, 3):
        chosen = [context[:0]]
        for k in range(len(languages)):
            values, places = np.unique(context[language == k] & (256**order - 1), return_inverse=True)
            often = np.bincount(places, n[language == k], len(values))
            chosen.append(values[np.argsort(-often, kind="stable")[: max_contexts // 2]])
        known[order] = np.unique(np.concatenate(chosen))
    pairs = known[2]
    triples = known[3][np.isin(known[3] & 0xFFFF, pairs)]
    first_triple = 256 + len(pairs)
    size = first_triple + len(triples)
    second = np.repeat(np.arange(256)[None, :], 256, 0).ravel()  # index: older byte * 256 + last byte
    second[pairs] = 256 + np.arange(len(pairs))
    third = np.repeat(np.arange(first_triple), 256)  # index: context * 256 + the byte before it
    third[second[triples & 0xFFFF] * 256 + (triples >> 16)] = first_triple + np.arange(len(triples))
    bits = np.empty((size * 256, len(languages)), np.float32)
    for k in range(len(languages)):
        own = language == k
        c, b, w = context[own], byte[own], n[own]

        def table(keys: np.ndarray, of: np.ndarray, c: np.ndarray = c, b: np.ndarray = b, w: np.ndarray = w) -> np.ndarray:
            if not len(keys):
                return np.zeros((0, 256))
            at = np.minimum(np.searchsorted(keys, of), len(keys) - 1)
            hit = keys[at] == of
            return np.bincount(at[hit] * 256 + b[hit], w[hit], len(keys) * 256).reshape(-1, 256)

        none = _with_escapes(np.bincount(b, w, 256)[None, :], np.full((1, 256), 1 / 256))
        one = _with_escapes(table(np.arange(256), c & 255), np.repeat(none, 256, 0))
        two = _with_escapes(table(pairs, c & 0xFFFF), one[pairs & 255])
        three = _with_escapes(table(triples, c), two[second[triples & 0xFFFF] - 256])
        bits[:, k] = -np.log2(np.concatenate((one, two, three)).ravel())
    return LanguageModel(languages, second.astype(np.int32), third.astype(np.int32), bits)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 2000, max_contexts: int = 2048) -> LanguageModel:
    """Learn each language from about ``rows_per_language`` of its labelled texts.

    Rows without text or language are ignored. Each language has its own
    ``max_contexts`` contexts, so a rare one is known as well as a common one.
    The model takes up to ``max_contexts`` * 1 KB * languages squared.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sample = sample_per_label(rows, "language", F.col("text"), rows_per_language)
    counts = sample.mapInArrow(_count_grams, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["language"].to_pylist()))
    place = {x: i for i, x in enumerate(languages)}
    owner = np.array([place[x] for x in counts["language"].to_pylist()], np.int64)
    return build_model(languages, owner, counts["gram"].to_numpy(), counts["n"].to_numpy(), max_contexts)


def code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Bits that each text takes under each language."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(_PAD + _PAD.join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), lengths + ORDER)[: len(data) - ORDER]
    inside = np.ones(len(owner), bool)
    for back in range(1, ORDER + 1):
        inside[np.cumsum(lengths[:-1] + ORDER) - back] = False
    total = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(owner), _SLICE):
        b = data[start : start + _SLICE + ORDER].astype(np.int32)
        known = model.second[b[1:-2] * 256 + b[2:-1]]
        known = model.third[known * 256 + b[:-3]]
        scored = inside[start : start + _SLICE]
        bits = model.bits[(known * 256 + b[3:])[scored]]
        of = owner[start : start + _SLICE][scored]
        if len(of):
            low, high = of[0], of[-1] + 1
            for k in range(len(model.languages)):
                total[low:high, k] += np.bincount(of - low, bits[:, k], high - low)
    return total


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score``, its chance among the model's languages.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts when the model has learned no language. Among equal code lengths the
    first language in alphabetical order is chosen.
    """
    kind = "language string, score double"
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    names = np.array(model.languages, object)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64())], ["language", "score"])
                continue
            bits = code_lengths(model, [t or b"" for t in batch.cast(pa.binary()).to_pylist()])
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["language", "score"])

    return F.when(text.rlike(r"\p{L}"), F.arrow_udf(run, kind)(text)).otherwise(unknown)
