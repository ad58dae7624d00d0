"""Toxicity by a weighted lexicon.

The lexicon holds word beginnings, each weighted by how much likelier it makes
the label. All entries are found in one pass (Aho-Corasick) over the folded
text, in which look-alike letters and digits that stand for letters are
replaced. The weights found, less those inside exception phrases, are summed
and divided by the logarithm of the number of words; a logistic curve turns
that into a score between 0 and 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.sampling import sample_per_label
from wayline.session import checkpoint

# Letters that look like Latin ones, then digits and signs written for letters.
_FOLDS = str.maketrans("аеорсухіјѕԁмткнвαοινρτυκ013457@$", "aeopcyxijsdmtkhbaoivptukoieastas")

#: Phrases in which a lexicon word is no insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clownfish", "class clown", "pathetic fallacy")

#: Lengths of the word beginnings that are learned.
_LENGTHS = range(4, 13)


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, exception phrases and the logistic curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced, character by character."""
    return text.lower().translate(_FOLDS)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label have a word with each beginning."""
    for batch in batches:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = {w.strip(".,;:!?\"'()") for w in fold(text).split()}
            counts[label].update({w[:n] for w in words if w[:4].isalpha() for n in _LENGTHS if n <= len(w)})
        for label, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string(), size=len(found)), pa.array([label] * len(found), pa.int32()), pa.array(found.values(), pa.int64(), size=len(found))], ["start", "label", "n"])


def _sketch(text: Column) -> Column:
    """A hash that near copies mostly share: else their rare words would look like marks of the label."""
    words = F.split(text, " ")
    return F.array_min(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))


def _lexicon(sample: DataFrame, texts: dict[int, int]) -> dict[str, float]:
    """Beginnings that mark toxic texts too often for chance, with their log odds ratio."""
    counts = sample.mapInArrow(_count_beginnings, "start string, label int, n long")
    counts = counts.groupBy("start").agg(*[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "toxic"), (0, "clean"))])
    odds = F.log((F.col("toxic") + 0.5) / (texts[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (texts[0] + 1.0))
    found = counts.where("toxic >= 4").withColumn("weight", odds).where("weight > 2")
    weights: dict[str, float] = {}
    # The sample is bounded, and so are the beginnings that four of its toxic texts share.
    for row in sorted(found.collect(), key=lambda r: (len(r["start"]), r["start"])):
        # A longer beginning adds an entry only where it tells clearly more.
        if row["weight"] > 0.5 + max((weights.get(row["start"][:n], 0.0) for n in _LENGTHS), default=0.0):
            weights[row["start"]] = row["weight"]
    return weights


class Lexicon:
    """Finds lexicon entries in folded texts."""

    def __init__(self, weights: dict[str, float], exceptions: Sequence[str]):
        self._found = ahocorasick.Automaton()
        for phrase in exceptions:
            self._found.add_word(fold(phrase), (len(phrase), None))
        for start, weight in weights.items():
            self._found.add_word(start, (len(start), weight))
        self._found.make_automaton()
        self._empty = not len(self._found)

    def density(self, text: str | None) -> float:
        """Weight of the entries at word starts, for the number of words."""
        if not text or self._empty:
            return 0.0
        lowered = text.lower()
        folded = lowered.translate(_FOLDS)
        words: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        for end, (length, weight) in self._found.iter(folded):
            start = end + 1 - length
            if start and folded[start - 1].isalnum():
                continue
            if weight is None:
                excepted.append((start, end))
            # Numbers fold to letters too; an entry needs a letter of its own.
            elif any(c.isalpha() for c in lowered[start : end + 1]):
                words[start] = max(weight, words.get(start, 0.0))
        for first, last in excepted:
            for start in [s for s in words if first <= s <= last]:
                del words[start]
        return sum(words.values()) / np.log2(2 + len(text.split())) if words else 0.0


def density(text: Column, weights: dict[str, float], exceptions: Sequence[str]) -> Column:
    """:meth:`Lexicon.density` of a text column; 0 for null texts."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(weights, exceptions)
        for batch in batches:
            yield pa.array(map(lexicon.density, batch.to_pylist()), pa.float64(), size=len(batch))

    return F.arrow_udf(run, "double")(text)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve for labels ``y``, lightly held back."""
    design = np.stack((x, np.ones_like(x)), 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", rows_per_label: int = 10_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and the curve from about ``rows_per_label`` texts of each label.

    ``labels`` has ``key`` and ``toxic`` (1 or 0); rows with nulls are ignored.
    Without labelled texts of both kinds every text scores 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("label")).dropna().where("label in (0, 1)")
    chosen = sample_per_label(known, "label", F.col("key"), rows_per_label).dropDuplicates(["key"])
    texts = documents.select(F.col(key).alias("key"), F.col("text").alias("text")).dropna()
    # The chosen rows are bounded by rows_per_label, so they may be broadcast.
    sample = texts.join(F.broadcast(chosen), "key").select("text", "label", _sketch(F.col("text")).alias("sketch"))
    sample = checkpoint(sample.dropDuplicates(["sketch", "label"]))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return ToxicityModel({}, exceptions, 0.0, -100.0)
    weights = _lexicon(sample, size)
    scored = sample.select(density(F.col("text"), weights, exceptions).alias("x"), "label").toArrow()
    return ToxicityModel(weights, exceptions, *_logistic(scored["x"].to_numpy(), scored["label"].to_numpy()))


def score(text: Column, model: ToxicityModel) -> Column:
    """Chance between 0 and 1 that a text is toxic; null and empty texts count as text without entries."""
    x = density(text, model.weights, model.exceptions)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(model.slope) * x + F.lit(model.offset))))
