"""Documents that contain benchmark questions, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed
placeholders and the rest lower-case words. Windows of five template tokens are
joined by hash with those of the benchmark items. Where they line up, each of the
item's quantities and names must always stand for one value in the document, so
that a question asked with other numbers or names is found and a text that only
shares the template is not; a copy may differ in a value or two as it likes. A
document contains an item when it has at least 0.8 of its windows in such places.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Template tokens in a window, and how many of them may be placeholders.
WINDOW = 5
MAX_SLOTS = 3

#: Values that may differ from the item's without regard to each other.
MAX_CHANGED = 2

#: Words read as units of measure or money.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l litre litres liter liters gallon gallons"
    " second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent".split()
)

# A word keeps the sentence end before it, which tells a name from a first word.
_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|(?:[.!?:\n]\s*)?[^\W\d_]+")

#: Bits of the filter that spares other windows the join; this bounds what is sent to the executors.
_FILTER_BITS = 1 << 22

_WINDOWS = "id long, sign long, hash long, place int, values array<string>, meanings array<string>, windows int"
_MAX_REMEMBERED = 500_000


_BEFORE_WORD = ".!?: \t\r\n\x0b\x0c\xa0"


def template_token(token: str) -> tuple[str, bool]:
    """The template form of a token and whether it is a placeholder."""
    word = token.lstrip(_BEFORE_WORD)
    if word[0].isdigit():
        return "<number>", True
    if word.lower() in UNITS:
        return "<unit>", True
    if word == token and word[0].isupper() and not word[1:2].isupper():
        return "<name>", True
    return word.lower(), False


def slot_value(token: str) -> str:
    """What a placeholder's token stands for; units are the same in singular and plural."""
    word = token.lstrip(_BEFORE_WORD).lower()
    return {"feet": "foot", "inches": "inch"}.get(word, word.removesuffix("s")) if word in UNITS else word


def slot_meaning(tokens: list[str], k: int) -> str:
    """What must keep its value: a name, or a number of something.

    Twelve crates and twelve boxes are different quantities, which another
    question may ask with different numbers.
    """
    value = slot_value(tokens[k])
    return f"{value} {slot_value(tokens[k + 1])}" if value[0].isdigit() and k + 1 < len(tokens) else value


class _Templates:
    """Window hashes of texts; remembers the tokens that it has seen."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}

    def _hash(self, token: str) -> int:
        """62 bits of hash, and a low bit that marks placeholders."""
        if len(self._known) >= _MAX_REMEMBERED:
            self._known.clear()
        form, slot = template_token(token)
        value = self._known[token] = (xxhash.xxh64_intdigest(form) >> 2 << 1) + slot
        return value

    def windows(self, text: str | None) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, window hashes, the places of windows with enough words, and which tokens are placeholders."""
        tokens = _TOKEN.findall("\n" + (text or ""))
        known = self._known
        hashes = np.fromiter((known[t] if t in known else self._hash(t) for t in tokens), np.uint64, len(tokens))
        slots = (hashes & np.uint64(1)).astype(np.int64)
        n = max(0, len(tokens) - WINDOW + 1)
        mixed = np.zeros(n, np.uint64)
        filled = np.zeros(n, np.int64)
        for k in range(WINDOW):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
            filled += slots[k : k + n]
        mixed ^= mixed >> np.uint64(31)
        return tokens, mixed.view(np.int64), np.flatnonzero(filled <= MAX_SLOTS), slots


def _emit_windows(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``_WINDOWS`` for items, or for texts those that ``wanted`` may hold, without ``meanings``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates()
        for batch in batches:
            parts, values, meanings = [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens, hashes, places, slots = templates.windows(text.as_py())
                total = len(places)
                if wanted is not None:
                    places = places[wanted[hashes[places] & (_FILTER_BITS - 1)]]
                if len(places):
                    parts.append(np.stack((np.full(len(places), i), hashes[places], places, np.full(len(places), total))))
                    values += [[slot_value(tokens[k]) if slots[k] else None for k in range(p, p + WINDOW)] for p in places.tolist()]
                    if wanted is None:
                        meanings += [[slot_meaning(tokens, k) if slots[k] else None for k in range(p, p + WINDOW)] for p in places.tolist()]
            if parts:
                row, hashes, places, total = np.concatenate(parts, 1)
                keys = [batch.column(k).take(pa.array(row)) for k in (0, 2)]
                texts = [pa.array(x or [None] * len(values), pa.list_(pa.string())) for x in (values, meanings)]
                columns = [*keys, pa.array(hashes), pa.array(places, pa.int32()), *texts, pa.array(total, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "sign", "hash", "place", "values", "meanings", "windows"])

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", min_share: float = 0.8) -> DataFrame:
    """``key``, ``item`` and ``share`` of the item's windows, for each document and item it contains.

    ``benchmark`` has ``item`` and ``text``; an item with several texts is
    contained where one of them is, with the largest share. Texts of fewer than
    five tokens, or hardly any words beside placeholders, match nothing; nor do
    rows with a null key or text.
    """
    # The hash of a text tells rows of one id apart.
    items = benchmark.select(F.col(item).cast("long").alias("id"), F.col("text").alias("text"), F.xxhash64("text").alias("sign")).dropna().dropDuplicates(["id", "text"])
    items = items.mapInArrow(_emit_windows(None), _WINDOWS)
    wanted = np.zeros(_FILTER_BITS, bool)
    wanted[items.select(F.col("hash").bitwiseAND(F.lit(_FILTER_BITS - 1)).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("sign")).dropna()
    found = texts.mapInArrow(_emit_windows(wanted), _WINDOWS).drop("windows", "meanings")
    asked = items.select(F.col("id").alias("item"), F.col("sign").alias("item_sign"), "hash", F.col("place").alias("at"), F.col("values").alias("asked"), "meanings", "windows")
    # Windows of one passage lie at one distance from their places in the item.
    matched = found.join(asked, "hash").withColumn("shift", F.col("place") - F.col("at"))
    pair = ["id", "sign", "item", "item_sign", "windows"]
    slots = F.transform("values", lambda v, i: F.struct((F.col("at") + i).alias("at"), F.get("meanings", i).alias("meaning"), v.alias("value"), (v != F.get("asked", i)).alias("changed")))
    matched = matched.withColumn("slots", F.filter(slots, lambda s: s["value"].isNotNull()))
    aligned = matched.groupBy(*pair, "shift").agg(F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["meaning"], s["value"])))
    changed = F.size(F.filter("slots", lambda s: s["changed"]))
    steady = aligned.where((changed <= MAX_CHANGED) | (F.size(F.array_distinct("slots.meaning")) == F.size(values)))
    shares = steady.groupBy(*pair).agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("n"))
    shares = shares.withColumn("share", F.col("n") / F.col("windows")).where(F.col("share") >= min_share)
    return shares.groupBy(F.col("id").alias(key), F.col("item").alias(item)).agg(F.max("share").alias("share"))
