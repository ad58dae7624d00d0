"""License statements and notices in documents, found by votes along diagonals.

Hashes of all runs of a few words in a document are joined with those of the
templates. Each match votes for the distance between its place in the document
and its place in the template, so the words of one copy vote alike. Words added
or left out move the votes a little; distances close to each other are therefore
taken together. What has enough votes is compared with the template word by word.

Two kinds of templates are looked for: phrases, which must stand in the document
exactly, and notices, of which a copy may differ in some words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """``label`` is given to documents that contain ``text``, or most of it if ``similarity`` is below one."""

    label: str
    text: str
    similarity: float = 1.0


#: Short names of licenses and of their versions.
PHRASES = [
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
]

#: How the notices begin that common licenses ask to be kept with a work.
NOTICES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the"
        " Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
        0.8,
    ),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", 0.8),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", 0.8),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", 0.8),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file, You can obtain one at", 0.8),
]

#: Words in a run, for phrases and for notices.
_PHRASE_RUN, _NOTICE_RUN = 2, 5

#: Words that may be added or left out between two votes for one copy.
_SLACK = 8

#: Share of a notice's runs that must vote; each changed word spoils up to five of them.
_LEAST_VOTES = 0.25

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MAX_REMEMBERED = 500_000

_SPAN = "label string, template int, first long, last long, similarity double"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, digits and all characters beyond ASCII."""
    return _WORD.findall((text or "").encode().translate(_LOWER))


class _Runs:
    """Hashes of runs of words; remembers the words that it has seen."""

    def __init__(self) -> None:
        self._known: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        if len(self._known) >= _MAX_REMEMBERED:
            self._known.clear()
        value = self._known[word] = xxhash.xxh64_intdigest(word)
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        known = self._known
        return np.fromiter((known[w] if w in known else self._hash(w) for w in words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` successive words."""
    n = max(0, len(hashes) - size + 1)
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def _run_hashes(text: Column, sizes: Sequence[int]) -> Column:
    """An array for each of ``sizes``: the hashes of all runs of so many words."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = _Runs()
        for batch in batches:
            found = []
            for value in batch:
                hashes = seen.hashes(words_of(value.as_py()))
                found += [_runs(hashes, size) for size in sizes]
            inner = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found) if found else [], pa.int64()))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(sizes), pa.int32()), inner)

    return F.arrow_udf(run, "array<array<bigint>>")(text)


def _run_size(template: Template) -> int:
    return _PHRASE_RUN if template.similarity == 1 else _NOTICE_RUN


def _candidates(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``id``, ``sign`` and ``places``: where copies of templates may start and end."""
    rows = []
    for number, template in enumerate(templates):
        runs = _runs(_Runs().hashes(words_of(template.text)), _run_size(template))
        if not len(runs):
            raise ValueError(f"template {template.text!r} has fewer than {_run_size(template)} words")
        needed = len(runs) if template.similarity == 1 else max(1, int(_LEAST_VOTES * len(runs)))
        slack = 0 if template.similarity == 1 else _SLACK
        rows += [(int(h), number, at, needed, slack, len(words_of(template.text))) for at, h in enumerate(runs)]
    spark = texts.sparkSession
    asked = spark.createDataFrame(rows, "hash long, template int, at int, needed int, slack int, size int")
    runs = texts.select("id", "sign", F.explode(_run_hashes(F.col("text"), (_PHRASE_RUN, _NOTICE_RUN))).alias("runs"))
    # The templates are given as arguments, so their runs are few.
    votes = runs.select("id", "sign", F.posexplode("runs").alias("place", "hash")).join(F.broadcast(asked), "hash")
    copy = ["id", "sign", "template", "needed", "slack", "size"]
    diagonals = votes.groupBy(*copy, (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("at"))
    by_shift = Window.partitionBy(*copy).orderBy("shift")
    starts = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > F.col("slack"), F.lit(True))
    merged = diagonals.withColumn("starts", starts.cast("int")).withColumn("copy", F.sum("starts").over(by_shift))
    merged = merged.groupBy(*copy, "copy").agg(
        F.min("shift").alias("first"), (F.max("shift") + F.col("size")).alias("end"), F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("votes")
    )
    return merged.where("votes >= needed").groupBy("id", "sign").agg(F.collect_list(F.struct("template", "first", "end")).alias("places"))


def _verified(text: Column, places: Column, templates: Sequence[Template]) -> Column:
    """The number of words of a text, and the spans among ``places`` that are similar enough to their template."""
    asked = [words_of(t.text) for t in templates]

    def spans(words: list[bytes], found: list[dict]) -> Iterator[dict]:
        for place in sorted(found, key=lambda p: (p["first"], p["template"])):
            template, wanted = templates[place["template"]], asked[place["template"]]
            # A few words at either end of a changed copy may stand on a distance without votes.
            slack = 0 if template.similarity == 1 else _SLACK
            first = max(0, place["first"] - slack)
            span = words[first : place["end"] + slack]
            if span == wanted:
                last, similarity = first + len(span) - 1, 1.0
            else:
                blocks = SequenceMatcher(None, wanted, span, autojunk=False).get_matching_blocks()[:-1]
                if not blocks:
                    continue
                last = first + blocks[-1].b + blocks[-1].size - 1
                first += blocks[0].b
                similarity = 2 * sum(b.size for b in blocks) / (len(wanted) + last - first + 1)
            if similarity >= template.similarity:
                yield {"label": template.label, "template": place["template"], "first": first, "last": last, "similarity": similarity}

    kind = pa.struct([("label", pa.string()), ("template", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("similarity", pa.float64())])

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, candidates in batches:
            counts, found = [], []
            for value, maybe in zip(texts, candidates, strict=True):
                words = words_of(value.as_py())
                counts.append(len(words))
                found.append(list(spans(words, maybe.as_py())) if maybe.is_valid else [])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind))], ["n_words", "spans"])

    return F.arrow_udf(run, f"n_words long, spans array<struct<{_SPAN.replace(' ', ': ').replace(',:', ',')}>>")(text, places)


def scan_licenses(documents: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``spans`` for every row of ``documents``.

    A span is a copy of a template: its ``label``, the template's number, the
    ``first`` and ``last`` word (from 0) and the ``similarity``: twice the words in
    common over the words of both. Phrases need at least two words and notices
    five. Null texts have no words; rows with a null or repeated key are judged by
    their own text. Copies of a notice less than ``_SLACK`` words apart in length
    and place count as one.
    """
    texts = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("sign"), F.col(text).alias("text"))
    places = _candidates(texts, templates).withColumnsRenamed({"id": "found_id", "sign": "found_sign"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("sign") == F.col("found_sign"))
    judged = texts.join(places, same, "left").select(F.col("id").alias(key), _verified(F.col("text"), F.col("places"), templates).alias("found"))
    return judged.select(key, "found.n_words", "found.spans")
