"""Byte-pair vocabularies and the cache of encoded text pieces.

A vocabulary file in the JSON format of the ``tokenizers`` library states how
a text is normalised and cut into pre-tokens, the symbols, and the merge rules
in order of rank. Byte-level vocabularies are supported: each symbol stands
for a string of bytes. Merging is done here; outside the Latin blocks the
library's own normaliser and pre-tokeniser make the cuts, since they depend on
its edition of the Unicode tables.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import regex

NO_RANK = np.iinfo(np.int32).max

#: Characters of text handled together: bounds the memory of a task.
BLOCK_CHARS = 3_000_000

#: Distinct pieces remembered between blocks: bounds the memory of a task.
MAX_PIECES = 250_000

# A space between two white-space characters: only there can a pre-token start
# elsewhere than before the space.
_SPACE_RUN = re.compile(r"\s \s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")

# Characters whose class, case and normal form differ between Unicode editions or need context.
_NOT_LATIN = re.compile("[^\x00-\u02ff]")

# How byte-level pre-tokenisers cut a text unless the file gives another pattern.
_BYTE_LEVEL_CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_definition(path: str | None = None, name: str = "") -> str:
    """The text of a vocabulary file: ``path``, or ``name`` in ``$TOKENIZER_DIR``.

    The text itself travels to the executors, which need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeRules:
    """Symbols and merge rules of one vocabulary file.

    Rules are applied in order of rank. That needs a vocabulary in which every
    symbol has one rule that makes it and no rule uses a symbol made later,
    which holds for every trained vocabulary; others are refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        library = Tokenizer.from_str(definition)
        self._normalizer, self._pre_tokenizer = library.normalizer, library.pre_tokenizer
        self._lower, self._cut = self._latin_rules(spec)
        self.vocab: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.empty(256, np.int64)
        self._final = np.empty(256, np.int64)
        for c, b in character_bytes().items():
            self._inner[b], self._final[b] = self.vocab[c], self.vocab[c + suffix]
        self._set_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]])

    @staticmethod
    def _latin_rules(spec: dict[str, Any]) -> tuple[bool, regex.Pattern[str]]:
        """Whether Latin text is lower-cased, and the pattern of its pre-tokens."""
        normal = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
        kinds = [n["type"] for n in normal.get("normalizers", [normal])]
        pre = spec["pre_tokenizer"]
        steps = pre.get("pretokenizers", [pre])
        pattern = _BYTE_LEVEL_CUT if steps[-1]["use_regex"] else steps[0]["pattern"]["Regex"]
        known = [["ByteLevel"], ["Split", "ByteLevel"]]
        if set(kinds) - {"NFC", "Replace", "Lowercase"} or [x["type"] for x in steps] not in known or steps[-1]["add_prefix_space"]:
            raise ValueError("this normaliser or pre-tokeniser is not supported")
        return "Lowercase" in kinds, regex.compile(pattern)

    def _set_merges(self, merges: Sequence[Sequence[str]]) -> None:
        self.left = np.array([self.vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([self.vocab[b] for _, b in merges], np.int64)
        self.made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        self.size = 1 + max(self.vocab.values())
        born = np.full(self.size, -1, np.int64)
        born[self.made] = np.arange(len(merges))
        in_order = (born[self.left] < np.arange(len(merges))) & (born[self.right] < np.arange(len(merges)))
        if len(np.unique(self.made)) < len(merges) or not in_order.all():
            raise ValueError("the merge rules are not in the order in which their symbols are made")
        keys = self.left * self.size + self.right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair, ``NO_RANK`` where there is none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NO_RANK).astype(np.int32)

    def pre_tokens(self, piece: str) -> list[str]:
        """The pre-tokens of a piece of text, normalised."""
        if not _NOT_LATIN.search(piece):
            return self._cut.findall(piece.lower() if self._lower else piece)
        if self._normalizer:
            piece = self._normalizer.normalize_str(piece)
        return [piece[a:b] for _, (a, b) in self._pre_tokenizer.pre_tokenize_str(piece)]

    def first_symbols(self, tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Single-byte symbols of all pre-tokens end to end, and each one's length."""
        data = np.frombuffer("".join(tokens).encode(), np.uint8)
        characters = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = starts[characters]
        symbols = self._inner[data]
        symbols[ends - 1] = self._final[data[ends - 1]]
        return symbols, np.diff(ends, prepend=0)


@functools.lru_cache(maxsize=4)
def rules_of(definition: str) -> BpeRules:
    """The rules of a vocabulary text, kept by the worker process."""
    return BpeRules(definition)


def split_pieces(rules: BpeRules, pieces: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pre-tokens of ``pieces``, which one stands at each place, and where each piece ends."""
    number: dict[str, int] = {}
    places: list[int] = []
    ends: list[int] = []
    for piece in pieces:
        places += [number.setdefault(t, len(number)) for t in rules.pre_tokens(piece)]
        ends.append(len(places))
    return list(number), np.array(places, np.int64), np.array(ends, np.int64)


class PieceCache:
    """Encodes texts through their distinct space-separated pieces.

    No pre-token crosses the start of a space that follows other text, so the
    pieces of a text can be encoded apart and each distinct piece only once.
    ``solve`` takes new pieces and returns a value for each; ``special`` gives
    the values of special strings. At most ``MAX_PIECES`` values outlive a
    block of texts.
    """

    def __init__(self, rules: BpeRules, solve: Callable[[list[str]], Iterable[Any]], special: dict[str, Any]):
        self._solve, self._special = solve, special
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._plain: dict[str, Any] = dict(special)
        self._spaced: dict[str, Any] = {}

    def _pieces(self, text: str | None) -> list[tuple[Sequence[str], Sequence[str]]]:
        """Per stretch of text: pieces as they stand, then pieces that follow one space."""
        if not text:
            return []
        parts = self._split.split(text) if any(s in text for s in self._special) else [text]
        found: list[tuple[Sequence[str], Sequence[str]]] = []
        for part in parts:
            if part in self._special:
                found.append(((part,), ()))
            elif _SPACE_RUN.search(part):
                found.append((_BEFORE_SPACE.split(part), ()))
            elif part:
                words = part.split(" ")
                found.append((words[:1], words[1:]))
        return found

    def values(self, texts: Iterable[str | None]) -> Iterator[list[Any]]:
        """For each text, the values of its pieces in order."""
        for block in _blocks(texts):
            if len(self._plain) + len(self._spaced) > MAX_PIECES:
                self._plain, self._spaced = dict(self._special), {}
            cut = [self._pieces(t) for t in block]
            plain = {p for text in cut for a, _ in text for p in a} - self._plain.keys()
            spaced: set[str] = set().union(*(b for text in cut for _, b in text)) - self._spaced.keys()
            solved = iter(self._solve([*plain, *(" " + p for p in spaced)]))
            self._plain.update(zip(plain, solved))
            self._spaced.update(zip(spaced, solved))
            for text in cut:
                yield [v for a, b in text for v in (*map(self._plain.__getitem__, a), *map(self._spaced.__getitem__, b))]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    block: list[str | None] = []
    size = 0
    for t in texts:
        block.append(t)
        size += len(t or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
