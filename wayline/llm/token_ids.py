"""Byte-pair encoding and decoding of whole texts.

Encoding keeps an index from each symbol pair to all its positions in the
pre-tokens at hand. The ranks of the pairs present are taken in ascending
order; the positions listed for a rank are merged, and the pairs that each
merge creates join the lists of their own ranks. Work therefore follows the
number of merges, however long a pre-token is.

Token ids are carried as binary columns, four bytes each (little-endian and
unsigned), which is a quarter of the size of an array column's row format.
A null or empty text has no tokens; special strings of the vocabulary inside
a text become their special token, as the ``tokenizers`` library does.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.llm.bpe_rules import NO_RANK, BpeRules, PieceCache, character_bytes, rules_of, split_pieces


class PairIndex:
    """Positions of every mergeable symbol pair, listed by the rank of its rule."""

    def __init__(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")[: np.count_nonzero(ranks < NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        self._ranks, starts = np.unique(ranks, return_index=True)
        self._ranks = self._ranks.tolist()  # in ascending order, so already a heap
        self._first = dict(zip(self._ranks, np.split(positions, starts[1:]), strict=False))
        self._added: dict[int, list[int]] = {}

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """List pairs that a merge has created; their ranks are above the current one."""
        found = ranks < NO_RANK
        for rank, position in zip(ranks[found].tolist(), positions[found].tolist(), strict=True):
            if rank in self._added:
                self._added[rank].append(position)
            else:
                self._added[rank] = [position]
                if rank not in self._first:
                    heapq.heappush(self._ranks, rank)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Active ranks in ascending order, with the positions of their pairs."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = self._first.pop(rank, None)
            if added := self._added.pop(rank, None):
                more = np.array(added, np.int64)
                positions = np.sort(more if positions is None else np.concatenate((positions, more)))
            yield rank, positions


def merge_pre_tokens(rules: BpeRules, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens end to end, and the number of ids of each."""
    if not tokens:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    symbols, lengths = rules.first_symbols(tokens)
    ends = np.cumsum(lengths)
    # Neighbours within a pre-token; the place after the last symbol stands for none.
    none = len(symbols)
    after = np.arange(1, none + 2)
    after[ends - 1] = none
    before = np.arange(-1, none)
    before[ends - lengths] = none
    symbols = np.append(symbols, -1)
    at = np.flatnonzero(after[:-1] < none)
    index = PairIndex(rules.pair_ranks(symbols[at], symbols[at + 1]), at)
    for rank, at in index:
        a, b, made = rules.left[rank], rules.right[rank], rules.made[rank]
        at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
        if a == b:
            at = _without_overlaps(at, after)
        if not len(at):
            continue
        gone = after[at]
        symbols[at] = made
        symbols[gone] = -1
        following = after[gone]
        after[at] = following
        before[following] = at
        previous = before[at]
        index.add(rules.pair_ranks(np.full(len(at), made), symbols[following]), at)
        # A previous symbol that merged in this step too was listed just above.
        index.add(np.where(symbols[previous] == made, NO_RANK, rules.pair_ranks(symbols[previous], made)), previous)
    kept = symbols[:-1] >= 0
    return symbols[:-1][kept], np.add.reduceat(kept, ends - lengths, dtype=np.int64)


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a run of one symbol, the first, third and so on."""
    if len(at) < 2:
        return at
    starts = np.r_[True, after[at[:-1]] != at[1:]]
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]


def _encode_pieces(rules: BpeRules, pieces: list[str]) -> Iterator[bytes]:
    tokens, places, ends = split_pieces(rules, pieces)
    ids, counts = merge_pre_tokens(rules, tokens)
    packed = ids.astype("<u4").tobytes()
    stops = (4 * np.cumsum(counts)).tolist()
    encoded = [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]
    order = [encoded[i] for i in places.tolist()]
    start = 0
    for end in ends.tolist():
        yield order[start] if end == start + 1 else b"".join(order[start:end])
        start = end


#: Rows handed back at once: a whole batch of long texts would be held several times over, here and in the executor.
ROWS_AT_ONCE = 500


def _in_parts(values: Iterable[bytes | str | None], kind: pa.DataType) -> Iterator[pa.Array]:
    values = iter(values)
    while part := list(itertools.islice(values, ROWS_AT_ONCE)):
        yield pa.array(part, kind)


def encode(text: Column, definition: str) -> Column:
    """Token ids of ``text`` under a vocabulary, as a binary column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = rules_of(definition)
        special = {s: int(i).to_bytes(4, "little") for s, i in rules.special.items()}
        cache = PieceCache(rules, lambda pieces: _encode_pieces(rules, pieces), special)
        for batch in batches:
            yield from _in_parts((b"".join(v) for v in cache.values(v.as_py() for v in batch)), pa.binary())

    # Marked so that Spark evaluates it once where several columns use the ids.
    return F.arrow_udf(run, "binary").asNondeterministic()(text)


@functools.lru_cache(maxsize=4)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each token id stands for in a byte-level vocabulary, kept by the worker process."""
    spec = json.loads(definition)
    vocab, special = spec["model"]["vocab"], spec["added_tokens"]
    to_byte = character_bytes()
    table = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in special)]))
    for token, i in vocab.items():
        table[i] = bytes(to_byte[c] for c in token)
    for t in special:
        table[t["id"]] = t["content"].encode()
    return table


def decode(ids: Column, definition: str) -> Column:
    """The text of token ids, special tokens included.

    Bytes that are not UTF-8, as when ids were cut inside a character, decode
    to U+FFFD; null ids decode to null.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(definition)

        def restored(packed: bytes | None) -> str | None:
            if packed is None:
                return None
            return b"".join(map(table.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")

        for batch in batches:
            yield from _in_parts((restored(v.as_py()) for v in batch), pa.string())

    return F.arrow_udf(run, "string")(ids)
