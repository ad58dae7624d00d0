"""Token counts of whole texts, without building the tokens.

The distinct pre-tokens of a block of texts are held as one ragged array of
symbols. In each step every pre-token finds its lowest-ranked pair and all of
them merge theirs at once; those without a rule left are done, and the number
of symbols that survive is their token count.

A null or empty text has no tokens; each special string of the vocabulary
inside a text counts as one, as in the ``tokenizers`` library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.llm.bpe_rules import NO_RANK, BpeRules, PieceCache, rules_of, split_pieces


def count_symbols(rules: BpeRules, tokens: list[str]) -> np.ndarray:
    """Number of tokens that each pre-token merges into."""
    counts = np.zeros(len(tokens), np.int64)
    if not tokens:
        return counts
    symbols, lengths = rules.first_symbols(tokens)
    owner = np.repeat(np.arange(len(tokens)), lengths)
    ranks = _ranks(rules, symbols, owner)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_RANK
        counts[owner[starts[done]]] = sizes[done]
        merges = ranks == np.repeat(np.where(done, -1, lowest), sizes)
        _drop_overlaps(merges)
        at = np.flatnonzero(merges)
        symbols[at] = rules.made[ranks[at]]
        keep = np.repeat(~done, sizes)
        keep[at + 1] = False
        # Only pairs that touch a merged symbol have a new rank.
        touched = merges.copy()
        follows = np.flatnonzero(keep)
        symbols, owner, ranks, touched = symbols[follows], owner[follows], ranks[follows], touched[follows]
        touched[:-1] |= touched[1:]
        again = np.flatnonzero(touched)
        ranks[again] = _ranks(rules, symbols, owner, again)
    return counts


def _ranks(rules: BpeRules, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Rank of the pair that starts at each position (or at ``at``) within its pre-token."""
    at = np.arange(len(symbols)) if at is None else at
    following = np.minimum(at + 1, len(symbols) - 1)
    ranks = rules.pair_ranks(symbols[at], symbols[following])
    ranks[(owner[at] != owner[following]) | (following == at)] = NO_RANK
    return ranks


def _drop_overlaps(merges: np.ndarray) -> None:
    """Of pairs that overlap in a run, keep the first, third and so on."""
    at = np.flatnonzero(merges)
    if len(at) < 2:
        return
    run_start = np.r_[True, np.diff(at) > 1]
    first = at[np.flatnonzero(run_start)][np.cumsum(run_start) - 1]
    merges[at[(at - first) % 2 == 1]] = False


def _count_pieces(rules: BpeRules, pieces: list[str]) -> list[int]:
    tokens, places, ends = split_pieces(rules, pieces)
    total = np.r_[0, np.cumsum(count_symbols(rules, tokens)[places])]
    return np.diff(total[ends], prepend=0).tolist()


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of ``text`` under a vocabulary."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = rules_of(definition)
        cache = PieceCache(rules, lambda pieces: _count_pieces(rules, pieces), dict.fromkeys(rules.special, 1))
        for batch in batches:
            yield pa.array(map(sum, cache.values(batch.to_pylist())), pa.int64(), size=len(batch))

    return F.arrow_udf(run, "long")(text)
