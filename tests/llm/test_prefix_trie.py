"""The prefix trie against plain Python over made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from wayline.llm.prefix_trie import prefix_trie

KINDS = "conv_id long, turn long, role string, text string, node string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(rows, silent=()):
    """Every node worked out from whole sequences."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()} | {c: [] for c in silent if c is not None and c not in turns}
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(who) if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, who in members.items()
    )


def found(spark, rows, height, silent=None):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], KINDS)
    ids = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long")
    result = prefix_trie(turns, ids, height)
    assert result.columns == COLUMNS
    return sorted(tuple(-1 if v is None else v for v in r) for r in result.collect())


def made_up(seed):
    """Few different turns, so that beginnings repeat; one long conversation and its copies; nulls and equal numbers."""
    pick = random.Random(seed)
    rows = []
    for conv in range(-5, 60):
        for turn in range(pick.choice([1, 2, 3, 5, 9])):
            rows.append((conv, pick.choice([turn, turn, turn, None]), pick.choice(["user", None]), pick.choice(["ja", "né", "", None])))
    for conv, length in ((9000, 150), (9001, 150), (20000, 131)):
        rows += [(conv, turn * 3, "user", "ab" * (turn % 3)) for turn in range(length)]
    rows.append((None, 0, "user", "of no conversation"))
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("height", [3, 16])
def test_equals_plain_trie(spark, height):
    rows = made_up(height)
    silent = [-5, 777, 778, None]
    assert found(spark, rows, height, silent) == plain(rows, silent)


def test_a_common_conversation_ends_in_one_digest(spark):
    rows = [(conv, 0, "user", "hello") for conv in range(-9000, 9000, 7)] + [(3, 1, "user", "more")]
    assert found(spark, rows, 16) == plain(rows)


def test_nothing_but_turnless_conversations_and_nothing_at_all(spark):
    assert found(spark, [], 16, [4, 5]) == plain([], [4, 5])
    assert found(spark, [], 16) == []
