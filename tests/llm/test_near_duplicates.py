import itertools

import xxhash
from made_texts import ODD_TEXTS, sentences
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.llm.near_duplicates import drop_near_duplicates, fingerprint_links, near_duplicates, simhash


def plain_simhash(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node, by spreading until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints_follow_their_definition():
    for text in [t for t in ODD_TEXTS if not t or "\x1c" not in t] + sentences(50, 1):
        assert simhash((text or "").encode()) == plain_simhash(text), text


def test_links_are_all_pairs_in_reach(spark):
    base = [0, 1, 3, 7, 15, -1, -2, 1 << 62, -(1 << 63), (1 << 63) - 1, 0x0F0F0F0F0F0F0F0F]
    near = sorted({b ^ (1 << i) ^ (1 << j) if i != j else b for b in base for i, j in itertools.product((0, 5, 40), repeat=2)})
    rows = spark.createDataFrame([(n,) for n in near], "fingerprint long")
    links = [tuple(r) for r in fingerprint_links(rows).select("low", "high").collect()]
    differ = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert links and all(a < b and differ(a, b) <= 2 for a, b in links)
    expected = components(near, [(a, b) for a, b in itertools.combinations(near, 2) if differ(a, b) <= 2])
    assert components(near, links) == expected


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 40)]
    ring = [(200, 201), (201, 202), (200, 202)]
    links = spark.createDataFrame(chain + star + ring + ring, "low long, high long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == components({n for e in chain + star + ring for n in e}, chain + star + ring)
    assert connected_components(links.limit(0)).count() == 0


def test_groups_copies_whatever_their_keys(spark):
    text = " ".join(sentences(40, 2))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, None, "x"), (8, " ", "x"), (None, text, "x"), (7, "other words here now", None), (5, text, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    documents = documents.withColumns({name: F.lit("y") for name in ("_sign", "sign", "row", "key")})
    got = near_duplicates(documents)
    assert sorted((r[0] or 0, r[2]) for r in got.collect()) == [(0, 3), (3, 3), (5, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 3, 7, 8]
    assert near_duplicates(documents.where(F.lit(False))).count() == 0
