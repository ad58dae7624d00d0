"""License scans against a plain search, on texts made up for these tests."""

import random

from made_texts import ODD_TEXTS, sentences
from wayline.llm.license_scan import NOTICES, PHRASES, Template, scan_licenses, words_of

KINDS = "doc_id long, text string, id string, sign string, label string"


def scan(spark, texts, templates=(*PHRASES, *NOTICES)):
    """Rows under the numbers of their texts, beside columns with clashing names."""
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, KINDS).repartition(3), templates)
    assert found.columns == ["doc_id", "n_words", "spans"]
    return {r.doc_id: r for r in found.collect()}


def test_every_place_of_a_phrase(spark):
    phrases = [Template("ab", "a b"), Template("aa", "a a"), Template("aba", "a b a c"), Template("é", "É x")]
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["a", "B", "c.", "A-b", "É", "é", "x"], k=draw.randrange(60))) for _ in range(60)] + ODD_TEXTS
    found = scan(spark, texts, phrases)
    for i, text in enumerate(texts):
        words = words_of(text)
        wanted = [(n, at) for n, p in enumerate(phrases) for at in range(len(words)) if words[at : at + len(words_of(p.text))] == words_of(p.text)]
        assert sorted((s.template, s.first) for s in found[i].spans) == sorted(wanted)
        assert found[i].n_words == len(words)
        assert all(s.similarity == 1 for s in found[i].spans)


def test_changed_notices(spark):
    """Copies with every twelfth word within replaced, left out or doubled are found where they stand; other texts are left alone."""
    filler = " ".join(sentences(20, 3))
    texts, wanted = [], []
    for notice in NOTICES:
        words = notice.text.split()
        for change in (lambda w: ["zzz"], lambda w: [], lambda w: [w, w]):
            copy = [x for i, w in enumerate(words) for x in (change(w) if i % 12 == 6 and i < len(words) - 1 else [w])]
            texts.append(f"{filler}\n{' '.join(copy)}\n{filler}")
            wanted.append((notice.label, len(words_of(filler)), len(words_of(filler)) + len(words_of(" ".join(copy))) - 1))
    found = scan(spark, [*texts, filler, " ".join(sorted(NOTICES[0].text.split())), " ".join(NOTICES[0].text.split()[:20])], NOTICES)
    for i, span in enumerate(wanted):
        assert [(s.label, s.first, s.last) for s in found[i].spans] == [span]
        assert found[i].spans[0].similarity >= 0.8
    assert not any(found[len(wanted) + k].spans for k in range(3))


def test_repeated_rows_and_rows_without_key(spark):
    rows = [(1, "CC BY-SA"), (1, "CC BY-SA"), (1, "no"), (None, "under the BSD license"), (None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [s.label for s in r.spans]) for r in found) == [
        (0, 0, []), (0, 4, ["bsd"]), (1, 1, []), (1, 3, ["cc-by-sa"]), (1, 3, ["cc-by-sa"]),
    ]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
