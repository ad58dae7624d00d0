import random
import re

from made_texts import ODD_TEXTS, sentences
from pyspark.sql import functions as F

from wayline.llm import line_dedup
from wayline.llm.line_dedup import remove_repeated_passages


def lines_of(text):
    return re.split(r"(?<=\n)|(?<=[.!?] )", text)


def repeated_places(texts):
    """Places of lines in runs of two and 20 words at least that one earlier document has too, or that several have in parts."""
    cut = {i: [x.strip(" \t\n\v\f\r") for x in lines_of(t)] for i, t in texts.items()}
    long_enough = lambda run: len(run) > 1 and sum(len(x.split()) for x in run) >= 20
    whole, parts = {}, {}
    for i, own in cut.items():
        earlier = {x for j in cut if j < i for x in cut[j]}
        runs = [[]]
        for k, x in enumerate(own):
            runs = [*runs, []] if x not in earlier else [*runs[:-1], [*runs[-1], k]]
        parts[i] = {k for run in runs if long_enough([own[k] for k in run]) for k in run}
        whole[i] = set()
        for run in runs:
            for a in run:
                for b in (b for b in run if b > a):
                    if long_enough(own[a : b + 1]) and any(own[a : b + 1] == cut[j][c : c + b + 1 - a] for j in cut if j < i for c in range(len(cut[j]))):
                        whole[i] |= set(range(a, b + 1))
    return whole, parts


def test_against_a_comparison_of_all_lines(spark):
    """Only lines that a comparison of all documents finds go, and nearly all of those; columns may have any names."""
    draw = random.Random(5)
    common = [sentences(draw.randint(3, 9), 300 + k) for k in range(12)]
    texts = {}
    for i in range(60):
        parts = [sentences(draw.randint(0, 3), 400 + 9 * i + k) + draw.choice(common) for k in range(3)]
        texts[i] = "".join(line + draw.choice([" ", " ", "\n", "  "]) for part in parts for line in part)
    texts[60] = texts[7].replace(" ", " \x1e", 3)
    rows = spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts.items()], "doc_id long, text string, _id string, _sign string, _text string, _lines string")
    got = remove_repeated_passages(rows)
    assert got.columns == [*rows.columns, "removed_lines"]
    whole, parts = repeated_places(texts)
    gone = 0
    for row in got.collect():
        assert (row._id, row._sign, row._text, row._lines) == ("a", "b", "c", "d")
        assert row.removed_lines <= len(parts[row.doc_id])
        assert all(x in row.text for k, x in enumerate(lines_of(texts[row.doc_id])) if k not in parts[row.doc_id])
        gone += row.removed_lines
    assert gone >= 0.9 * sum(map(len, whole.values())) > 0


def test_shared_passages_stay_in_the_first_document_only(spark):
    passages = [sentences(12, 100 + k) for k in range(10)]
    texts = {i: "\n".join(sentences(6, i)) for i in range(40)}
    for k, passage in enumerate(passages):
        for i in (k, k + 10, k + 25):
            own = texts[i].split("\n")
            texts[i] = "\n".join([*own[:3], (" " if k % 2 else "\n").join(passage), *own[3:]])
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, removed_lines string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(rows).collect()}
    left = [s in got[i] for k, passage in enumerate(passages) for i in (k + 10, k + 25) for s in passage]
    assert sum(left) < 0.15 * len(left)
    for i in range(40):
        assert all(s in got[i] for s in sentences(6, i))  # what only one document has stays
    assert all(got[k] == texts[k] for k in range(10))


def test_short_passages_are_found_by_a_single_sentence(spark):
    texts = {}
    for k in range(200):
        passage = sentences(4, 5000 + k)
        for i in (k, 200 + k):
            own = sentences(6, 1000 + i)
            texts[i] = " ".join([*own[:3], *passage, *own[3:]])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["removed_lines"] for r in remove_repeated_passages(rows).collect()}
    missed = sum(got[200 + k] == 0 for k in range(200))
    assert missed <= 0.1 * 200, missed


def test_one_long_line_is_a_passage(spark):
    texts = {}
    for k in range(20):
        line = " ".join(s.rstrip(".") for s in sentences(12, 700 + k)) + "."
        for i in (k, 20 + k):
            own = sentences(6, 800 + i)
            texts[i] = "\n".join([*own[:3], line, *own[3:]])
    short = "\n".join([*sentences(3, 900), " ".join(["word"] * 49), *sentences(3, 901)])
    texts |= {40: short, 41: "\n".join([*sentences(3, 902), " ".join(["word"] * 49), *sentences(3, 903)])}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["removed_lines"] for r in remove_repeated_passages(rows).collect()}
    assert got == {i: int(20 <= i < 40) for i in range(42)}


def test_texts_are_cut_into_chunks_once(spark):
    """Texts are read to cut them, to move them and for rows without text, but not again to find the chunks that repeat."""
    read = spark.sparkContext.accumulator(0)
    made = [" ".join(sentences(8, k)) for k in range(50)]

    @F.udf("string")
    def text(i):
        read.add(1)
        return made[i % 50]

    documents = spark.range(100).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert remove_repeated_passages(documents).where("removed_lines = 8").count() == 50
    assert read.value <= 6 * 100, read.value


def test_very_common_passages_are_dealt_out(spark, monkeypatch):
    """Copies of a very common passage are compared in several groups, and all but the first still go."""
    common = sentences(8, 1)
    texts = {i: " ".join([*sentences(3, 100 + i), *common, *sentences(3, 900 + i)]) for i in range(300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "_LOOKED_AT", 4)
    monkeypatch.setattr(line_dedup, "_COMMON", 10)
    chunks = spark.range(300).selectExpr("id as _id", "1 as _sign", "7L as hash", "0 as first", "1 as n")
    groups = line_dedup._dealt_out(chunks).groupBy("hash").agg(F.count("*").alias("n"), F.min("_id").alias("low")).collect()
    assert len(groups) > 5 and max(g["n"] for g in groups) < 100
    assert len({g["low"] for g in groups}) <= 2
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(rows).collect()}
    assert got[0] == texts[0]
    assert not any(s in got[i] for i in range(1, 300) for s in common[1:-1])
    assert all(s in got[i] for i in range(300) for s in [*sentences(3, 100 + i), *sentences(3, 900 + i)])


def test_odd_rows_stay_as_they_are(spark):
    twice = " ".join(sentences(10, 1))
    rows = [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, twice), (None, twice), (1, twice), (1, twice), (2, twice + "\n" + twice)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(documents).collect()
    assert len(got) == len(rows)
    before, after = ({(r[0], r[1]) for r in x} for x in (rows, got))
    assert {r for r in before if r[0] != 2} <= after
    assert [r["text"].strip() for r in got if r["doc_id"] == 2] == [""]
    assert remove_repeated_passages(documents.limit(0)).count() == 0
