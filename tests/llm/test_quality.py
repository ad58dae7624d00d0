import re
from collections import Counter

from made_texts import ODD_TEXTS, sentences
from pyspark.sql import functions as F

from wayline.llm.quality import is_prose, judge_quality

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = _WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if _WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_version(spark):
    texts = ODD_TEXTS + ["a b a b a b a", "x y z\nx y z\n \nb\n\nb ", "a a a a", "a a a", "| # |"] + [" ".join((s + " ") * 2 for s in sentences(5, k)) for k in range(5)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: r for r in judge_quality(rows).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == counts(text), text
        n, repeated = counts(text)[0], counts(text)[4]
        assert got[i]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)


def test_lines_are_cleaned_before_the_verdict(spark):
    prose = "\n".join(sentences(10, 3))
    banner = "Cookies help us to remember what you have read and to show you more of what you like on every visit, as our policy explains."
    furniture = "\n".join(["Home | News | Contact", "Sign in", "All rights reserved.", banner])
    menu = "\n".join(s.rstrip(".") for s in sentences(20, 5))
    rows = spark.createDataFrame([(1, f"{furniture}\n{prose}"), (2, f"{menu}\n{sentences(1, 4)[0]}")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in judge_quality(rows).collect()}
    assert got[1]["clean_text"] == prose and got[1]["kept"]
    assert not got[2]["kept"] and not got[2]["base_failed"]
    assert judge_quality(rows.limit(0)).count() == 0


def test_rules_see_the_whole_line(spark):
    """Lines made up for the test in several languages, with long tails after what the rule looks for."""
    prose = ['He said (and "meant it.")\')]»', "यह एक वाक्य है।", "هل هذا سؤال؟", "یہ ایک جملہ ہے۔", ""]
    other = ["Tous droits réservés.", "Alle Rechte vorbehalten.", "Leer más.", "A teaser. It goes on. And on. Read more " + "> " * 30, "no end", "DATENSCHUTZ."]
    rows = spark.createDataFrame([(x,) for x in prose + other], "line string")
    got = {r[0]: r[1] for r in rows.select("line", is_prose(F.col("line"))).collect()}
    assert [got[x] for x in prose + other] == [True] * len(prose) + [False] * len(other)
