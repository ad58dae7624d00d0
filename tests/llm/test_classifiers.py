import os

import numpy as np
from pyspark.sql import functions as F

from wayline.llm import language, toxicity


def table(spark, name, scale="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def fold(n):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def test_languages_of_held_out_texts(spark):
    documents = table(spark, "documents")
    model = language.train(documents.where(fold(4) != 2))
    held_out = documents.where(fold(4) == 2).select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["language"] for r in held_out]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the",)], "text string").select(language.predict(F.col("text"), model).alias("p")).collect()
    assert [r["p"]["language"] for r in odd][:3] == ["und"] * 3
    assert all(0 <= r["p"]["score"] <= 1 for r in odd)


def test_code_lengths_are_those_of_the_context_trees():
    """One language, one text: chances worked out by hand."""
    text = b"abab"
    data = np.frombuffer(b"\n\n\n" + text, np.uint8).astype(np.int64)
    grams, n = np.unique((data[:-3] << 24) + (data[1:-2] << 16) + (data[2:-1] << 8) + data[3:], return_counts=True)
    model = language.build_model(["x"], np.zeros(len(grams), np.int64), grams, n, 100)
    # Each context of the text has seen one byte once: chance 1/2 for it, 1/2 to escape.
    assert np.isclose(language.code_lengths(model, [text])[0, 0], 4)
    sums = np.exp2(-model.bits.reshape(-1, 256).astype(float)).sum(1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_code_lengths_do_not_depend_on_the_batch():
    data = np.frombuffer(b"\n\n\nthe cat and the hat", np.uint8).astype(np.int64)
    grams, n = np.unique((data[:-3] << 24) + (data[1:-2] << 16) + (data[2:-1] << 8) + data[3:], return_counts=True)
    model = language.build_model(["x"], np.zeros(len(grams), np.int64), grams, n, 100)
    texts = [b"the hat", b"", b"q", b"cat and the"]
    together = language.code_lengths(model, texts)
    assert np.allclose(together, np.concatenate([language.code_lengths(model, [t]) for t in texts]))
    assert together[1, 0] == 0


def test_without_labelled_rows_nothing_is_known(spark):
    none = spark.createDataFrame([("a", None), (None, "en")], "text string, lang string")
    assert none.select(language.predict(F.col("text"), language.train(none)).alias("p")).first()["p"]["language"] == "und"
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    documents = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.train(documents, labels)
    assert documents.select(toxicity.score(F.col("text"), model)).first()[0] < 0.01


def test_toxicity_of_held_out_texts(spark):
    documents, labels = table(spark, "documents", "sf0.1"), table(spark, "labels", "sf0.1")
    model = toxicity.train(documents, labels.where(fold(5) != 0))
    rows = documents.join(labels.where(fold(5) == 0), "doc_id").select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert np.mean([t > c for t in toxic for c in clean]) > 0.9
    assert np.mean([c < 0.5 for c in clean]) > 0.95


def test_lexicon_sees_through_disguises_and_exceptions():
    lexicon = toxicity.Lexicon({"trash": 4.0, "idiot": 4.0, "loss": 3.0}, ("trash can",))
    same = lexicon.density("what an idiot you are")
    assert same > 0 and lexicon.density("what an 1D10T you are") == same
    assert lexicon.density("what an \u0456di\u043et you are") == same  # made-up disguise with Cyrillic letters
    assert lexicon.density("the trash can") == 0 < lexicon.density("the trash canyon trash")
    assert lexicon.density("number 1055") == lexicon.density("subidiot") == lexicon.density(None) == lexicon.density("") == 0
    assert lexicon.density("idiot " + "word " * 1000) < same


def test_rare_languages_keep_their_contexts(spark):
    """A language of few texts, made up for the test, beside two of many with endless other contexts."""
    draw = np.random.default_rng(4)
    text = lambda letters, n: "".join(draw.choice(list(letters), n))
    rows = [(text("abcdefghijklm ", 4000), "x") for _ in range(30)] + [(text("nopqrstuvwyz ", 4000), "y") for _ in range(30)] + [("αβαγ αβαδ " * 5, "el"), ("αγαβ δαβα " * 5, "grk")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_contexts=64)
    asked = spark.createDataFrame([("αβαγ αβαδ",), ("αγαβ δαβα",)], "text string")
    assert [r[0]["language"] for r in asked.coalesce(1).select(language.predict(F.col("text"), model)).collect()] == ["el", "grk"]


def test_the_lexicon_holds_every_word_that_marks_toxic_texts(spark):
    """6,000 made-up words, each in four toxic texts."""
    draw = np.random.default_rng(6)
    word = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4))
    texts = [(k * 100 + j, " ".join(map(word, draw.permutation(range(k, 6000, 60)))), 1) for k in range(60) for j in range(4)]
    texts += [(10_000 + i, f"quiet words number {i}", 0) for i in range(2000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.drop("toxic"), rows.drop("text"))
    assert len({word(i) for i in range(6000)} - set(model.weights)) < 500
