"""The corpus pipeline on a small corpus with planted cases, all made up for the test."""

import os
import tempfile

import pytest
from made_texts import sentences

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")
def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    folder = tempfile.mkdtemp(prefix="wayline-corpus-")
    question = " ".join(sentences(3, 77))
    passage = " ".join(sentences(9, 78))
    texts = {i: " ".join(sentences(12, i)) for i in range(60)}
    toxic = {100 + i: f"{' '.join(sentences(6, 100 + i))} what a blorgfool you are, blorgfool" for i in range(40)}
    texts |= toxic | {200: texts[3], 201: " ".join([*sentences(6, 201), question, *sentences(6, 202)])}
    texts |= {210: " ".join([*sentences(6, 210), passage]), 211: " ".join([*sentences(6, 211), passage])}
    documents = [(i, t, "en", "x", len(t)) for i, t in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts if i < 135], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(kept) & {*toxic, 201}
    assert set(range(60)) <= set(kept)
    assert passage in kept[210].text and len(kept[211].text) < len(texts[211]) - len(passage) / 2
    assert all(r.n_tokens == len(r.token_ids) // 4 and r.n_chars == len(r.text) for r in kept.values())
    assert 200 not in kept or kept[200].text == ""
