import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from made_texts import ODD_TEXTS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayline.llm import token_counts, token_ids
from wayline.llm.bpe_rules import BpeRules, read_definition

DRAW = random.Random(5)
TEXTS = ODD_TEXTS + ["".join(DRAW.choice(" \n\t a'sS<|>1é\x1c.,aab") for _ in range(DRAW.randint(1, 60))) for _ in range(500)]


def library_ids(name: str) -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.no_truncation()
    library.no_padding()
    return [e.ids for e in library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_counts_equal_the_library(spark, name):
    definition = read_definition(name=name)
    rows = frame(spark).select("id", token_ids.encode(F.col("text"), definition).alias("ids"), token_counts.token_count(F.col("text"), definition).alias("n"))
    got = {r["id"]: r for r in rows.collect()}
    for i, expected in enumerate(library_ids(name)):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == expected, TEXTS[i]
        assert got[i]["n"] == len(expected)


def test_decoding_restores_the_text(spark):
    definition = read_definition(name="byte_bpe_50k.json")
    encoded = frame(spark).select("id", "text", token_ids.encode(F.col("text"), definition).alias("ids"))
    rows = encoded.select("text", "ids", token_ids.decode(F.col("ids"), definition).alias("decoded")).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert hashlib.sha256(bytes(rows[0]["ids"])).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_cut_characters_decode_to_replacements_and_null_to_null(spark):
    definition = read_definition(name="byte_bpe_50k.json")
    half = BpeRules(definition).vocab["Ã"]
    rows = spark.createDataFrame([(int(half).to_bytes(4, "little"),), (None,)], "ids binary").select(token_ids.decode(F.col("ids"), definition)).collect()
    assert [r[0] for r in rows] == ["\ufffd", None]


def test_an_empty_table_has_no_tokens(spark):
    definition = read_definition(name="byte_bpe_50k.json")
    assert frame(spark, []).select(token_ids.encode(F.col("text"), definition)).count() == 0


def test_results_are_handed_back_in_parts():
    rows = 2 * token_ids.ROWS_AT_ONCE + 1
    parts = list(token_ids._in_parts((b"%d" % i for i in range(rows)), pa.binary()))
    assert max(map(len, parts)) <= token_ids.ROWS_AT_ONCE
    assert [v.as_py() for part in parts for v in part] == [b"%d" % i for i in range(rows)]


def test_rules_out_of_order_are_refused():
    definition = read_definition(name="byte_bpe_50k.json")
    import json

    spec = json.loads(definition)
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="order"):
        BpeRules(json.dumps(spec))
