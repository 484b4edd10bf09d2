"""Token ids, decoded texts and token counts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from courtside.llm import sentencepiece_codec, token_counts
from tests.llm.rows import documents, texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_texts_and_counts_equal_the_library(spark, library):
    docs = documents(spark).select("doc_id", sentencepiece_codec.encode(F.col("text"), MODEL).alias("ids"),
                                   token_counts.token_count(F.col("text"), MODEL).alias("n"))
    found = {r.doc_id: r for r in docs.select("*", sentencepiece_codec.decode(F.col("ids"), MODEL).alias("back")).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_eos=True)
        assert (found[i].ids, found[i].n, found[i].back) == (ids, len(ids) - 1, library.decode(ids)), text and text[:50]


def test_random_strings_merge_as_in_the_library(library):
    rng = random.Random(5)
    made = ["".join(rng.choices(" ▁\n\tabtheinosr0123.,é漢😀\0ß", k=rng.randint(1, 80))) for _ in range(4000)]
    made += ["".join(rng.choices("aehtinors", k=400)) for _ in range(200)] + ["th" * 900, " " * 70]
    with open(MODEL, "rb") as file:
        ids = sentencepiece_codec.encode_batch(file.read(), pa.array(made), end=False)
    assert ids.to_pylist() == library.encode(made)


def test_no_rows(spark):
    docs = documents(spark).where("doc_id < 0")
    assert docs.select(sentencepiece_codec.encode(F.col("text"), MODEL)).collect() == []
    with open(MODEL, "rb") as file:
        assert len(token_counts.count_batch(file.read(), pa.array([], pa.string()))) == 0


def test_null_ids_are_an_empty_text(spark):
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(sentencepiece_codec.decode(F.col("ids"), MODEL)).collect()] == ["", ""]


def test_very_long_words(library):
    """Words of many thousand letters: random ones, encoded data, running text without spaces, and repeats."""
    rng = random.Random(6)
    made = ["".join(rng.choices(letters, k=30_000)) for letters in ("aehtinors", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/")]
    made += ["".join(rng.choices(["the", "quick", "international", "organisation", "é"], k=8_000)), "th" * 20_000, "漢字仮名" * 5_000]
    with open(MODEL, "rb") as file:
        ids = sentencepiece_codec.encode_batch(file.read(), pa.array(made), end=False)
    assert ids.to_pylist() == library.encode(made)
