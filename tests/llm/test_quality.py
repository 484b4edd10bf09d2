"""Quality rules against plain Python counts; the classifier by its held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import quality_model, quality_rules
from tests.llm.rows import documents, texts, words


def counts(text):
    found = words(text)
    windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_base_rules(spark):
    judged = quality_rules.judge(documents(spark)).select("doc.doc_id", "measures.*", "base_failed", "kept", "failed")
    found = {r.doc_id: r for r in judged.collect()}
    for i, text in enumerate(texts()):
        n, *rest, repeated = counts(text)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest, repeated)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert r.kept == (not r.base_failed and not r.failed)


def test_rules_name_what_failed(spark):
    prose = "The cat sat on the mat and it was warm, so nobody moved until the bell rang for dinner."
    rows = spark.createDataFrame([(1, prose), (2, " ".join(w + "$$$" for w in prose.split()))], "doc_id int, text string")
    found = {r[0]: r[1:] for r in quality_rules.judge(rows).select("doc.doc_id", "kept", "failed").collect()}
    assert found == {1: (True, []), 2: (False, ["symbols_per_word"])}


def labelled(spark, seed, n=400):
    """Made-up texts: label 1 is plain prose of random words, label 0 shouts or repeats."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        made = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        bad = i % 2 == 0
        if bad:
            made = [w.upper() + "!!" for w in made] if i % 4 else [w for w in made for _ in range(6)]
        rows.append((i, " ".join(made), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_classifier_on_held_out_texts(spark):
    weights = quality_model.train(labelled(spark, 1), "doc_id", "text", "quality")
    scored = labelled(spark, 2).select("quality", quality_model.score(F.col("text"), weights).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97


def test_classifier_on_odd_rows(spark):
    weights = quality_model.train(labelled(spark, 1).where("doc_id < 0"), "doc_id", "text", "quality")
    assert not weights.any()
    weights = quality_model.train(labelled(spark, 1), "doc_id", "text", "quality")
    scores = [r[0] for r in documents(spark).select(quality_model.score(F.col("text"), weights)).collect()]
    assert len(scores) == len(texts()) and all(0 <= s <= 1 for s in scores)
