"""The backoff model: base counts, and probabilities that add up to one."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from courtside.llm import backoff_model
from courtside.llm.word_arrays import batch_words, slices
from courtside.session import run_folder, work_root
from tests.llm.rows import documents, texts, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return words((text or "").translate(LOWER)) + [None]


@pytest.mark.parametrize("frequent", [0, 40, 10**6])
def test_base_scores_whatever_is_sent_to_all_tasks(spark, monkeypatch, frequent):
    monkeypatch.setattr(backoff_model, "FREQUENT", frequent)
    monkeypatch.setattr(backoff_model, "COMMON", 6)
    docs = documents(spark)
    model = backoff_model.fit(docs.where("doc_id % 3 <> 0"), run_folder(spark, "test"))
    found = {r.doc_id: r for r in model.score(docs).select("doc.doc_id", "n_tokens", "n_known", "base_score", "score").collect()}
    count = Counter(t for i, text in enumerate(texts()) if i % 3 for t in tokens(text))
    total, types = sum(count.values()), len(count)
    assert model.train_tokens == total and len(found) == len(texts())
    for i, text in enumerate(texts()):
        own = tokens(text)
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(count[t] > 0 for t in own))
        assert found[i].base_score == pytest.approx(base, rel=1e-6) and found[i].score < 0


def test_every_slice_of_a_batch_gives_its_own_words():
    corpus = [f"Word{i} " * (i % 7) + "The END" for i in range(3000)]
    for part in slices(pa.array(corpus)):
        found = batch_words(part, lower=True)
        own = [w for text in part.to_pylist() for w in text.lower().split()]
        assert found.distinct.take(pa.array(found.places)).to_pylist() == own and found.ends[-1] == len(own)


def katz(corpus):
    """The probability of each word (None: an end, "new": any word never seen) after each context, from plain counts."""
    pairs = Counter(pair for text in corpus for pair in zip([None] + tokens(text), tokens(text)))
    count = Counter(t for text in corpus for t in tokens(text))
    of_words, of_pairs = (backoff_model.discounts(Counter(c.values())) for c in (count, pairs))
    weight = {w: c * of_words[min(c, 6)] for w, c in count.items()} | {"new": max(list(count.values()).count(1), 1)}
    single = {w: x / sum(weight.values()) for w, x in weight.items()}
    after = {"new": single}
    for context in count:
        left = {w: c * of_pairs[min(c, 6)] for (before, w), c in pairs.items() if before == context}
        total = count[context] + (count[context] - sum(left.values()) < 1e-9)
        share = (1 - sum(left.values()) / total) / (1 - sum(single[w] for w in left))
        after[context] = {w: left[w] / total if w in left else share * single[w] for w in single}
    return after


@pytest.mark.parametrize("common", [0, 3, 1000])
@pytest.mark.parametrize("frequent", [0, 12, 1000])
def test_every_pair_counts_and_probabilities_add_up_to_one(spark, monkeypatch, common, frequent):
    monkeypatch.setattr(backoff_model, "COMMON", common)
    monkeypatch.setattr(backoff_model, "FREQUENT", frequent)
    corpus = ["a b a c a b", "b a d", "e a b c", "c c c a", "f g a", "a b", "a b a b a b a b", None, "h", "x y", "x y", "x z"]
    after = katz(corpus)
    assert all(sum(row.values()) == pytest.approx(1) for row in after.values())
    asked = corpus + ["y x", "f g", "f a", "new", "new a new new b", "d e f g h"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "id int, text string")
    model = backoff_model.fit(docs.where(f"id < {len(corpus)}"), run_folder(spark, "test"))
    found = {r.id: r.score for r in model.score(docs).select("doc.id", "score").collect()}
    for i, text in enumerate(asked):
        own = tokens(text)
        assert found[i] == pytest.approx(sum(math.log10(after[c][w]) for c, w in zip([None] + own, own)), abs=1e-5)


def test_pairs_of_words_beyond_the_most_frequent_are_learnt(spark):
    many = [f"w{i} w{i}" for i in range(70_000)]
    docs = spark.createDataFrame([(t,) for t in [" ".join(many[i:i + 1000]) for i in range(0, len(many), 1000)] + ["zx zy"] * 2], "text string")
    model = backoff_model.fit(docs, run_folder(spark, "test"))
    asked = spark.createDataFrame([("zx zy",), ("zy zx",)], "text string")
    found = {r.text: r.score for r in model.score(asked).select("doc.text", "score").collect()}
    assert found["zx zy"] > found["zy zx"] + 5


def test_no_training_texts(spark):
    docs = documents(spark)
    model = backoff_model.fit(docs.where("doc_id < 0"), run_folder(spark, "test"))
    assert all(r.score <= 0 and r.n_known == 0 for r in model.score(docs).collect())


def test_only_entries_stay_on_disk_and_take_few_bytes(spark):
    rng = random.Random(5)
    made = [[f"w{rng.randrange(5000)}" for _ in range(400)] for _ in range(1000)]  # words made up for the test
    docs = spark.createDataFrame([(" ".join(text),) for text in made], "text string").coalesce(2)
    root = Path(work_root(spark).removeprefix("file:"))
    before, folder = set(root.iterdir()), run_folder(spark, "test")
    backoff_model.fit(docs, folder)
    assert [str(path) for path in set(root.iterdir()) - before] == [folder.removeprefix("file:")]
    assert [path.name for path in root.joinpath(Path(folder).name).iterdir()] == ["entries"]
    entries = len({pair for text in made for pair in zip([None] + text, text + [None])}) + 5001
    assert sum(path.stat().st_size for path in root.joinpath(Path(folder).name).rglob("*.parquet")) < 24 * entries
