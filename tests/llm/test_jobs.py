"""The operators as applied to a folder of tables, against plain Python, and on empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece

import corpus_pipeline
from courtside.llm import jobs, toxicity
from courtside.session import run_folder
from tests.llm.rows import words

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
JOBS = [jobs.encoded_documents, jobs.document_quality, jobs.article_texts, jobs.text_probabilities, jobs.nearest_vectors, jobs.document_shards,
        jobs.quality_scores, jobs.document_tokens, jobs.source_sample, jobs.near_copies, jobs.source_differences, jobs.toxicity_scores,
        jobs.filter_interactions, corpus_pipeline.run]


@pytest.fixture(scope="module")
def folder(tables_dir):
    return tables_dir("odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


@pytest.fixture(scope="module")
def empty(spark, folder):
    """The same tables without rows."""
    at = run_folder(spark, "empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{at}/{name}.parquet")
    return at


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def by_id(table):
    return {r.doc_id: r for r in table.collect()}


def test_token_digests(spark, folder, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL))
    encoded, counted = by_id(jobs.encoded_documents(spark, folder)), by_id(jobs.document_tokens(spark, folder))
    for d in docs:
        text = d.text or ""
        ids = library.encode(text, add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert tuple(encoded[d.doc_id])[1:4] == (len(ids), *digests)
        assert tuple(counted[d.doc_id])[1:4] == (len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096)


def test_clean_texts_of_languages_without_stop_words_stay(spark):
    """Invented words in Cyrillic and Finnish letters, made up for the test."""
    text = " ".join(f"слово{chr(1072 + i % 32)}{chr(1072 + i // 32)}" for i in range(80))
    rows = spark.createDataFrame([(1, text, "ru"), (2, text, None), (3, text, "en"), (4, text + " The", "en-GB")], "doc_id int, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.drop_poor_texts(spark, rows, "").orderBy("doc_id").collect()] == [1, 2, 4]


def test_shards_sizes_and_slots(spark, folder, docs):
    found = jobs.document_shards(spark, folder).collect()
    texts = {d.doc_id: d.text or "" for d in docs}
    slots = defaultdict(list)
    for r in found:
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert len(found) == len(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_reaches_each_target(spark, folder, docs):
    found = by_id(jobs.source_sample(spark, folder))
    taken, target, largest = Counter(), {}, Counter()
    for d in docs:
        r = found[d.doc_id]
        assert r["size"] == len(words(d.text)) and r.taken in (0, r["size"], 2 * r["size"])
        taken[d.source] += r.taken
        target[d.source] = r.target
        largest[d.source] = max(largest[d.source], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_plain_word_scores(spark, folder, docs):
    found = by_id(jobs.text_probabilities(spark, folder))
    tokens = {d.doc_id: [w.translate(LOWER) for w in words(d.text)] + [" "] for d in docs}
    held = {d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 5 == 1 for d in docs}
    counts = Counter(t for d in docs if not held[d.doc_id] for t in tokens[d.doc_id])
    total = sum(counts.values())
    for d in docs:
        r, own = found[d.doc_id], tokens[d.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d.doc_id], len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_source_differences(spark, folder, docs):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for d in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(d.text or "")]
        documents[d.lang or ""].update(set(terms))
        counts[d.lang or "", d.source or ""].update(terms)
    wanted = []
    for lang, of_terms in documents.items():
        kept = [t for t, n in of_terms.items() if n >= 30]
        own = {source: c for (g, source), c in counts.items() if g == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        whole, each = shares(sum(own.values(), Counter())), {source: shares(c) for source, c in own.items()}
        for source, share in each.items():
            pairs = sorted((-sum(abs(share[t] - other[t]) for t in kept), name.encode(), name) for name, other in each.items() if name != source)
            terms = sorted((whole[t] - share[t], t.encode(), t) for t in kept if own[source][t] and share[t] > whole[t])[:50]
            wanted += [(lang, source, part, item, -v, k) for part, found in (("pair", pairs), ("term", terms)) for k, (v, _, item) in enumerate(found, 1)]
    assert sorted(map(tuple, jobs.source_differences(spark, folder).collect())) == sorted(wanted)


def test_filter_figures(spark, folder, docs):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    first = {}
    for d in docs:
        first[d.text or ""] = min(d.doc_id, first.get(d.text or "", d.doc_id))
    rows = Counter()
    for d in docs:
        text, found = d.text or "", words(d.text)
        fails = [len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                 bool(set(text) & set("#$%&*|")), d.doc_id > first[text]]
        label = labels.get(d.doc_id)
        rows[d.lang or "", frozenset(f for f, failed in zip("ABCDE", fails) if failed), bool(label and label.quality == 1), bool(label and label.toxic == 1)] += 1
    found = {tuple(r[:3]): r for r in jobs.filter_interactions(spark, folder).collect()}
    parts = {key[0] for key in rows}
    assert len(found) == 600 * len(parts)
    for part in parts:
        mine = [(*key[1:], n) for key, n in rows.items() if key[0] == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            for k, name in enumerate(order):
                here = [(good, toxic, n) for fails, good, toxic, n in mine if name in fails and fails.isdisjoint(order[:k])]
                removed = sum(n for *_, n in here)
                shapley[name] += removed
                r = found[part, order, k + 1]
                assert tuple(r)[3:9] == (
                    sum(n for fails, *_, n in mine if fails.isdisjoint(order[:k + 1])), removed,
                    sum(n for fails, *_, n in mine if name in fails) - removed, sum(n for fails, *_, n in mine if fails == {name}),
                    sum(n for good, _, n in here if good), sum(n for _, toxic, n in here if toxic))
        assert all(found[part, "ABCDE", k + 1].shapley == shapley[name] for k, name in enumerate("ABCDE"))


def test_toxicity_on_held_out_texts(spark, tables_dir):
    folder = tables_dir("sf0.01")
    scored = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in scored if r.toxic == 1]
    assert sum(caught) > 0.5 * len(caught) and sum(r.predicted for r in scored if r.toxic == 0) <= 0.03 * len(scored)


def test_toxicity_without_labels_and_on_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "... !!", 1), (4, "word " * 1000, 0)], "doc_id long, text string, toxic int")
    for labelled in (rows.limit(0), rows):
        weights = toxicity.train(labelled, "doc_id", "text", "toxic")
        scores = [r[0] for r in rows.select(toxicity.score(rows.text, weights)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
