"""Vector search, near-copies, shards and the source mix against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import curve_shards, impact_search, simhash_groups, source_mix
from courtside.llm.components import components
from courtside.llm.words import word_count
from tests.llm.rows import documents, texts, words


@pytest.mark.parametrize("block", [40, 10_000])
def test_top_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(3)
    made = rng.normal(size=(300, 8)).round(2)
    made[50:90] = made[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(900, None), (910, [1.0, None]), (920, [float("nan")] * 8), (930, [float("inf")] * 8), (940, []), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, impact_search.top_k(table, F.col("vec_id") % 10 == 0, 5, 1024).collect()))
    ids, whole = np.array([*range(300), 940]), np.vstack([np.floor(made * 1024), np.zeros(8)]).astype(int)
    want = []
    for q in range(0, 301, 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        want += [(int(ids[q]), n, int(ids[k]), int(scores[k])) for n, k in enumerate(best, 1)]
    assert found == sorted(want)


def test_equal_vectors_spread_over_all_blocks(spark):
    table = spark.range(4000).select(F.expr("id div 2").alias("vec_id"), F.array(F.lit(1), F.lit(2)).alias("vector")).repartition(3)
    sizes = [r["count"] for r in impact_search.in_blocks(table, 8).groupBy("block").count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 510


def test_top_vectors_without_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert impact_search.top_k(table, F.lit(True), 5, 1024).collect() == []


def reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (205, 201), (201, 203)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    links = [x for x in links if x[0] != x[1]]
    assert found == reachable({n for x in links for n in x}, links)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_fingerprints_in_reach(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(3):
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in rng.sample(sorted(prints), 25)}
    prints = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    links = simhash_groups.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), distance).collect()
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance]
    assert reachable(prints, [tuple(x) for x in links]) == reachable(prints, near)
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance for a, b in links)


def test_groups_of_near_copies(spark):
    found = {r.doc_id: r for r in simhash_groups.near_groups(documents(spark), 3, 3).collect()}
    made = texts()
    assert len(found) == len(made)
    prints = {i: simhash_groups.fingerprint_of(t, 3) for i, t in enumerate(made)}
    near = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= 3]
    root = reachable(prints, near)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (prints[i], root[i]) for i in prints}
    assert simhash_groups.near_groups(documents(spark).where("doc_id < 0"), 3, 3).collect() == []


def test_shards_are_even_and_compact(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "c", None]), rng.randint(1, 1000)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n_chars long")
    placed = curve_shards.shard_rows(table, "doc_id", ["source", "n_chars"], 7, {"n_chars": F.col("n_chars")}).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 3000 and set(map(len, slots.values())) <= {3000 // 7, 3000 // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A range of lengths misses some shards, as each covers a small box.
    assert len({r.shard for r in placed if r.n_chars < 60}) < 7
    assert curve_shards.shard_rows(table.where("doc_id < 0"), "doc_id", ["source", "n_chars"], 7, {}).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    side = 2 ** curve_shards.BITS
    cells = spark.range(side ** 2).select((F.col("id") % side).cast("int").alias("x"), (F.col("id") / side).cast("int").alias("y"))
    cells = cells.select("x", "y", F.col("x").alias("a"), F.col("y").alias("b"))
    path = [r[:2] for r in curve_shards.curve_index(cells, ["a", "b"]).orderBy("curve").select("x", "y").collect()]
    assert all(abs(x1 - x2) + abs(y1 - y2) == 1 for (x1, y1), (x2, y2) in zip(path, path[1:]))


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark)
    mixed = source_mix.mix(docs, word_count(F.col("text")), (5, 2, 1), 1.5)
    rows = mixed.select("doc.doc_id", "doc.source", mixed["size"].alias("n"), "source_size", "target", "copies").collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        assert r.n == len(words(texts()[r.doc_id])) and 0 <= r.copies <= 2
        sizes[r.source] += r.n
        taken[r.source] += r.n * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.n)
    assert len(rows) == len(texts()) and all(r.source_size == sizes[r.source] for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] and abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    again = source_mix.mix(docs, word_count(F.col("text")), (5, 2, 1), 1.5).select("doc.doc_id", "copies")
    assert dict(again.collect()) == {r.doc_id: r.copies for r in rows}


def test_favoured_documents_come_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    favour = F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)
    mixed = source_mix.mix(docs, word_count(F.col("text")), (1,), 0.4, favour=favour)
    taken = Counter(r.doc_id % 2 for r in mixed.where("copies > 0").select("doc.doc_id").collect())
    assert sum(taken.values()) == pytest.approx(1600, abs=1) and 2.6 < taken[0] / taken[1] < 3.4
    assert source_mix.mix(docs.where("doc_id < 0"), word_count(F.col("text")), (1,), 0.4).collect() == []
