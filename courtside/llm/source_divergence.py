"""How far the sources of each language differ in their words.

Terms are counted per language and source from sorted word pointers (see
``term_runs``).  Each language keeps the terms found in at least ``least`` of its
documents.  A source's share of a term is smoothed and counted in billionths, so
that all sums are exact whatever their order.

Two sources differ by the sum of the differences of their shares over all kept
terms.  Every task turns its terms into rows of a matrix with a column for each
source and adds up the differences of all pairs of columns; only those sums are
shuffled.  Group sizes are sent to all tasks: the result holds their square.

A null text, language or source counts as an empty one.  A group without terms
has the smallest share of each; a language without kept terms has distances of 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.term_runs import count_terms, shards

LEAST = 30
TOP = 50
ADDED = 5        # occurrences added to each term
CELLS = 2_000_000  # of a matrix at once


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``times``) and documents (``texts``) of each term by ``lang`` and ``source``."""

    def count(batches):
        for batch in batches:
            for start, end in shards(batch["text"]):
                part = batch.slice(start, end - start)
                lang, source = (part[name].dictionary_encode() for name in ("lang", "source"))
                code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                codes, groups = np.unique(code, return_inverse=True)
                group, term, times, texts = count_terms(part["text"], groups)
                langs, sources = np.divmod(codes[group], len(source.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources)), term.cast(pa.string()), pa.array(times), pa.array(texts)],
                    ["lang", "source", "term", "times", "texts"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, times long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("texts").alias("texts"))


def shares(times: np.ndarray, words: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (times + ADDED) / (words + ADDED * terms)), by long division, as the product may exceed 64 bits."""
    rest, whole = times + ADDED, words + ADDED * terms
    found = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        found = found * 1000 + digits
    return found + 1


def distances(by_term: DataFrame, sizes: dict[str, tuple[list[str], list[int], int]]) -> DataFrame:
    """Sums over terms of the differences between the shares of two sources, once for each pair.

    ``by_term`` has one row per ``lang`` and term with ``counts``, an array of source and times; ``sizes`` gives the
    sources of each language, their words and the number of kept terms.
    """
    sizes = by_term.sparkSession.sparkContext.broadcast(sizes)

    def add_up(batches):
        totals = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, words, terms = sizes.value[lang]
                total = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                rows = batch["counts"].filter(pc.equal(langs.indices, code))
                for at in range(0, len(rows), step := max(CELLS // len(names), 1)):
                    part = rows.slice(at, step)
                    flat = part.flatten()
                    column = pc.index_in(flat.field("source"), pa.array(names, pa.string())).to_numpy()
                    times = np.zeros((len(names), len(part)), np.int64)
                    times[column, np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())] = flat.field("times").to_numpy()
                    share = shares(times, np.array(words, np.int64)[:, None], terms)
                    for k in range(len(names) - 1):
                        total[k, k + 1:] += np.abs(share[k + 1:] - share[k]).sum(axis=1)
        for lang, total in totals.items():
            names = pa.array(sizes.value[lang][0], pa.string())
            a, b = np.triu_indices(len(names), 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])],
                                             ["lang", "source", "item", "value"])

    return by_term.mapInArrow(add_up, "lang string, source string, item string, value long")


def divergence(docs: DataFrame, folder: str, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Return lang, source, part, item, value and rank; counts are kept in ``folder``, which all executors must reach.

    Part ``pair`` ranks the other sources of the language by their distance; part ``term`` has the ``top`` terms whose
    share exceeds the language's most.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    term_counts(docs).write.parquet(f"{folder}/terms")
    counted = docs.sparkSession.read.parquet(f"{folder}/terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("times").alias("of_lang"), F.sum("texts").alias("texts")).where(F.col("texts") >= least)
    counts = counted.drop("texts").join(kept.drop("texts"), ["lang", "term"]).checkpoint()

    groups = docs.select("lang", "source").distinct()
    words = counts.groupBy("lang", "source").agg(F.sum("times").alias("words"))
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("times").alias("lang_words"))
    groups = groups.join(words, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0).checkpoint()
    sizes = {}
    for row in groups.orderBy("lang", "source").collect():
        names, totals, _ = sizes.setdefault(row.lang, ([], [], row.terms))
        names.append(row.source)
        totals.append(row.words)

    by_term = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "times")).alias("counts"))
    found = distances(by_term, sizes)
    none = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = found.unionByName(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = pairs.unionByName(none.withColumn("value", F.lit(0).cast("long"))).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    share = "1 + cast(1000000000 as decimal(10, 0)) * ({} + " + f"{ADDED}) div ({{}} + {ADDED} * terms)"
    above = F.expr(share.format("times", "words")) - F.expr(share.format("of_lang", "lang_words"))
    above = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [pairs.withColumn("rank", F.row_number().over(ranked)).withColumn("part", F.lit("pair")),
             above.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
