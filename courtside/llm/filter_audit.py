"""What each filter of a chain removes, for every order of the chain.

Each document becomes a truth table of 32 bits: bit S is set if the document
survives the filters of subset S.  Counting the documents with each bit set
gives the survivors of all 32 subsets at once, and every figure of every order
is a difference of two such counts.  The counts are made in numpy with
carry-save adders, for each part and label, and Spark sums them.

A document that fails no filter survives all subsets.  Texts compare as a whole,
by their SHA-256, so that copies count table-wide wherever they lie.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSETS = 32
BITS = np.arange(SUBSETS, dtype=np.uint32)
# For each set of failed filters, as bits, the word of the subsets that it survives.
SURVIVAL = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set.

    A carry-save adder turns three words of one weight into a word of that weight
    and a carry of twice the weight, for all 32 positions at once.  At most two words of
    each weight are left to be counted bit by bit.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:3 * third].reshape(3, third)
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.append(half ^ c, words[3 * third:])
        counts += weight * (words[:, None] >> BITS & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def with_later_copies(docs: DataFrame, id_column: str, digest_column: str) -> DataFrame:
    """Add ``later_copy``: whether a row with a smaller id has the same digest.

    A null id counts as larger than any other.  The smallest id of each digest is found
    with partial sums and joined back by id, so that no task gathers a large group of copies.
    """
    first = docs.groupBy(F.col(digest_column).alias("first_digest")).agg(F.min(id_column).alias("first_id"), F.lit(False).alias("later"))
    same = F.col(id_column).eqNullSafe(F.col("first_id")) & (F.col(digest_column) == F.col("first_digest"))
    return docs.join(first, same, "left").select(*docs.columns, F.coalesce("later", F.lit(True)).alias("later_copy"))


def survivors(docs: DataFrame, part: str, failures: list[str], labels: list[str]) -> DataFrame:
    """For each part, the survivors of every subset of up to five filters.

    ``failures`` and ``labels`` are boolean columns, in which null is false.  Returns the part, ``all``
    and one column for each label: arrays with the number of survivors, which subsets index by their bits.
    """
    if len(failures) > 5:
        raise ValueError("a word of 32 bits has room for five filters")
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * 2 ** k for k, name in enumerate(failures)), F.lit(0))
    groups = ["all", *labels]

    def count(batches):
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            place, words = parts.indices.to_numpy(), SURVIVAL[batch["failed"].to_numpy()]
            chosen = [np.ones(len(words), bool), *(batch[f"label_{k}"].to_numpy(zero_copy_only=False) for k in range(len(labels)))]
            found = [[position_counts(words[(place == at) & mask]) for at in range(len(parts.dictionary))] for mask in chosen]
            yield pa.RecordBatch.from_arrays([parts.dictionary, *(pa.array(counts, pa.list_(pa.int64())) for counts in found)],
                                             ["part", *(f"count_{k}" for k in range(len(groups)))])

    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"),
                       *(F.coalesce(name, F.lit(False)).alias(f"label_{k}") for k, name in enumerate(labels)))
    counted = rows.mapInArrow(count, "part string, " + ", ".join(f"count_{k} array<long>" for k in range(len(groups))))
    return counted.groupBy(F.col("part").alias(part)).agg(*(
        F.array(*(F.sum(F.get(f"count_{k}", F.lit(subset))) for subset in range(2 ** len(failures)))).alias(name)
        for k, name in enumerate(groups)))


def chain_figures(counts: DataFrame, part: str, names: str, labels: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``survivors``.

    ``names`` has one letter for each filter.  ``kept`` and ``removed`` count documents at the step, ``redundant``
    those that fail its filter but went earlier, ``unique_fails`` those that fail no other filter, ``<label>_lost`` the
    labelled ones removed here.  ``shapley`` adds up what the filter removes in all orders.
    """
    everything = 2 ** len(names) - 1
    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    rows = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))

    def bits(letters: Column) -> Column:
        return sum((F.when(letters.contains(F.lit(name)), 2 ** k).otherwise(0) for k, name in enumerate(names)), F.lit(0))

    rows = rows.withColumns({"filter": F.substring("filter_order", F.col("step"), F.lit(1)),
                             "before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))})
    rows = rows.withColumn("bit", bits(F.col("filter")))

    def lost(group: str, before: Column | int) -> Column:
        before = F.lit(before) if isinstance(before, int) else before
        return F.get(group, before) - F.get(group, before + F.col("bit"))

    removed = lost("all", F.col("before"))
    rows = rows.select(part, "filter_order", "step", "filter", F.get("all", F.col("before") + F.col("bit")).alias("kept"), removed.alias("removed"),
                       (lost("all", 0) - removed).alias("redundant"), lost("all", everything - F.col("bit")).alias("unique_fails"),
                       *(lost(label, F.col("before")).alias(f"{label}_lost") for label in labels))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy(part, "filter"))).drop("filter")
