"""A quality classifier: logistic regression on hashed word n-grams.

Features are single words and pairs, once as written and once by their shape
(runs of letters and digits shortened, a repeated word marked), so that layout
and punctuation count even where words are new.  Each is hashed to one of
2^BITS weights.  A score is the sparse dot product of counts and weights.

Training follows the regularised leader, one labelled text after another, on at
most about ``sample`` labelled texts, chosen by a hash of their id: enough to
settle the weights, and one task holds them.  Scoring covers every text.

A null or empty text has no features; its score comes from the intercept alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_arrays import batch_words, slices

BITS = 18
SAMPLE = 10_000
EPOCHS = 3
# Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.1, 1.0, 0.01, 0.1

SHAPES = ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0"))
MIX = np.uint64(0x9E3779B97F4A7C15)
SAME = np.uint64(0x5851F42D4C957F2D)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:-1] * MIX ^ hashes[1:]) * MIX


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, four for each word, and where each text's features end.

    The last pair of a text reaches into the next one; it is set to the word alone.
    """
    words = batch_words(texts)
    place, distinct, ends = words.places, words.distinct, words.ends
    shape = distinct
    for pattern, letter in SHAPES:
        shape = pc.replace_substring_regex(shape, pattern, letter)
    word, shape = (pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False)[place] for x in (distinct, shape))
    if not len(place):
        return np.zeros(0, np.int64), ends * 4
    same = np.append(False, place[1:] == place[:-1])
    shape = np.where(same, SAME, shape)
    last = np.zeros(len(place), bool)
    last[ends[ends > 0] - 1] = True
    each = [word * MIX, shape * MIX + SAME]
    each += [np.where(last, own, np.append(_pairs(h), own[-1])) for h, own in ((word, each[0]), (shape + SAME, each[1]))]
    return (np.stack(each, axis=1).ravel() >> np.uint64(64 - BITS)).astype(np.int64), ends * 4


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after EPOCHS passes; the last one is the intercept."""
    rows = []
    for part in slices(texts):
        numbers, ends = features(part)
        for start, end in zip(np.append(0, ends[:-1]), ends):
            found, counts = np.unique(numbers[start:end], return_counts=True)
            values = np.append(counts / np.sqrt(max(end - start, 1)), 1.0)
            rows.append((np.append(found, 2 ** BITS).astype(np.int32), values.astype(np.float32)))
    pull, squares = np.zeros(2 ** BITS + 1), np.zeros(2 ** BITS + 1)

    def weights(at):
        size = np.maximum(np.abs(pull[at]) - L1, 0)
        return -np.sign(pull[at]) * size / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for (at, value), label in zip(rows, labels):
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            grown = squares[at] + slope ** 2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = grown
    return weights(slice(None))


def train(labelled: DataFrame, id_column: str, text_column: str, label_column: str) -> np.ndarray:
    """Fit on all given rows with a label, in the order of their ids' hashes; give a bounded number (see ``sample_labels``)."""

    def learn(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("turn", "ascending"), ("text", "ascending")]).combine_chunks()
        weights = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()]})

    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.xxhash64(id_column).alias("turn"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.col(label_column).cast("double").alias("label"))
    found = rows.repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0].weights, "<f4") if found else np.zeros(2 ** BITS + 1, "<f4")


def sample_labels(labels: DataFrame, id_column: str, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` rows of a table of labels, by a hash of the id; all, if there are fewer."""
    share = min(1.0, sample / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) < int(share * 1_000_003))


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability that each text has label 1."""

    def score_part(texts: pa.Array) -> pa.Array:
        numbers, ends = features(texts)
        sums = np.append(0, np.cumsum(weights[numbers], dtype=np.float64))
        sizes = np.diff(np.append(0, ends))
        dots = (sums[ends] - sums[ends - sizes]) / np.sqrt(np.maximum(sizes, 1)) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(dots, -35, 35))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score_part(part) for part in slices(texts)])

    return scores(text)
