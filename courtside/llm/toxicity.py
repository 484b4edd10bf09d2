"""Toxicity scores of whole texts, from a recurrent network over windows of words.

Windows of WINDOW words overlap by half, so that no phrase is cut in all of them.
The network scores every window of a text, and the most toxic one gives the text's score.

Labels are known for texts, not for windows.  At first a random window stands for its
text, so that only what toxic texts share is learnt.  Later it is the window that
scores highest: a toxic text has at least one toxic window, and a clean text has
none.  Training sees a bounded sample of labelled texts, which one
task holds; scoring covers every window of every text.

A null or empty text has one empty window; its score comes from the intercept alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.term_runs import shards
from courtside.llm.window_network import SHAPES, Weights, WordFeatures, entries, fresh_weights, pack, read, slopes, unpack
from courtside.llm.word_arrays import batch_words

WINDOW, STRIDE = 64, 32
EPOCHS, LEAST_STEPS = 4, 250  # a small sample is read more often
GUESSED = 0.8  # of all epochs, with random windows
SAMPLE = 6_000
KNOWN = 5  # texts that a word, or a run of characters, must occur in to be learnt; others would only be learnt by heart
TEXTS_A_STEP = 64
RATE = 0.01
WINDOWS_AT_ONCE = 512
PART_BYTES = 4_000_000  # of text at once, which bounds the arrays of its words


def lay_windows(places: np.ndarray, ends: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as columns of word numbers, filled up with ``none``, and the text of each."""
    sizes = np.diff(np.append(0, ends))
    counts = 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0)
    text = np.repeat(np.arange(len(ends)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends - sizes)[text] + nth * STRIDE + np.arange(WINDOW)[:, None]
    return np.where(at < ends[text], np.append(places, none)[np.minimum(at, len(places))], none), text


def odds(windows: np.ndarray, entry: np.ndarray, weights: Weights) -> np.ndarray:
    """The log-odds of all windows, a block at a time."""
    blocks = range(0, windows.shape[1], WINDOWS_AT_ONCE)
    return np.concatenate([read(windows[:, at:at + WINDOWS_AT_ONCE], entry, weights)[0] for at in blocks])


def highest(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each text, the number of its window with the highest value."""
    by = np.lexsort((values, text))
    return by[np.append(text[1:] != text[:-1], True)]


def with_entries(windows: np.ndarray, features: WordFeatures, weights: Weights) -> tuple[np.ndarray, np.ndarray, WordFeatures]:
    """The windows with their own words numbered anew, the entries of these words, and their features."""
    none = len(features.word)
    used, local = np.unique(np.append(windows, none), return_inverse=True)  # the last number stays that of no word
    some = features.take(used[:-1])
    return local[:-1].reshape(windows.shape), entries(some, weights), some


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> Weights:
    """Train with Adam on texts in the given order, a few at a time."""
    rng = np.random.default_rng(seed)
    weights = fresh_weights(rng)
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    words = batch_words(texts)
    features = WordFeatures(words.distinct)
    windows, text = lay_windows(words.places, words.ends, len(words.distinct))
    first = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
    sizes = np.diff(np.append(0, words.ends))
    pairs = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(words.distinct) + words.places)
    in_texts = np.bincount(pairs % max(len(words.distinct), 1), minlength=len(words.distinct))
    learnt = {"words": np.bincount(features.word, in_texts, len(weights["words"])) >= KNOWN,
              "chars": np.bincount(features.run, in_texts[features.owner], len(weights["chars"])) >= KNOWN}
    for name, rows in learnt.items():
        weights[name][~rows] = 0
    epochs, step = max(EPOCHS, -(-LEAST_STEPS * TEXTS_A_STEP // len(texts))), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), TEXTS_A_STEP):
            chosen = order[at:at + TEXTS_A_STEP]
            columns = np.concatenate([np.arange(first[k], first[k + 1]) for k in chosen])
            values = odds(*with_entries(windows[:, columns], features, weights)[:2], weights)
            if epoch < epochs * GUESSED:  # the network can't tell windows apart yet
                values = rng.random(len(values))
            best = columns[highest(values, np.repeat(np.arange(len(chosen)), np.diff(first)[chosen]))]
            local, _, some = with_entries(windows[:, best], features, weights)
            found = slopes(local, some, labels[chosen], weights)
            step += 1
            rate = RATE * min(1.0, 2 * (1 - epoch / epochs)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, rows in learnt.items():
                found[name][~rows] = 0
            for name, slope in found.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return weights


def score_texts(texts: pa.Array, weights: Weights) -> np.ndarray:
    """The probability that each text is toxic."""
    words = batch_words(texts)
    entry = entries(WordFeatures(words.distinct), weights)
    windows, text = lay_windows(words.places, words.ends, len(words.distinct))
    values = odds(windows, entry, weights)
    return 1 / (1 + np.exp(-values[highest(values, text)].astype(np.float64)))


def train(labelled: DataFrame, id_column: str, text_column: str, label_column: str) -> bytes:
    """Fit on all given rows with a label; give a bounded number, such as SAMPLE (see ``quality_model.sample_labels``).

    Rows are taken in the order of their ids' hashes, so that reruns agree.  Without rows all scores are one half.
    """

    def learn(batches):
        batches = list(batches)
        if sum(batch.num_rows for batch in batches):
            table = pa.Table.from_batches(batches).sort_by([("turn", "ascending"), ("text", "ascending"), ("label", "ascending")])
            texts = table["text"].cast(pa.large_string()).combine_chunks()
            yield pa.RecordBatch.from_pydict({"weights": [pack(fit(texts, table["label"].to_numpy()))]})

    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.xxhash64(id_column).alias("turn"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label"))
    found = rows.repartition(1).mapInArrow(learn, "weights binary").collect()
    return bytes(found[0].weights) if found else bytes(4 * sum(int(np.prod(shape)) for shape in SHAPES.values()))


def score(text: Column, weights: bytes) -> Column:
    """The probability that each text is toxic."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        learnt = unpack(weights)
        found = [score_texts(texts.slice(start, end - start), learnt) for start, end in shards(texts, PART_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return scores(text)
