"""A recurrent network that reads windows of words in both directions.

A word enters as two vectors: one looked up by the word, one the mean of those of its
runs of three and of five characters, so that new forms of known words count too.
Gated recurrent units read the window forwards and backwards, attention pools their
states, and a linear output gives the log-odds of the label.

Everything is numpy.  Both directions run as one stack, the second on reversed words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS, CHAR_BITS = 15, 15
WIDTH = 12     # of each of the two vectors of a word
HIDDEN = 8     # of the state in each direction
RUNS = (3, 5)
WORDS_AT_ONCE = 20_000
PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”‘’…-–—*_"

SHAPES = {
    "words": (2 ** WORD_BITS, WIDTH), "chars": (2 ** CHAR_BITS, WIDTH),
    "enter": (2 * WIDTH, 6 * HIDDEN), "bias": (6 * HIDDEN,), "turn": (2, HIDDEN, 3 * HIDDEN),
    "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "base": (1,),
}
Weights = dict[str, np.ndarray]


def fresh_weights(rng: np.random.Generator) -> Weights:
    scale = {"words": 0.1, "chars": 0.3, "enter": 0.3, "turn": 0.25, "attend": 0.1, "out": 0.3}
    return {name: (rng.standard_normal(shape) * scale.get(name, 0)).astype(np.float32) for name, shape in SHAPES.items()}


def pack(weights: Weights) -> bytes:
    return b"".join(weights[name].astype("<f4").tobytes() for name in SHAPES)


def unpack(data: bytes) -> Weights:
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    parts = np.split(np.frombuffer(data, "<f4"), ends[:-1])
    return {name: part.reshape(shape) for part, (name, shape) in zip(parts, SHAPES.items())}


class WordFeatures:
    """Rows of the two tables for each word: one of ``words``, and those of its character runs in ``chars``."""

    def __init__(self, words: pa.Array):
        words = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), PUNCTUATION)
        self.word = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        marked = pc.binary_join_element_wise("^", words, "$", "")
        lengths = pc.utf8_length(marked).to_numpy().astype(np.int64)
        chars = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.repeat(np.cumsum(lengths), lengths)
        owner, places = np.repeat(np.arange(len(words)), lengths), np.arange(len(chars))
        owners, runs = [], []
        code = chars
        for length in range(2, max(RUNS) + 1):
            code = code[:max(len(chars) - length + 1, 0)] * np.uint64(0x9E3779B97F4A7C15) ^ chars[length - 1:]
            if length in RUNS:
                whole = places[:len(code)] + length <= ends[:len(code)]
                owners.append(owner[:len(code)][whole])
                runs.append((code[whole] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - CHAR_BITS)).astype(np.int64))
        owners, runs = np.concatenate(owners), np.concatenate(runs)
        by = np.argsort(owners, kind="stable")
        self.owner, self.run = owners[by], runs[by]
        self.n_runs = np.bincount(self.owner, minlength=len(words))
        self.ends = np.append(0, np.cumsum(self.n_runs))

    def take(self, at: np.ndarray) -> WordFeatures:
        """The same for some of the words."""
        some = object.__new__(WordFeatures)
        some.word, some.n_runs = self.word[at], self.n_runs[at]
        some.ends = np.append(0, np.cumsum(some.n_runs))
        some.owner = np.repeat(np.arange(len(at)), some.n_runs)
        some.run = self.run[np.arange(some.ends[-1]) + (self.ends[at] - some.ends[:-1])[some.owner]]
        return some

    def vectors(self, weights: Weights) -> np.ndarray:
        chars = np.zeros((len(self.word), WIDTH), np.float32)
        some = self.n_runs > 0  # two characters, the marks, stand for a word of punctuation only
        for at in range(0, len(self.word), WORDS_AT_ONCE):
            part = slice(at, at + WORDS_AT_ONCE)
            starts = self.ends[:-1][part][some[part]]
            if len(starts):
                end = self.ends[min(at + WORDS_AT_ONCE, len(self.word))]
                chars[part][some[part]] = np.add.reduceat(weights["chars"][self.run[starts[0]:end]], starts - starts[0])
        return np.hstack([weights["words"][self.word], chars / np.maximum(self.n_runs, 1)[:, None].astype(np.float32)])


def entries(features: WordFeatures, weights: Weights) -> np.ndarray:
    """What each word adds to the gates of both directions; a last row of zeros stands for no word."""
    found = features.vectors(weights) @ weights["enter"] + weights["bias"]
    return np.vstack([found, np.zeros((1, found.shape[1]), np.float32)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def read(windows: np.ndarray, entry: np.ndarray, weights: Weights, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each window, the states at its words, and how much attention each got.

    ``windows`` has a row of word numbers for each place and a column for each window; places past its
    end hold the number of the last entry.  ``trace`` gets what ``learn`` needs.
    """
    length, count = windows.shape
    none = len(entry) - 1
    sides = entry.reshape(len(entry), 2, 3 * HIDDEN)
    both = np.stack([windows, windows[::-1]])
    there = (both != none).astype(np.float32)[..., None]
    state = np.zeros((2, count, HIDDEN), np.float32)
    states = np.empty((length, 2, count, HIDDEN), np.float32)
    for t in range(length):
        given = np.stack([sides[both[0, t], 0], sides[both[1, t], 1]])
        turned = state @ weights["turn"]
        gates = sigmoid(given[..., :2 * HIDDEN] + turned[..., :2 * HIDDEN])
        reset, keep = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(given[..., 2 * HIDDEN:] + reset * turned[..., 2 * HIDDEN:])
        after = (new + keep * (state - new)) * there[:, t]
        if trace is not None:
            trace.append((state, turned[..., 2 * HIDDEN:], reset, keep, new, there[:, t]))
        state = states[t] = after
    read_words = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    pull = np.where(windows != none, read_words @ weights["attend"], np.float32(-1e9))
    attention = np.exp(pull - pull.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, read_words)
    return pooled @ weights["out"] + weights["base"], read_words, attention


def slopes(windows: np.ndarray, features: WordFeatures, labels: np.ndarray, weights: Weights) -> Weights:
    """Derivatives of the mean cross-entropy of the windows' labels by all weights."""
    trace = []
    odds, states, attention = read(windows, entries(features, weights), weights, trace)
    length, count = windows.shape
    slope = ((1 / (1 + np.exp(-odds)) - labels) / count).astype(np.float32)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    found = {"out": slope @ pooled, "base": slope.sum(keepdims=True)}
    to_pooled = slope[:, None] * weights["out"]
    of_pull = attention * np.einsum("tbh,bh->tb", states - pooled, to_pooled)
    found["attend"] = np.einsum("tb,tbh->h", of_pull, states)
    to_states = attention[..., None] * to_pooled + of_pull[..., None] * weights["attend"]

    of_entry = np.zeros((len(features.word) + 1, 2, 3 * HIDDEN), np.float32)
    found["turn"] = np.zeros_like(weights["turn"])
    back = weights["turn"].transpose(0, 2, 1)
    of_state = np.zeros((2, count, HIDDEN), np.float32)
    for t in range(length - 1, -1, -1):
        state, turned, reset, keep, new, there = trace[t]
        of_state = (of_state + np.stack([to_states[t, :, :HIDDEN], to_states[length - 1 - t, :, HIDDEN:]])) * there
        of_new = of_state * (1 - keep) * (1 - new ** 2)
        of_gates = np.concatenate([of_new * turned * reset * (1 - reset), of_state * (state - new) * keep * (1 - keep)], axis=2)
        of_turned = np.concatenate([of_gates, of_new * reset], axis=2)
        found["turn"] += state.transpose(0, 2, 1) @ of_turned
        of_state = of_state * keep + of_turned @ back
        given = np.concatenate([of_gates, of_new], axis=2)
        np.add.at(of_entry[:, 0], windows[t], given[0])
        np.add.at(of_entry[:, 1], windows[length - 1 - t], given[1])

    of_entry = of_entry[:-1].reshape(-1, 6 * HIDDEN)
    found["enter"], found["bias"] = features.vectors(weights).T @ of_entry, of_entry.sum(axis=0)
    of_vectors = of_entry @ weights["enter"].T
    found["words"], found["chars"] = np.zeros_like(weights["words"]), np.zeros_like(weights["chars"])
    np.add.at(found["words"], features.word, of_vectors[:, :WIDTH])
    of_runs = of_vectors[:, WIDTH:] / np.maximum(features.n_runs, 1)[:, None]
    np.add.at(found["chars"], features.run, of_runs[features.owner].astype(np.float32))
    return found
