"""The words of a batch of texts as arrays: distinct words, and where they stand."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


TEXTS_AT_ONCE = 1_000


def slices(texts: pa.Array, rows: int = TEXTS_AT_ONCE) -> list[pa.Array]:
    """A batch in parts of so many texts, one at least, which bound the memory that arrays of its words take."""
    return [texts.slice(at, rows) for at in range(0, max(len(texts), 1), rows)]


@dataclass
class BatchWords:
    distinct: pa.LargeStringArray
    places: np.ndarray  # for each word of the batch, its number among the distinct ones
    ends: np.ndarray    # for each text, the number of words up to its end


def batch_words(texts: pa.Array, lower: bool = False) -> BatchWords:
    """Cut texts (null: empty) at ASCII white space; ``lower`` turns A-Z into a-z first."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    there = pc.not_equal(flat, "")
    ends = np.cumsum(np.append(0, there.to_numpy(zero_copy_only=False)))[np.cumsum(pc.list_value_length(lists).to_numpy())]
    words = flat.filter(there)
    # Arrow's ascii_lower garbles a slice of texts that was cast, so it gets the new array of words.
    coded = (pc.ascii_lower(words) if lower else words).dictionary_encode()
    return BatchWords(coded.dictionary, coded.indices.to_numpy().astype(np.int64), ends)
