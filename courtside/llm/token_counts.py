"""Token counts of whole texts without building the tokens.

The distinct marked words of a batch lie in ragged arrays; each pass merges the
best-ranked pair of every word at once, and what survives is counted.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.piece_merges import marked_words, merges
from courtside.llm.word_arrays import slices

TEXTS_AT_ONCE = 4_000


def count_batch(model: bytes, texts: pa.Array) -> pa.Array:
    words = marked_words(texts)
    counts = merges(model).counts(words.distinct)[words.positions]
    total = np.append(0, np.cumsum(counts))
    return pa.array(np.diff(total[np.append(0, words.ends)]), pa.int64())


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of ``text`` under a byte-pair SentencePiece model, without begin or end ids; 0 for null."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([count_batch(model, part) for part in slices(texts, TEXTS_AT_ONCE)])

    return counts(text)
