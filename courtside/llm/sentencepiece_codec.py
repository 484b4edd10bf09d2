"""SentencePiece ids of whole texts, and the texts that ids stand for.

Pieces never cross a word boundary, so every few thousand texts become a table of
their distinct marked words: every one is segmented once, and its ids are joined back
by position.  The ids equal those that the library gives for the whole text.

A null or empty text has no ids but the end id; null ids decode to an empty text.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.piece_merges import marked_words, merges, processor
from courtside.llm.word_arrays import slices

TEXTS_AT_ONCE = 4_000


def encode_batch(model: bytes, texts: pa.Array, end: bool) -> pa.Array:
    words = marked_words(texts)
    joined = merges(model).ids(words.distinct).take(pa.array(words.positions))
    ids = joined.flatten().to_numpy()
    ends = joined.offsets.to_numpy()[np.append(0, words.ends)]
    ends = ends - ends[0]
    if end:
        ids = np.insert(ids, ends[1:], processor(model).eos_id())
        ends = ends + np.arange(len(ends))
    return pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))


def encode(text: Column, model_file: str, end: bool = True) -> Column:
    """Token ids of ``text`` under a byte-pair model with byte fallback, with the end id unless ``end`` is false."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([encode_batch(model, part, end) for part in slices(texts, TEXTS_AT_ONCE)])

    # Spark may run a deterministic function once for each use of its result; this one is costly.
    return ids.asNondeterministic()(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each list of token ids, as the library's ``decode`` gives it."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        sp, ends = processor(model), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()).tolist()
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        return pa.array([sp.decode(flat[start:end].tolist()) for start, end in zip([0, *ends], ends)], pa.string())

    return texts(ids)
