"""Exact top-k search by inner product on an impact-ordered index.

Vectors are dealt into blocks.  In a block, each dimension's values are quantised
to LEVELS levels, and the vectors of a level are one posting segment.  A query
takes the segments in descending order of what they add to a score at most, and
adds to each vector what it adds at least.  At any moment no true score lies more
than a known slack above the sum so far; vectors that cannot reach the k-th best
sum any more are out by proof.  Once few are left, they are scored exactly.

Vectors that are null or hold a null, NaN or infinite component take no part,
nor do rows without an id.  A shorter vector counts as zero where it has no
component.  If the id of a query repeats, its smallest vector is the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024
LEVELS = 16
FEW = 32  # stop once a block has no more than 1/FEW of its vectors left
STEP = 128

FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that takes no part."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class ImpactIndex:
    """Posting segments of one block: for each dimension and level, the vectors and their lowest and highest value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings, self.dimension, low, high = [], [], [], []
        for d, values in enumerate(vectors.T):
            order = np.argsort(values, kind="stable")
            values = values[order]
            level = (values - values[0]) * LEVELS // (values[-1] - values[0] + 1)
            starts = np.flatnonzero(np.append(True, np.diff(level) != 0))
            for start, end in zip(starts, np.append(starts[1:], len(order))):
                self.postings.append(order[start:end])
                self.dimension.append(d)
                low.append(values[start])
                high.append(values[end - 1])
        self.dimension = np.array(self.dimension, np.int64)
        self.low, self.high = np.array(low, np.int64), np.array(high, np.int64)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and exact scores of the k best vectors, ties to smaller ids, without those of id ``own``."""
        factor = query[self.dimension]
        least, most = np.sort([factor * self.low, factor * self.high], axis=0)
        floor = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dimension, least)
        gain, most = least - floor[self.dimension], most - floor[self.dimension]
        spread = np.zeros(len(query), np.int64)
        np.maximum.at(spread, self.dimension, most - gain)

        sums = np.zeros(len(self.ids), np.int64)
        sums[self.ids == own] = -2 ** 62
        order = np.argsort(-most, kind="stable")
        possible = np.arange(len(sums))
        for at in range(0, len(order), STEP):
            for segment in order[at:at + STEP]:
                sums[self.postings[segment]] += gain[segment]
            rest = order[at + STEP:]
            ahead = spread.copy()  # what a dimension may still add: a later segment, or more than the least of a past one
            np.maximum.at(ahead, self.dimension[rest], most[rest])
            best = np.partition(sums, -k)[-k] if len(sums) > k else sums.min()
            possible = np.flatnonzero(sums >= best - ahead.sum())
            if len(possible) * FEW <= len(sums):
                break
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return possible[first], scores[first]


def in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Add ``block``, by the place of a row in stored rows, so that equal vectors and ids spread over all blocks."""
    return rows.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score``: for each query its k best other vectors.

    Every query meets every vector, block against block; a task holds one block of each.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), quantised(F.col(vector_column), scale).alias("vector"),
                          is_query.alias("is_query")).where("vec_id is not null and vector is not null").checkpoint()
    queries = rows.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query"))
    size = rows.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"),
                    F.count_if("is_query").alias("queries")).first()
    blocks, query_blocks = size.rows // BLOCK_ROWS + 1, size.queries // BLOCK_QUERIES + 1
    width = size.width

    def for_each(table: DataFrame, other: str, others: int) -> DataFrame:
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(block) and len(asked):
            index = ImpactIndex(block["vec_id"].to_numpy(), matrix(block["vector"], width))
            for own, query in zip(asked["query_id"].to_numpy(), matrix(asked["query"], width)):
                places, scores = index.search(own, query, k)
                found.append((np.full(len(places), own), index.ids[places], scores))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    base = for_each(in_blocks(rows.select("vec_id", "vector"), blocks), "query_block", query_blocks)
    asked = for_each(queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))), "block", blocks)
    keys = ["block", "query_block"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
