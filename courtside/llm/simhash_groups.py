"""Groups of near-copies: 64-bit SimHash fingerprints that differ in a few bits.

Two fingerprints within d bits of each other have a value between them, within
half of d (rounded down) of one and half of d (rounded up) of the other.  So
every fingerprint gives all values in such a ball, and fingerprints that give
the same value are candidates, which are then compared.

At d = 3, two of the three bits lie in the same half of the fingerprint.  Balls
therefore only need pairs of changed bits within one half, and such a pair leaves
the other half as it is: rows are shuffled by that other half, and most of a ball
is spelled out after the shuffle, and only where two fingerprints have met.

An empty text has fingerprint zero.  Words are runs between ASCII white space;
A-Z are lowered.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.components import components

SEED = 42
HASHES_AT_ONCE = 1 << 16
LOW_HALF = 0xFFFFFFFF


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[k:k + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of word shingles: XXH64 per shingle, repeats included; a bit is set if it is in over half of them."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py(), shingle) for x in texts], pa.int64())

    return prints(text)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints (column ``print``, distinct) within ``distance`` bits, 0 to 3.

    Fingerprints that meet in a value are linked to the smallest of those in the
    inner half of their ball, not each to each, so links stay few in large groups;
    every pair within the distance is joined by a chain of such links.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the distance must be 0 to 3 bits")
    inner, outer = distance // 2, (distance + 1) // 2

    # side: the half that stays to be changed; other: the value of the other half, with at most one changed bit.
    halves = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), mine.alias("mine"), other.alias("other")) for side, mine, other in (
        (0, F.col("print").bitwiseAND(LOW_HALF), F.shiftrightunsigned("print", 32)),
        (1, F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(LOW_HALF))))))
    steps = [0] + [1 << k for k in range(32)] * (inner > 0)
    rows = prints.select("print", halves.alias("half")).select(
        "print", "half.*", F.explode(F.array(*(F.lit(s).cast("long") for s in steps))).alias("step"))
    rows = rows.select("print", "side", "mine", F.col("other").bitwiseXOR(F.col("step")).alias("other"),
                       (F.col("step") != 0).cast("int").alias("changed"))

    met = Window.partitionBy("side", "other")
    rows = rows.withColumn("first", F.min("print").over(met)).withColumn("last", F.max("print").over(met)).where("first <> last")

    # The ball in the half that is left: up to ``outer`` changed bits, none where the other half has one.
    masks = [(0, 0)] + [(1, 1 << k) for k in range(32)] * (outer > 0)
    masks += [(2, 1 << j | 1 << k) for j in range(32) for k in range(j)] * (outer > 1)
    ball = F.array(*(F.struct(F.lit(n).alias("bits"), F.lit(m).cast("long").alias("mask")) for n, m in masks))
    rows = rows.withColumn("turn", F.explode(F.when(F.col("changed") == 0, ball).otherwise(F.slice(ball, 1, 1))))
    rows = rows.select("print", "side", "other", F.col("mine").bitwiseXOR(F.col("turn.mask")).alias("value"),
                       (F.col("changed") + F.col("turn.bits")).alias("bits"))

    same = Window.partitionBy("side", "other", "value")
    hub = F.min(F.when(F.col("bits") <= inner, F.col("print"))).over(same)
    links = rows.withColumn("hub", hub).where("hub <> print").select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_groups(docs: DataFrame, shingle: int, distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id``, the smallest id of the document's group, itself included.

    Documents belong together if a chain of fingerprints within ``distance`` bits
    joins them.  An id may be null; it is never the smallest unless all are.
    """
    prints = docs.select(id_column, fingerprint(F.col(text_column), shingle).alias("print")).checkpoint()
    firsts = prints.groupBy("print").agg(F.min(id_column).alias("first_id")).checkpoint()
    roots = components(near_links(firsts.select("print"), distance)).checkpoint()
    # Few fingerprints have a near neighbour; the others are groups of their own.
    joined = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owner = joined.select("print", "root").join(groups, "root").select("print", "component_id")
    return prints.join(owner, "print").select(id_column, F.col("print").alias("fingerprint"), "component_id")
