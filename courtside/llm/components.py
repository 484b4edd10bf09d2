"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node that can be reached, for every node of ``a``-``b`` links.

    Links are drawn to ever smaller neighbours until each node hangs on its root:
    a large step joins a node's larger neighbours to its smallest one, a small step
    does the same with its smaller neighbours.  The links never grow in number.
    Each round is written to the checkpoint folder, so that a lost executor does
    not start it anew.  The minima are combined before each shuffle, and the joins
    back let Spark split a node with very many links.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = small.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
