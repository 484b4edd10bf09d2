"""Mix documents so that each source gives a target number of words.

A source whose target is above its own size gives every document whole copies
first.  The rest is a Pareto sample: a document draws a random number, and its
odds divided by the odds of its inclusion rank it within its source.  The best
ranked are taken until the words reach the target; the last one is taken if
that brings the total nearer.

Draws come from a hash of id and text, so reruns agree.  The cut of each source
is found from sums per slice of the ranking, and only the slice that holds the
cut is sorted: no source is ever gathered in one task.  Rows equal in id and
text are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources (``source``, ``source_size``), which share ``share`` times all words by weight.

    Weights repeat over the sources in order, null last.  A target stops at
    ``most`` times the source's size; the excess goes to the others by weight.
    """
    listed = F.array(*map(F.lit, map(float, weights)))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sizes.withColumn("weight", F.get(listed, F.pmod(nth, F.lit(len(weights)))))
    # Sources in the order in which they fill up.  If the first k are full, the others get
    # words per weight as below; the true figure is the largest of these.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    full = (F.sum("source_size").over(filling) - F.col("source_size")) * most
    left = F.sum("weight").over(whole) - F.sum("weight").over(filling) + F.col("weight")
    table = table.withColumn("rate", (F.sum("source_size").over(whole) * share - full) / left)
    target = F.least(F.col("source_size") * F.lit(float(most)), F.max("rate").over(whole) * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def _ranking(draw: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds, brought to 0..1; 1 for a document that has no chance."""
    against = draw * (1 - chance)
    return F.when(chance <= 0, F.lit(1.0)).otherwise(against / (against + chance * (1 - draw)))


def mix(docs: DataFrame, size: Column, weights: Sequence[float], share: float, most: float = 2.0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        favour: Column | None = None) -> DataFrame:
    """Return all rows of ``docs`` as ``doc`` (a struct) with size, source_size, target and ``copies`` (0 for those left out).

    ``favour`` (above 0, default 1) makes a document so many times likelier than
    others of its source.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.col(text_column)), 11) + 0.5) / 2.0 ** 53
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(source_column).alias("source"),
                       draw.alias("draw"), (F.lit(1.0) if favour is None else favour.cast("double")).alias("favour"),
                       size.cast("long").alias("size"))
    slim = rows.drop("doc").checkpoint()

    sums = slim.groupBy("source").agg(F.sum("size").alias("source_size"),
                                      F.sum(F.col("size") * F.col("favour")).alias("favoured"))
    targets = source_targets(sums.select("source", "source_size"), weights, share, most)
    targets = _by_source(targets, sums.select("source", "favoured")).checkpoint()

    copies = F.least(F.lit(float(most)), F.col("target") / F.col("favoured") * F.col("favour"))
    wanted = F.coalesce(F.when(F.col("favoured") > 0, copies), F.lit(0.0))
    certain = F.floor(wanted)

    def ranked(table: DataFrame, sources: DataFrame) -> DataFrame:
        table = _by_source(table, sources).withColumn("certain", certain)
        table = table.withColumn("ranking", _ranking(F.col("draw"), wanted - F.col("certain")))
        return table.withColumn("slice", F.least(F.floor(F.col("ranking") * SLICES), F.lit(SLICES)))

    placed = ranked(slim, targets)
    more = F.when(F.col("certain") < most, F.col("size")).otherwise(0)
    slices = placed.groupBy("source", "slice").agg(
        F.sum(more).alias("words"), F.sum(F.col("size") * F.col("certain")).alias("given"))
    of_source = Window.partitionBy("source")
    slices = _by_source(slices, targets.select("source", "target")).select(
        "source", "slice", "words", (F.sum("words").over(of_source.orderBy("slice")) - F.col("words")).alias("before"),
        (F.col("target") - F.sum("given").over(of_source)).alias("rest"))
    last = slices.where("before < rest").groupBy("source").agg(
        F.max_by(F.struct("slice", "before", "rest"), "slice").alias("cut")).select("source", "cut.*").checkpoint()

    edge = _by_source(placed.select("source", "slice", "ranking", more.alias("words")),
                      last.withColumnRenamed("slice", "last_slice")).where("slice = last_slice")
    middle = F.col("before") + F.sum("words").over(of_source.orderBy("ranking")) - F.col("words") / 2
    cuts = edge.withColumn("middle", middle).where("middle <= rest").groupBy("source").agg(F.max("ranking").alias("last_ranking"))
    plan = _by_source(_by_source(targets, last.select("source", F.col("slice").alias("last_slice"))), cuts).checkpoint()

    taken = (F.col("slice") < F.col("last_slice")) | (F.col("slice") == F.col("last_slice")) & (F.col("ranking") <= F.col("last_ranking"))
    extra = F.when(taken & (F.col("certain") < most) & (F.col("ranking") < 1), 1).otherwise(0)
    return ranked(rows, plan).select("doc", "size", "source_size", "target", (F.col("certain") + extra).cast("int").alias("copies"))


def _by_source(table: DataFrame, sources: DataFrame) -> DataFrame:
    """Add columns of ``sources`` (a row for each source), null where it has none.

    Sources are few as a rule; then they are sent to all tasks.  Beyond
    BROADCAST_SOURCES the join shuffles, and Spark splits large sources.
    """
    sources = sources.withColumnRenamed("source", "that_source")
    if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return table.join(sources, F.col("source").eqNullSafe(F.col("that_source")), "left").drop("that_source")
