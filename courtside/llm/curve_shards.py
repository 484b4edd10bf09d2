"""Shards of equal row counts along a Hilbert curve through metadata columns.

Rows that are alike in all the given columns lie near one another on the curve,
so each shard covers a small box of the metadata space, and a reader that
filters on any of the columns can skip most shards by their minima and maxima.

Each column is cut into 2^BITS levels of about equal row counts.  The cells of
that grid are few, whatever the number of rows, so curve order and row offsets
are worked out per cell.  A cell with many rows is dealt into parts by a hash of
the id; no task then holds more than a small share of the rows.

Null values take the lowest level.  Rows that share an id land side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 5
PARTS = 1024           # a part has at most 1/PARTS of all rows ...
PART_ROWS = 1_000_000  # ... and about this many at most


def level_bounds(table: DataFrame, column: str) -> list:
    """At most 2^BITS - 1 values that cut the column's sorted values into runs of about equal row counts."""
    levels = 2 ** BITS
    if dict(table.dtypes)[column] != "string":
        cuts = [k / levels for k in range(1, levels)]
        found = table.agg(F.percentile_approx(column, cuts, 10_000)).first()[0] or []
        return sorted(set(found))
    values = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    running = Window.orderBy("value")
    level = F.floor((F.sum("count").over(running) - F.col("count")) * levels / F.sum("count").over(Window.partitionBy()))
    runs = values.select("value", level.alias("level")).groupBy("level").agg(F.min("value").alias("value"))
    return sorted(row.value for row in runs.where("level > 0").collect())


def level(column: str, bounds: list) -> Column:
    """How many of the bounds the value has reached."""
    reached = [F.coalesce((F.col(column) >= F.lit(b)).cast("int"), F.lit(0)) for b in bounds]
    return sum(reached, F.lit(0))


def curve_index(cells: DataFrame, axes: list[str]) -> DataFrame:
    """Add ``curve``: the place of the cell with these coordinates on the Hilbert curve.

    Works from the highest bit down: each step undoes the turn and reflection of
    the sub-cube that the bit selects, then the Gray code of the axes is read out.
    """
    head, *_, tail = axes
    for bit in range(BITS - 1, 0, -1):
        low = 2 ** bit - 1
        for axis in axes:
            on = F.col(axis).bitwiseAND(2 ** bit) != 0
            swap = F.col(head).bitwiseXOR(F.col(axis)).bitwiseAND(low)
            turned = F.when(on, F.col(head).bitwiseXOR(F.lit(low))).otherwise(F.col(head).bitwiseXOR(swap))
            changes = {head: turned}
            if axis != head:
                changes[axis] = F.when(on, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(swap))
            cells = cells.withColumns(changes)
    for before, axis in zip(axes, axes[1:]):
        cells = cells.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flips = F.lit(0)
    for bit in range(BITS - 1, 0, -1):
        flips = flips.bitwiseXOR(F.when(F.col(tail).bitwiseAND(2 ** bit) != 0, 2 ** bit - 1).otherwise(0))
    cells = cells.withColumn("flips", flips)
    place = F.lit(0)
    for bit in range(BITS - 1, -1, -1):
        for axis in axes:
            one = F.shiftright(F.col(axis).bitwiseXOR(F.col("flips")), bit).bitwiseAND(1)
            place = place * 2 + one
    return cells.withColumn("curve", place)


def shard_rows(table: DataFrame, id_column: str, columns: list[str], shards: int,
               keep: dict[str, Column]) -> DataFrame:
    """Place every row: the id, the columns in ``keep``, ``shard`` and ``slot``, its place in the shard from 0.

    Row counts of shards differ by one at most.  ``columns`` are one to four
    metadata columns that can be ordered.
    """
    if not 1 <= len(columns) <= 4:
        raise ValueError("give one to four metadata columns")
    axes = [f"axis_{k}" for k in range(len(columns))]
    cell = sum((F.lit(2 ** (BITS * k)) * level(c, level_bounds(table, c)) for k, c in enumerate(columns)), F.lit(0))
    rows = table.select(F.col(id_column).alias("row_id"), cell.cast("int").alias("cell"),
                        *(value.alias(name) for name, value in keep.items()))

    counts = rows.groupBy("cell").count()
    whole = Window.partitionBy()
    most = F.greatest(F.lit(1), F.least(F.lit(PART_ROWS), F.floor(F.sum("count").over(whole) / PARTS)))
    cells = counts.select("cell", F.ceil(F.col("count") / most).cast("int").alias("parts"), *(
        F.shiftright("cell", BITS * k).bitwiseAND(2 ** BITS - 1).alias(a) for k, a in enumerate(axes))).checkpoint()
    # The steps of the curve start from stored columns: Spark would unfold them without end if it knew the values, as in an empty table.
    cells = curve_index(cells, axes).select("cell", "parts", "curve").checkpoint()

    # Both tables below have at most 2^(BITS * columns) cells and the parts of large ones.
    part = F.pmod(F.xxhash64("row_id"), F.col("parts")).cast("int")
    dealt = rows.join(F.broadcast(cells), "cell").withColumn("part", part)
    sizes = dealt.groupBy("curve", "part").count()
    along = Window.orderBy("curve", "part")
    starts = sizes.select("curve", "part", (F.sum("count").over(along) - F.col("count")).alias("start"),
                          F.sum("count").over(whole).alias("total")).checkpoint()

    within = Window.partitionBy("curve", "part").orderBy("row_id", *keep)
    place = F.col("start") + F.row_number().over(within) - 1
    placed = dealt.join(F.broadcast(starts), ["curve", "part"]).withColumn("place", place)
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select(F.col("row_id").alias(id_column), *keep, "shard",
                         (F.col("place") - first).cast("long").alias("slot"))
