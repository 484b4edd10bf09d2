"""How each player's game ranks among all players' games of the season.

A season's percentiles need only how many lines have each value of a figure.  Figures
are small whole numbers, so these counts stay few however many games are played, and
the counts of a new day are simply added to those stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURES = ["pts", "reb", "ast", "stl", "blk", "tov"]
COUNT_COLUMNS = [("season", "int"), ("figure", "string"), ("value", "int"), ("lines", "bigint")]


def value_counts(lines: DataFrame) -> DataFrame:
    """Lines by season, figure and value; a NULL figure isn't counted."""
    figures = F.array(*(F.struct(F.lit(c).alias("figure"), F.col(c).cast("int").alias("value")) for c in FIGURES))
    return (lines.select("season", F.explode(figures).alias("f")).select("season", "f.*").where("value is not null")
            .groupBy("season", "figure", "value").agg(F.count(F.lit(1)).alias("lines")))


def with_percentiles(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``<figure>_pctl``: the share of lines with a lower value, and half of those with the same, in percent.

    ``counts`` may hold several rows for a value, one for each day added."""
    counts = counts.groupBy("season", "figure", "value").agg(F.sum("lines").alias("lines"))
    of_figure = Window.partitionBy("season", "figure")
    lower = F.sum("lines").over(of_figure.orderBy("value")) - F.col("lines")
    ranks = counts.withColumn("pctl", 100 * (lower + F.col("lines") / 2) / F.sum("lines").over(of_figure))
    # One row per season, with a map from value to percentile for each figure.
    maps = ranks.groupBy("season").agg(*(
        F.map_from_entries(F.collect_list(F.when(F.col("figure") == c, F.struct("value", "pctl")))).alias(f"{c}_ranks") for c in FIGURES))
    joined = lines.join(F.broadcast(maps), "season", "left")
    return joined.withColumns({f"{c}_pctl": F.try_element_at(f"{c}_ranks", F.col(c).cast("int")) for c in FIGURES})
