"""Players and teams compared: similar seasons, outstanding games, and how sure ratings are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import comparables, percentiles, player_lines, rating_ranges
from courtside.operators import games as G
from courtside.operators import player_stats as P
from courtside.plans.season_reports import SeasonInputs
from courtside.session import run_folder, work_root
from courtside.sources.tables import Warehouse, read_table

VALUE_COUNTS = "figure_value_counts"


def player_comparables(spark: SparkSession, folder: str) -> DataFrame:
    """For every player season, the ten most similar seasons by other players, in all their games."""
    work_root(spark)
    rates = P.player_per40_rates(SeasonInputs.from_folder(spark, folder).player_staged()).where(F.col("game_type") == G.SEG_ALL)
    columns = [*comparables.KEYS, "rank", *(f"similar_{k}" for k in comparables.KEYS), "distance"]
    return comparables.comparables(rates).select(*columns)


def performance_lines(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """One line per player and final game in which they played, with the season."""
    columns = ["status", "season", "postseason_tourney", "load_ts"]
    final = G.canonical_games(games.select("game_id", *columns), columns).where(F.col("status") == G.FINAL).select("game_id", "season")
    return player_lines.canonical_lines(player_box, games).where("dnp_reason is null").join(final, "game_id")


def add_performances(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add newly played lines to the stored counts of their seasons."""
    warehouse.append(percentiles.value_counts(lines), VALUE_COUNTS)


def performance_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's game with the percentile of its figures among all players' games of the season."""
    lines = performance_lines(read_table(spark, folder, "player_boxscores"), read_table(spark, folder, "game_summaries"))
    warehouse = Warehouse(spark, run_folder(spark, "performances"))
    add_performances(warehouse, lines)
    ranked = percentiles.with_percentiles(lines, warehouse.read(VALUE_COUNTS, percentiles.COUNT_COLUMNS))
    return ranked.select("game_id", "team_abbr", "player_id", "player_key", "season", *(c for f in percentiles.FIGURES for c in (f, f"{f}_pctl")))


def team_rating_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's season ratings with the range that chance allows."""
    work_root(spark)
    return rating_ranges.rating_ranges(read_table(spark, folder, "team_boxscores"), read_table(spark, folder, "game_summaries"))
