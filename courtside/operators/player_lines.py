"""One line per player and game from the appended player table, with missing ids restored by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import games as G

FIGURES = ["mp", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]
SEASON_COLUMNS = ["status", "season", "postseason_tourney", "load_ts"]


def with_names(lines: DataFrame) -> DataFrame:
    """Add ``player_key``, the name without surrounding spaces and in lower case."""
    return lines.withColumn("player_key", F.lower(F.trim("player")))


def nameless(lines: DataFrame) -> DataFrame:
    """Lines with neither an id nor a name: nobody can be credited with them."""
    return lines.where(F.col("player_id").isNull() & (F.coalesce(F.trim("player"), F.lit("")) == ""))


def restore_ids(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Give each named line without an id the only id that the name has in its team
    and season.  Lines that have an id are not shuffled for it."""
    seasons = G.canonical_games(games.select("game_id", *SEASON_COLUMNS), SEASON_COLUMNS).select("game_id", "season")
    named = F.col("player_key") != ""
    known = (lines.where(F.col("player_id").isNotNull() & named).select("game_id", "team_abbr", "player_key", "player_id").distinct()
             .join(seasons, "game_id", "left").groupBy("player_key", "team_abbr", "season")
             .agg(F.min("player_id").alias("found_id"), F.max("player_id").alias("last_id")).where("found_id = last_id").alias("known"))
    lost = lines.where(F.col("player_id").isNull() & named).join(seasons, "game_id", "left").alias("lost")
    same = (F.col("lost.player_key") == F.col("known.player_key")) & F.col("lost.team_abbr").eqNullSafe(F.col("known.team_abbr")) \
        & F.col("lost.season").eqNullSafe(F.col("known.season"))
    found = lost.join(known, same, "left").select("lost.*", "found_id").withColumn("player_id", F.col("found_id"))
    return lines.where("player_id is not null").unionByName(found.select(*lines.columns))


def canonical_lines(lines: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game, team and player (by name where no id is known).

    Of repeated lines each figure is the greatest; a line that played wins over
    one that gives a reason for not playing.  ``lines`` counts the rows merged.
    """
    rows = restore_ids(with_names(lines).select("game_id", "team_abbr", "player_id", "player_key", "team_id", "starter_flg", *FIGURES, "dnp_reason"), games)
    by_name = F.when(F.col("player_id").isNull(), F.col("player_key")).alias("by_name")
    always_out = F.count("dnp_reason") == F.count(F.lit(1))
    return rows.groupBy("game_id", "team_abbr", "player_id", by_name).agg(
        F.min("player_key").alias("player_key"), *(F.max(c).alias(c) for c in ("team_id", "starter_flg", *FIGURES)),
        F.when(always_out, F.max("dnp_reason")).alias("dnp_reason"), F.count(F.lit(1)).alias("lines")).drop("by_name")
