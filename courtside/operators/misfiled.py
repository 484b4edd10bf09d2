"""Box scores stored under a second, wrong game.

Two games that share most of their player lines are one game stored twice.  Every game
gets MinHash values of its lines; games that agree in all values of a band are compared
line by line.  With BANDS bands of ROWS values, a pair of similarity 0.8 is missed about
once in 5,000 times, and unlike games hardly ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators import games as G

LINE = ["player_id", "mp", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]
SIMILAR = 0.8
BANDS, ROWS = 16, 4
GAME_COLUMNS = ["status", "postseason_tourney", "load_ts", "home_team_id", "away_team_id"]


def game_lines(player_box: DataFrame) -> DataFrame:
    """Each game with the hashes of its distinct played lines; NULL figures are told apart from 0 by their place."""
    line = F.xxhash64(*(column for c in LINE for column in (F.col(c), F.col(c).isNull())))
    played = player_box.where("player_id is not null and dnp_reason is null")
    return played.groupBy("game_id").agg(F.collect_set(line).alias("lines"))


def band_keys(lines: Column) -> Column:
    """A key for each band, from the least hash of the lines under each of its functions."""
    def least(k: int) -> Column:
        return F.array_min(F.transform(lines, lambda line: F.xxhash64(line, F.lit(k))))

    return F.array(*(F.xxhash64(F.lit(band), *(least(band * ROWS + row) for row in range(ROWS))) for band in range(BANDS)))


def foreign_teams(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """For each game, how many teams of its lines did not play in it."""
    sides = G.canonical_games(games.select("game_id", *GAME_COLUMNS), GAME_COLUMNS).select("game_id", "home_team_id", "away_team_id")
    teams = player_box.where("team_id is not null").select("game_id", "team_id").distinct().join(sides, "game_id", "left")
    played = F.coalesce(F.col("team_id").isin(F.col("home_team_id"), F.col("away_team_id")), F.lit(False))
    return teams.where(~played).groupBy("game_id").agg(F.count(F.lit(1)).alias("foreign"))


def misfiled_boxscores(player_box: DataFrame, games: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Pairs of games that share at least ``similar`` of their lines, and the one whose teams don't fit."""
    lines = game_lines(player_box).checkpoint()
    met = lines.select("game_id", F.explode(band_keys(F.col("lines"))).alias("band"))
    pairs = met.join(met.select(F.col("game_id").alias("other_game_id"), F.col("band").alias("other_band")), F.col("band") == F.col("other_band"))
    pairs = pairs.where("game_id < other_game_id").select("game_id", "other_game_id").distinct()
    others = lines.select(F.col("game_id").alias("other_game_id"), F.col("lines").alias("other_lines"))
    shared = F.size(F.array_intersect("lines", "other_lines")).cast("long")
    pairs = pairs.join(lines, "game_id").join(others, "other_game_id").select(
        "game_id", "other_game_id", shared.alias("shared_lines"), (F.size("lines") + F.size("other_lines") - shared).alias("all_lines"))
    pairs = pairs.withColumn("similarity", F.col("shared_lines") / F.col("all_lines")).where(F.col("similarity") >= similar)

    foreign = foreign_teams(player_box, games)
    pairs = pairs.join(foreign, "game_id", "left").join(
        foreign.select(F.col("game_id").alias("other_game_id"), F.col("foreign").alias("other_foreign")), "other_game_id", "left")
    pairs = pairs.na.fill(0, ["foreign", "other_foreign"])
    suspect = F.when(F.col("foreign") > F.col("other_foreign"), F.col("game_id")).when(F.col("foreign") < F.col("other_foreign"), F.col("other_game_id"))
    return pairs.select("game_id", "other_game_id", "shared_lines", "similarity", suspect.alias("suspect_game_id"))
