"""Team ratings adjusted for opponents and home advantage, by ridge regression.

Points per 100 possessions of a team in a game are taken as the season's mean
plus the team's offence, less the opponent's defence, plus the home advantage.
Spark reduces the games to sums per pair of teams and site; what one task then
solves for a season is bounded by the pairs of teams that met, not by games or
stored rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import games as G

GAME_COLUMNS = ["status", "season", "postseason_tourney", "load_ts", "home_team_id", "away_team_id", "neutral_site_flg"]
RATINGS = "season int, team_id bigint, games bigint, adj_off double, adj_def double"


def pair_sums(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Games and summed offensive rating per season, team, opponent and site (1 home, -1 away, 0 neutral)."""
    final = G.canonical_games(games.select("game_id", *GAME_COLUMNS), GAME_COLUMNS).where(F.col("status") == G.FINAL)
    final = final.select("game_id", "season", "neutral_site_flg", "home_team_id", "away_team_id")
    rated = team_box.distinct().where(F.abs("ortg") < float("inf")).select("game_id", "team_id", "ortg")
    home, away = (F.col("team_id") == F.col(f"{side}_team_id") for side in ("home", "away"))
    return rated.join(final, "game_id").where(home != away).groupBy(
        "season", "team_id", F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opp_team_id"),
        F.when(F.col("neutral_site_flg"), 0).when(home, 1).otherwise(-1).alias("site"),
    ).agg(F.count(F.lit(1)).alias("games"), F.sum("ortg").alias("ortg"))


def solve_season(pairs: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Least squares with a penalty on offences and defences, by conjugate gradients scaled with the diagonal."""
    teams, place = np.unique(np.concatenate([pairs.team_id, pairs.opp_team_id]), return_inverse=True)
    own, other = place[:len(pairs)], place[len(pairs):] + len(teams)
    site, games = pairs.site.to_numpy(float), pairs.games.to_numpy(float)
    mean = pairs.ortg.sum() / games.sum()
    advantage = 2 * len(teams)
    penalties = np.append(np.full(advantage, penalty), 0.0)

    def gather(values):
        sums = np.bincount(own, values, advantage + 1) - np.bincount(other, values, advantage + 1)
        sums[advantage] = values @ site
        return sums

    scale = np.bincount(own, games, advantage + 1) + np.bincount(other, games, advantage + 1) + penalties
    scale[advantage] = max(games @ site ** 2, 1.0)
    found = np.zeros(advantage + 1)
    rest = gather(pairs.ortg.to_numpy() - games * mean)
    goal = 1e-12 * np.linalg.norm(rest)
    step = rest / scale
    slope = rest @ step
    for _ in range(20 * len(found)):
        if np.linalg.norm(rest) <= goal:
            break
        pushed = gather(games * (step[own] - step[other] + step[advantage] * site)) + penalties * step
        length = slope / (step @ pushed)
        found += length * step
        rest -= length * pushed
        scaled = rest / scale
        slope, before = rest @ scaled, slope
        step = scaled + slope / before * step
    return pd.DataFrame({
        "season": pairs.season.iloc[0], "team_id": teams, "games": np.bincount(own, games, len(teams)).astype(np.int64),
        "adj_off": mean + found[:len(teams)], "adj_def": mean - found[len(teams):advantage]})


def adjusted_ratings(team_box: DataFrame, games: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per season and team the points per 100 possessions expected for and against it, facing an average team on neutral ground."""
    return pair_sums(team_box, games).groupBy("season").applyInPandas(lambda pairs: solve_season(pairs, penalty), RATINGS)
