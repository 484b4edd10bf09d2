"""The home team's chance to win from the state of a running game.

A logistic regression over past states.  Where the live page gave a percentage,
the model calibrates it; otherwise it goes by the lead, the time left and the
ranks, with weights of their own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import games as G

HALF_MINUTES = 20
UNRANKED = 40
CLOCK = r"^\s*(\d{1,2}):(\d{2})"
STATE = ["period", "display_clock", "home_team_score", "away_team_score", "home_team_rank_seed", "away_team_rank_seed", "home_team_win_pct"]
OUTCOME_COLUMNS = ["status", "season", "postseason_tourney", "load_ts", "home_team_score", "away_team_score"]


def outcomes(games: DataFrame) -> DataFrame:
    """(game_id, season, home_won): 1 or 0 for a decided final game, else NULL."""
    margin = F.col("home_team_score") - F.col("away_team_score")
    won = F.when((F.col("status") == G.FINAL) & (margin != 0), (margin > 0).cast("double"))
    return G.canonical_games(games.select("game_id", *OUTCOME_COLUMNS), OUTCOME_COLUMNS).select("game_id", "season", won.alias("home_won"))


def running_states(log: DataFrame) -> DataFrame:
    """One row per game and time of the states in progress, with the model's ``features``."""
    state = F.max(F.struct(*STATE)).alias("state")
    states = log.where("status = 'In Progress'").groupBy("game_id", "snapshot_ts").agg(state).select("game_id", "snapshot_ts", "state.*")
    minutes, seconds = (F.regexp_extract("display_clock", CLOCK, part).try_cast("double") for part in (1, 2))
    clock = F.coalesce(minutes + seconds / 60, F.lit(HALF_MINUTES / 2))
    left = clock + F.when(F.col("period") == 1, HALF_MINUTES).otherwise(0)
    lead = F.coalesce(F.col("home_team_score") - F.col("away_team_score"), F.lit(0)).cast("double")
    ranks = F.coalesce("away_team_rank_seed", F.lit(UNRANKED)) - F.coalesce("home_team_rank_seed", F.lit(UNRANKED))
    given = F.coalesce(F.col("home_team_win_pct").between(0, 1), F.lit(False))
    chance = F.least(F.greatest("home_team_win_pct", F.lit(0.001)), F.lit(0.999))
    inputs = {"given": given.cast("double"), "log_odds": F.when(given, F.ln(chance / (1 - chance))).otherwise(0.0)}
    inputs |= {name: F.when(given, 0.0).otherwise(value) for name, value in
               {"lead": lead, "late_lead": lead / F.sqrt(left + 1), "ranks": ranks.cast("double")}.items()}
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(states.withColumns(inputs))
    return assembled.select("game_id", "snapshot_ts", "features")


def fit(states: DataFrame, results: DataFrame) -> LogisticRegressionModel | None:
    """Learn from the states of decided games; None if there are none."""
    known = states.join(results.where("home_won is not null"), "game_id").select("features", "home_won")
    if known.isEmpty():
        return None
    return LogisticRegression(labelCol="home_won", regParam=0.001).fit(known)


def estimate(model: LogisticRegressionModel | None, states: DataFrame) -> DataFrame:
    """(game_id, snapshot_ts, home_win_prob), even odds without a model."""
    if model is None:
        return states.select("game_id", "snapshot_ts", F.lit(0.5).alias("home_win_prob"))
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(states).select("game_id", "snapshot_ts", chance.alias("home_win_prob"))
