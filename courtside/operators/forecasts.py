"""The home team's chance before a game is played.

A logistic regression over what was known on the day before: both teams' margins
and win shares of the season so far, their margins of the season before, ranks and
place.  It learns from games before the season's first one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators import games as G

SEASON_DAYS = 180   # longer than a season, shorter than the way back to the one before
BEFORE_DAYS = 545
UNRANKED = 40
STEADY = 3          # games without a margin added to each team, so that few games say little
COLUMNS = ["status", "season", "postseason_tourney", "load_ts", "neutral_site_flg", "home_team_id", "away_team_id", "home_team_score",
           "away_team_score", "home_team_rank_seed", "away_team_rank_seed"]
FORM = ["margin_now", "share_now", "margin_before"]


def dated_games(games: DataFrame) -> DataFrame:
    """One row per final or scheduled game with its latest ``date``, and the home side's ``margin`` where it is decided."""
    dates = games.groupBy("game_id").agg(F.max("date").alias("date")).where("date is not null")
    margin = F.when(F.col("status") == G.FINAL, F.nullif(F.col("home_team_score") - F.col("away_team_score"), F.lit(0)))
    rows = G.canonical_games(games.select("game_id", *COLUMNS), COLUMNS).where(F.col("status").isin(G.FINAL, G.SCHEDULED))
    return rows.join(dates, "game_id").withColumn("margin", margin)


def team_form(games: DataFrame) -> DataFrame:
    """Each team's figures on each date it plays, from games of earlier dates.

    Games are first summed by team and date, so a team with many games is a few rows to its window."""
    sides = F.explode(F.array(F.struct(F.col("home_team_id").alias("team_id"), F.col("margin")),
                              F.struct(F.col("away_team_id").alias("team_id"), (-F.col("margin")).alias("margin"))))
    days = games.select("date", sides.alias("s")).groupBy("s.team_id", "date").agg(
        F.coalesce(F.sum("s.margin"), F.lit(0)).alias("margin"), F.count("s.margin").alias("games"), F.count_if(F.col("s.margin") > 0).alias("wins"))
    by_day = Window.partitionBy("team_id").orderBy(F.unix_date("date"))
    now, before = by_day.rangeBetween(-SEASON_DAYS, -1), by_day.rangeBetween(-BEFORE_DAYS, -SEASON_DAYS - 1)

    def mean_margin(window) -> Column:
        return F.coalesce(F.sum("margin").over(window) / (F.sum("games").over(window) + STEADY), F.lit(0.0))

    return days.select("team_id", "date", mean_margin(now).alias("margin_now"), mean_margin(before).alias("margin_before"),
                       F.try_divide(F.sum("wins").over(now), F.sum("games").over(now)).alias("share_now"))


def game_features(games: DataFrame) -> DataFrame:
    """(game_id, season, date, home_won, features) of dated games."""
    form = team_form(games)
    for side in ("home", "away"):
        games = games.join(form.select(F.col("team_id").alias(f"{side}_team_id"), "date", *(F.col(c).alias(f"{side}_{c}") for c in FORM)),
                           [f"{side}_team_id", "date"])
    inputs = {c: F.coalesce(F.col(f"home_{c}") - F.col(f"away_{c}"), F.lit(0.0)) for c in FORM}
    inputs["better_share"] = F.signum(inputs["share_now"])
    inputs["ranks"] = (F.coalesce("away_team_rank_seed", F.lit(UNRANKED)) - F.coalesce("home_team_rank_seed", F.lit(UNRANKED))).cast("double")
    inputs["at_home"] = F.when(F.col("neutral_site_flg"), 0.0).otherwise(1.0)
    rows = games.select("game_id", "season", "date", (F.col("margin") > 0).cast("double").alias("home_won"), *(v.alias(k) for k, v in inputs.items()))
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows).select("game_id", "season", "date", "home_won", "features")


def fit(features: DataFrame) -> LogisticRegressionModel | None:
    """Learn from decided games; None if there are none."""
    known = features.where("home_won is not null")
    if known.isEmpty():
        return None
    return LogisticRegression(labelCol="home_won", regParam=0.001).fit(known)


def forecast(model: LogisticRegressionModel | None, features: DataFrame) -> DataFrame:
    """(game_id, date, home_win_prob), even odds without a model."""
    if model is None:
        return features.select("game_id", "date", F.lit(0.5).alias("home_win_prob"))
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(features).select("game_id", "date", chance.alias("home_win_prob"))
