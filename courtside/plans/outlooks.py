"""Looking ahead: previews of scheduled games, adjusted ratings and winning chances,
and the clean player lines that such work starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import adjusted_ratings, forecasts, player_lines, previews, win_chance
from courtside.session import run_folder, work_root
from courtside.sources.tables import Warehouse, read_table

LINES = "canonical_player_lines"
LINE_REJECTS = "player_line_rejects"


def upcoming_game_previews(spark: SparkSession, folder: str, as_of: str = "2025-03-22") -> DataFrame:
    """Both teams' record, rest, net rating and earlier meetings before each scheduled game."""
    return previews.upcoming_games(read_table(spark, folder, "game_summaries"), read_table(spark, folder, "team_boxscores"), as_of)


def team_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's offence and defence per season, adjusted for opponents and home advantage."""
    return adjusted_ratings.adjusted_ratings(read_table(spark, folder, "team_boxscores"), read_table(spark, folder, "game_summaries"))


def refresh_player_lines(warehouse: Warehouse, lines: DataFrame, games: DataFrame) -> None:
    """Write one line per player and game, and the lines that name nobody to a table of their own."""
    warehouse.replace(player_lines.canonical_lines(lines, games), LINES)
    warehouse.replace(player_lines.nameless(lines), LINE_REJECTS)


def canonical_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per player and game, so that reloaded games count once."""
    warehouse = Warehouse(spark, run_folder(spark, "player-lines"))
    refresh_player_lines(warehouse, read_table(spark, folder, "player_boxscores"), read_table(spark, folder, "game_summaries"))
    return warehouse.read(LINES)


def live_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The home team's chance in each running state of the current season, learnt from
    earlier seasons.  The fitted model is saved in the run's folder for later snapshots."""
    games = read_table(spark, folder, "game_summaries")
    current = games.agg(F.max("season")).first()[0]
    results = win_chance.outcomes(games)
    states = win_chance.running_states(read_table(spark, folder, "live_game_log"))
    model = win_chance.fit(states, results.where(F.col("season") < current))
    if model is not None:
        model.save(f"{run_folder(spark, 'win-chance')}/model")
    return win_chance.estimate(model, states.join(results.where(F.col("season") == current), "game_id", "left_semi"))


def game_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The home team's chance in each game of the current season, from what was known before its
    date.  The model is learnt from games before the season and saved in the run's folder."""
    work_root(spark)
    features = forecasts.game_features(forecasts.dated_games(read_table(spark, folder, "game_summaries"))).checkpoint()
    current = F.col("season") == features.agg(F.max("season")).first()[0]
    start = features.where(current).agg(F.min("date")).first()[0]
    model = forecasts.fit(features.where(F.col("date") < F.lit(start)))
    if model is not None:
        model.save(f"{run_folder(spark, 'forecasts')}/model")
    return forecasts.forecast(model, features.where(current))
