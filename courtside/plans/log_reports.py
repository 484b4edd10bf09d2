"""Game-log and schedule reports over a folder of stored tables: each takes a session and the
folder holding ``game_summaries``, ``team_boxscores`` and ``player_boxscores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import game_logs as GL
from courtside.operators import schedule as SC
from courtside.operators.team_stats import DEFAULT_ALIASES
from courtside.sources.tables import read_table


def team_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's final games with opponent, result, ratings and running record."""
    return GL.team_game_log(read_table(spark, folder, "team_boxscores"),
                            read_table(spark, folder, "game_summaries"), DEFAULT_ALIASES)


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's played lines of final games with running season averages."""
    return GL.player_game_log(read_table(spark, folder, "player_boxscores"),
                              read_table(spark, folder, "game_summaries"))


def final_upsets(spark: SparkSession, folder: str) -> DataFrame:
    """Final games won by a team ranked at least four places lower, or unranked."""
    return SC.final_upsets(read_table(spark, folder, "game_summaries"))


def team_schedule_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Win share, opponents' and opponents' opponents' win share, and their index."""
    return SC.team_schedule_strength(
        GL.team_games(read_table(spark, folder, "team_boxscores"),
                      read_table(spark, folder, "game_summaries"), DEFAULT_ALIASES))


def conference_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Each conference's teams per season by conference record, with games behind."""
    return SC.conference_standings(read_table(spark, folder, "game_summaries"))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's meetings of two teams, from each team's side."""
    return SC.head_to_head(
        GL.team_games(read_table(spark, folder, "team_boxscores"),
                      read_table(spark, folder, "game_summaries"), DEFAULT_ALIASES))


def team_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each ranked team's rank by date with its move since the previous ranked date."""
    return SC.team_rank_history(read_table(spark, folder, "game_summaries"))
