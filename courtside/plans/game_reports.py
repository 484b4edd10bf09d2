"""Reports over the games table and the scoreboard pages, each taking a session
and the folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import games as G
from courtside.operators import scoreboard as SB
from courtside.sources.tables import read_table

BOX_TARGETS = ("player_boxscores", "team_boxscores")


def scoreboard_event_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per event of every usable scoreboard page."""
    return SB.scoreboard_event_flatten(read_table(spark, folder, "scoreboard_pages"))


def scoreboard_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(page_date, group_num) pages that could not be parsed, to fetch again."""
    return SB.scoreboard_page_rejects(read_table(spark, folder, "scoreboard_pages"))


def event_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's overall, home, away and conference records per event."""
    return SB.event_team_records(read_table(spark, folder, "scoreboard_pages"))


def event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Season type, overtime detail, tournament and rank labels per event."""
    return SB.event_labels(read_table(spark, folder, "scoreboard_pages"))


def event_venue_location(spark: SparkSession, folder: str) -> DataFrame:
    """Venue name, id and 'City, ST' location per event."""
    return SB.event_venue_location(read_table(spark, folder, "scoreboard_pages"))


def event_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines, first note and first broadcast per event."""
    return SB.event_text_fields(read_table(spark, folder, "scoreboard_pages"))


def incremental_game_refresh_view(spark: SparkSession, folder: str) -> DataFrame:
    """The newest state of every game over the stored rows and the pages (no write)."""
    return SB.incremental_game_refresh(read_table(spark, folder, "game_summaries"),
                                       read_table(spark, folder, "scoreboard_pages"))


def stale_scheduled_view(spark: SparkSession, folder: str,
                         as_of: str = "2025-03-22 00:00:00") -> DataFrame:
    """Rows of the games table kept by the stale-schedule cleanup (no write)."""
    kept = G.stale_scheduled_cleanup(read_table(spark, folder, "game_summaries"), as_of)
    return kept.select("game_id", "status", "date", "load_ts")


def date_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """(page_date, group_num, page_text) scoreboard pages to fetch next."""
    return G.date_work_list(read_table(spark, folder, "game_summaries"))


def pending_games(spark: SparkSession, folder: str) -> DataFrame:
    """Final games not yet loaded into, and not rejected for, each box-score table,
    ordered by season with unknown seasons last."""
    games = read_table(spark, folder, "game_summaries")
    rejects = read_table(spark, folder, "bad_gameids")
    parts = [G.pending_games(games, read_table(spark, folder, t), rejects, t) for t in BOX_TARGETS]
    return G.order_pending(parts[0].unionByName(parts[1]))


def pending_game_ids(games: DataFrame, loaded: DataFrame, rejects: DataFrame,
                     target: str) -> DataFrame:
    """Distinct game ids pending for one target (the input of a box-score load)."""
    return G.pending_games(games, loaded, rejects, target).select("game_id").distinct()
