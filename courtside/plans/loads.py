"""Load jobs: scoreboard pages into the games table, box-score pages into the
box-score tables, cleanup and merge of the games table, and the nightly refresh.

Every job works on a :class:`Warehouse`, reads the current tables from it and
writes appends or replacements into it.  Page parsing results that feed two
writes (lines and rejects) are cut from their lineage with ``checkpoint()``
into the session's checkpoint folder, so each page is parsed once and a lost
executor does not re-run the parse.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import boxscore_pages as BP
from courtside.operators import games as G
from courtside.operators import scoreboard as SB
from courtside.operators import player_stats as P
from courtside.operators import team_stats as TS
from courtside.plans.game_reports import pending_game_ids
from courtside.plans.season_reports import SeasonInputs
from courtside.session import run_folder, work_root
from courtside.sources.tables import Warehouse, read_table

GAMES = "game_summaries"
PLAYERS = "player_boxscores"
TEAMS = "team_boxscores"
REJECTS = "bad_gameids"
PAGE_REJECTS = "page_rejects"
TEAM_STATS = "team_stats_agg"
PLAYER_STATS = "player_stats_agg"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_scoreboard(warehouse: Warehouse, pages: DataFrame,
                    load_ts: datetime | None = None) -> DataFrame:
    """Append every event of every usable page to the games table (stamped with
    the load time) and log the unusable pages for a retry.  Returns the parsed pages."""
    stamp = F.lit(load_ts or _now()).cast("timestamp")
    pages = SB.parsed_pages(pages).checkpoint()
    rows = SB.scoreboard_games(pages, stamp)
    warehouse.append(schemas.typed(rows, schemas.GAME_SUMMARIES), GAMES)
    log_page_rejects(warehouse, pages)
    return pages


def log_page_rejects(warehouse: Warehouse, pages: DataFrame) -> None:
    """Append the dates and groups with an unusable page that the log does not hold yet."""
    found = schemas.typed(SB.scoreboard_page_rejects(pages), schemas.PAGE_REJECTS)
    logged = warehouse.read(PAGE_REJECTS, schemas.PAGE_REJECTS).select(*found.columns)
    warehouse.append(found.subtract(logged), PAGE_REJECTS)


def refresh_games(warehouse: Warehouse, pages: DataFrame,
                  stale_before: str | datetime | None = None) -> None:
    """Upsert the games of usable pages into the games table by game_id (see
    :func:`courtside.operators.scoreboard.merge_game_versions`); idempotent.

    With ``stale_before`` the stale scheduled rows (see
    :func:`drop_stale_scheduled`) are dropped first, in the same rewrite of
    the table rather than a second one."""
    pages = SB.parsed_pages(pages).checkpoint()
    games = warehouse.read(GAMES)
    if stale_before is not None:
        games = G.stale_scheduled_cleanup(games, stale_before)
    merged = SB.merge_game_versions(games, SB.page_game_versions(pages))
    warehouse.replace(schemas.typed(merged, schemas.GAME_SUMMARIES), GAMES)
    log_page_rejects(warehouse, pages)


def drop_stale_scheduled(warehouse: Warehouse, as_of: str | datetime) -> None:
    """Rewrite the games table without scheduled rows dated before as_of - 1 day."""
    kept = G.stale_scheduled_cleanup(warehouse.read(GAMES), as_of)
    warehouse.replace(kept, GAMES)


def _pending(warehouse: Warehouse, best_pages: DataFrame, target: str) -> DataFrame:
    """Those of the games still to load.

    The pages are parsed before the join: where the list of games is too long to
    be sent to all tasks, figures are shuffled for it and never the text of pages."""
    pending = pending_game_ids(warehouse.read(GAMES), warehouse.read(target),
                               warehouse.read(REJECTS, schemas.BAD_GAMEIDS), target)
    return best_pages.join(pending, "game_id", "left_semi")


def load_player_boxscores(warehouse: Warehouse, pages: DataFrame) -> None:
    """Parse pending player pages; append valid games whole, log rejected games."""
    best = _pending(warehouse, BP.best_player_pages(pages), PLAYERS).checkpoint()
    warehouse.append(schemas.typed(BP.player_boxscore_rows(best), schemas.PLAYER_BOXSCORES), PLAYERS)
    warehouse.append(schemas.typed(BP.page_rejects(best, PLAYERS), schemas.BAD_GAMEIDS), REJECTS)


def load_team_boxscores(warehouse: Warehouse, pages: DataFrame) -> None:
    """Parse pending matchup pages, pair teams, add possessions and ratings;
    append valid games, log rejected games."""
    best = _pending(warehouse, BP.best_matchup_pages(pages), TEAMS).checkpoint()
    warehouse.append(schemas.typed(BP.team_boxscore_rows(best), schemas.TEAM_BOXSCORES), TEAMS)
    warehouse.append(schemas.typed(BP.page_rejects(best, TEAMS), schemas.BAD_GAMEIDS), REJECTS)


def rebuild_season_stats(warehouse: Warehouse, aliases: dict[str, str] | None = None) -> None:
    """Replace the team and player season tables.  Both read the team sums, which
    are small and checkpointed; the player lines themselves are never stored again."""
    inputs = SeasonInputs(warehouse.read(GAMES), warehouse.read(TEAMS), warehouse.read(PLAYERS), aliases)
    inputs.checkpoint_team_sums()
    warehouse.replace(TS.team_season_stats(inputs.team_staged(), inputs.team_names()), TEAM_STATS, partition_by=["season"])
    warehouse.replace(P.player_season_stats(inputs.named_player_staged()), PLAYER_STATS, partition_by=["season"])


def nightly_refresh(warehouse: Warehouse, scoreboard_pages: DataFrame, player_pages: DataFrame,
                    matchup_pages: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Refresh games, load pending box scores, rebuild season statistics, in
    dependency order.  Returns (table_name, rows) of the tables it wrote."""
    refresh_games(warehouse, scoreboard_pages, stale_before=as_of or _now())
    load_player_boxscores(warehouse, player_pages)
    load_team_boxscores(warehouse, matchup_pages)
    rebuild_season_stats(warehouse)
    counts = [warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows")
        for t in (GAMES, PLAYERS, TEAMS, REJECTS, PAGE_REJECTS, TEAM_STATS, PLAYER_STATS)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- runs over a folder of stored tables ---------------------------------------

def _warehouse(spark: SparkSession, folder: str, job: str) -> Warehouse:
    work_root(spark)
    return Warehouse(spark, run_folder(spark, job), base=folder)


def scoreboard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the games of every scoreboard page to a warehouse over ``folder``;
    returns the games table after the load."""
    wh = _warehouse(spark, folder, "scoreboard-load")
    load_scoreboard(wh, read_table(spark, folder, "scoreboard_pages"))
    return wh.read(GAMES)


def scoreboard_event_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Append the page games (with a load timestamp) to a warehouse over
    ``folder`` and return the typed event rows of every usable page."""
    wh = _warehouse(spark, folder, "scoreboard-flatten")
    return SB.scoreboard_event_flatten(load_scoreboard(wh, read_table(spark, folder, "scoreboard_pages")))


def scoreboard_page_rejects_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Log unusable scoreboard pages in the page reject table; returns the log."""
    wh = _warehouse(spark, folder, "page-rejects")
    pages = read_table(spark, folder, "scoreboard_pages")
    log_page_rejects(wh, pages)
    return wh.read(PAGE_REJECTS, schemas.PAGE_REJECTS)


def incremental_game_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the scoreboard pages into the games table; returns each game's state."""
    wh = _warehouse(spark, folder, "game-refresh")
    refresh_games(wh, read_table(spark, folder, "scoreboard_pages"))
    return wh.read(GAMES).select("game_id", "status", "season", "home_team_id", "away_team_id",
                                 "home_team_score", "away_team_score",
                                 F.col("load_ts").alias("version_ts"))


def stale_scheduled_cleanup(spark: SparkSession, folder: str,
                            as_of: str = "2025-03-22 00:00:00") -> DataFrame:
    """Rewrite the games table without stale scheduled rows; returns the kept rows."""
    wh = _warehouse(spark, folder, "stale-cleanup")
    drop_stale_scheduled(wh, as_of)
    return wh.read(GAMES).select("game_id", "status", "date", "load_ts")


def _rejects_of(spark: SparkSession, folder: str, target: str, best_pages) -> DataFrame:
    wh = _warehouse(spark, folder, f"{target}-rejects")
    pages = read_table(spark, folder, "player_pages" if target == PLAYERS else "matchup_pages")
    best = best_pages(pages).checkpoint()
    rejects = BP.page_rejects(best, target)
    wh.append(schemas.typed(rejects, schemas.BAD_GAMEIDS), REJECTS)
    return rejects


def player_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose player pages are all unusable, appended to the reject log."""
    return _rejects_of(spark, folder, PLAYERS, BP.best_player_pages)


def matchup_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose matchup pages are all unusable, appended to the reject log."""
    return _rejects_of(spark, folder, TEAMS, BP.best_matchup_pages)


def player_boxscore_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending player pages; returns the rows this run appended."""
    wh = _warehouse(spark, folder, "player-load")
    load_player_boxscores(wh, read_table(spark, folder, "player_pages"))
    return wh.read(PLAYERS).join(
        read_table(spark, folder, "player_pages").select("game_id").distinct(), "game_id", "left_semi")


def team_boxscore_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending matchup pages; returns the team rows of the loaded games."""
    wh = _warehouse(spark, folder, "team-load")
    load_team_boxscores(wh, read_table(spark, folder, "matchup_pages"))
    return wh.read(TEAMS).join(
        read_table(spark, folder, "matchup_pages").select("game_id").distinct(), "game_id", "left_semi")


def nightly_stats_refresh(spark: SparkSession, folder: str,
                          as_of: str = "2025-03-22 00:00:00") -> DataFrame:
    """The nightly job over ``folder``: games, box scores, then season tables."""
    wh = _warehouse(spark, folder, "nightly")
    return nightly_refresh(wh, read_table(spark, folder, "scoreboard_pages"),
                           read_table(spark, folder, "player_pages"),
                           read_table(spark, folder, "matchup_pages"), as_of)
