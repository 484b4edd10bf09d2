"""What is left to do or to look into: pages to fetch again, alerts not sent yet, games whose
stored points disagree, box scores under a wrong game, and renamed teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import histories
from courtside.operators import live as L
from courtside.operators import misfiled
from courtside.operators import scoreboard as SB
from courtside.session import run_folder, work_root
from courtside.sources.tables import Warehouse, read_table

ALERT_LOG = "alert_log"
ALIASES = "team_aliases"


def scoreboard_fetch_plan(spark: SparkSession, folder: str, as_of: str = "2025-03-22 00:00:00") -> DataFrame:
    """Scoreboard pages for the next run: those of scheduled dates, and those
    with an unusable fetch that no later usable one made good."""
    games = G.stale_scheduled_cleanup(read_table(spark, folder, "game_summaries"), as_of)
    scheduled = G.date_work_list(games).select(*SB.PAGE_KEYS, F.lit(True).alias("scheduled"))
    fetches = SB.parsed_pages(read_table(spark, folder, "scoreboard_fetch_log")).select(*SB.PAGE_KEYS, "fetched_ts", "usable")
    usable = F.max(F.when(F.col("usable"), F.col("fetched_ts"))).over(Window.partitionBy(*SB.PAGE_KEYS))
    still_open = ~F.col("usable") & (F.col("last_usable").isNull() | (F.col("fetched_ts") >= F.col("last_usable")))
    failed = (fetches.withColumn("last_usable", usable).where(still_open)
              .groupBy(*SB.PAGE_KEYS).agg(F.countDistinct("fetched_ts").alias("rejected_fetches")))
    return scheduled.join(failed, SB.PAGE_KEYS, "full").select(
        *SB.PAGE_KEYS, F.coalesce("scheduled", F.lit(False)).alias("scheduled"),
        F.col("rejected_fetches").isNotNull().alias("retry"),
        F.coalesce("rejected_fetches", F.lit(0)).cast("bigint").alias("rejected_fetches"))


def unsent_alerts(states: DataFrame, sent: DataFrame) -> DataFrame:
    """The first upset alert of each game that has none in ``sent`` yet."""
    home, away = L.upset_branches()
    alerts = states.where(home | away).select("game_id", "snapshot_ts", L.alert_message(blank=True).alias("message"))
    first = F.min(F.struct("snapshot_ts", "message")).alias("first")
    return alerts.join(sent.select("game_id"), "game_id", "left_anti").groupBy("game_id").agg(first).select("game_id", "first.*")


def unsent_upset_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Append the alerts still to be sent to the alert log, and return them."""
    alerts = unsent_alerts(read_table(spark, folder, "live_game_log"), read_table(spark, folder, "sent_alerts"))
    log = Warehouse(spark, run_folder(spark, "unsent-alerts"))
    log.append(alerts, ALERT_LOG)
    return log.read(ALERT_LOG)


def boxscore_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each final game and side with its points by the games, team and player tables."""
    games = read_table(spark, folder, "game_summaries")
    final = G.canonical_games(games, ["game_id", "status", "season", "home_team_id", "away_team_id", "home_team_score", "away_team_score"])
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_team_id").alias("team_id"),
                                         F.col(f"{side}_team_score").alias("game_pts")) for side in ("home", "away"))))
    final = final.where(F.col("status") == G.FINAL).select("game_id", "season", sides.alias("s")).select("game_id", "season", "s.*")
    keys = ["game_id", "team_id"]
    teams = read_table(spark, folder, "team_boxscores").groupBy(*keys).agg(
        F.max("pts").alias("team_pts"), (F.max("pts") != F.min("pts")).alias("unequal"))
    lines = G.distinct_rows(read_table(spark, folder, "player_boxscores"), [*keys, "pts"])
    players = lines.groupBy(*keys).agg(F.sum("pts").alias("player_pts"))
    points = [F.col(c) for c in ("game_pts", "team_pts", "player_pts")]
    differ = F.coalesce(F.greatest(*points) != F.least(*points), F.lit(False)) | F.coalesce("unequal", F.lit(False))
    missing = points[0].isNull() | points[1].isNull() | points[2].isNull()
    return final.join(teams, keys, "left").join(players, keys, "left").select(
        "game_id", "side", "season", "team_id", *points,
        F.when(differ, "differ").when(missing, "incomplete").otherwise("agree").alias("verdict"))


def misfiled_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of games that hold the same box score, and which of the two is wrong."""
    work_root(spark)
    return misfiled.misfiled_boxscores(read_table(spark, folder, "player_boxscores"), read_table(spark, folder, "game_summaries"))


def learned_team_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Write every abbreviation of each team with its current one to a table, and return it."""
    warehouse = Warehouse(spark, run_folder(spark, "team-aliases"))
    warehouse.replace(G.learned_aliases(read_table(spark, folder, "team_boxscores"), read_table(spark, folder, "game_summaries")), ALIASES)
    return warehouse.read(ALIASES)


def game_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated history of each game's status, date and score."""
    return histories.state_history(read_table(spark, folder, "game_summaries"))


def upset_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How often each setting of the upset alert would have been right, and what it would have missed."""
    return histories.alert_backtest(read_table(spark, folder, "live_game_log"), read_table(spark, folder, "game_summaries"))
