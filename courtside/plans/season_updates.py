"""Season tables kept up to date by rebuilding only the seasons that a load touched.

Every rebuild writes its seasons beside the earlier ones, in folders by season.  A
small table then says which write is current for which season.  It is written last,
so a run that stops half-way changes nothing, and untouched seasons stay as they lie.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import player_stats as P
from courtside.operators import team_stats as TS
from courtside.plans.loads import GAMES, PLAYER_STATS, PLAYERS, TEAM_STATS, TEAMS
from courtside.plans.season_reports import SeasonInputs
from courtside.session import run_folder
from courtside.sources.tables import Warehouse, path_exists

VERSIONS = "season_versions"
VERSION_COLUMNS = [("table_name", "string"), ("season", "int"), ("version", "string")]
STORED_UNTIL = "2025-03-01 00:00:00"
MOST_SENT = 2_000_000  # games whose ids may be sent to all tasks


def loaded(games: DataFrame, since: datetime | str) -> DataFrame:
    """Final rows, with ``fresh``: whether they were loaded after ``since``."""
    return games.where(F.col("status") == G.FINAL).withColumn("fresh", F.col("load_ts") > F.lit(str(since)).cast("timestamp"))


def touched_seasons(games: DataFrame, since: datetime | str) -> DataFrame:
    """Each season on final rows, with ``touched_games``: games with a final row loaded after ``since`` that also have one of the season.

    All final rows of a game count, as the preferred one may have moved to another season."""
    rows = loaded(games, since).groupBy("game_id", "season").agg(F.max("fresh").alias("fresh"))
    touched = rows.where("fresh").select("game_id", F.lit(True).alias("touched")).distinct()
    return rows.join(touched, "game_id", "left").groupBy("season").agg(F.count("touched").alias("touched_games"))


def season_tables(games: DataFrame, team_box: DataFrame, player_box: DataFrame) -> dict[str, DataFrame]:
    """The team and player season tables.  A player is shown by a name of the same season, so seasons don't depend on one another."""
    inputs = SeasonInputs(games, team_box, player_box)
    inputs.checkpoint_team_sums()
    return {TEAM_STATS: TS.team_season_stats(inputs.team_staged(), inputs.team_names()),
            PLAYER_STATS: P.player_season_stats(inputs.named_player_staged(("player_id", "season")))}


def rebuild(warehouse: Warehouse, games: DataFrame, seasons: list[int] | None = None) -> None:
    """Write the rows of some seasons (default: all) and make them current."""
    team_box, player_box = warehouse.read(TEAMS), warehouse.read(PLAYERS)
    found = seasons
    if seasons is None:
        found = [row.season for row in games.select("season").distinct().collect()]
    else:
        # A game may have final rows of several seasons; it counts in that of its preferred row.
        columns = ["status", "season", "postseason_tourney", "load_ts"]
        wanted = G.canonical_games(games.select("game_id", *columns), columns).where(F.col("season").isin(seasons)).select("game_id").checkpoint()
        games = games.join(wanted, "game_id", "left_semi")
        if wanted.count() <= MOST_SENT:  # leaves out other seasons' lines before they are shuffled; else the joins with the games do it
            team_box, player_box = (table.join(F.broadcast(wanted), "game_id", "left_semi") for table in (team_box, player_box))
    spark, version, rows = warehouse.spark, uuid.uuid4().hex, []
    for name, table in season_tables(games, team_box, player_box).items():
        path = f"{warehouse.root}/{name}/{version}"
        table.write.partitionBy("season").parquet(path)
        rows += [(name, season, version if path_exists(spark, f"{path}/season={season}") else None) for season in found]
    written = spark.createDataFrame(rows, "table_name string, season int, version string")
    kept = warehouse.read(VERSIONS, VERSION_COLUMNS).join(F.broadcast(written), ["table_name", "season"], "left_anti")
    warehouse.replace(kept.unionByName(written).coalesce(1), VERSIONS)


def current(warehouse: Warehouse, name: str) -> DataFrame | None:
    """The current rows of a season table; None if it has none."""
    versions: dict[str, list[int]] = {}
    for row in warehouse.read(VERSIONS, VERSION_COLUMNS).where((F.col("table_name") == name) & F.col("version").isNotNull()).collect():
        versions.setdefault(row.version, []).append(row.season)
    parts = [warehouse.spark.read.parquet(f"{warehouse.root}/{name}/{version}").where(F.col("season").isin(seasons))
             for version, seasons in sorted(versions.items())]
    found = parts[0] if parts else None
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def refresh_seasons(warehouse: Warehouse, since: datetime | str) -> DataFrame:
    """Rebuild the seasons touched by loads after ``since``; tables that are absent are first built from the loads before.

    Returns each season with what was done and the rows that its tables hold now."""
    games = warehouse.read(GAMES)
    if warehouse.read(VERSIONS, VERSION_COLUMNS).isEmpty():
        rebuild(warehouse, games.where(F.col("load_ts") <= F.lit(str(since)).cast("timestamp")))
    seasons = touched_seasons(games, since).checkpoint()
    touched = [row.season for row in seasons.where("touched_games > 0").collect()]
    if touched:
        rebuild(warehouse, games, touched)
    for name, rows in ((TEAM_STATS, "team_rows"), (PLAYER_STATS, "player_rows")):
        table = current(warehouse, name)
        if table is None:
            seasons = seasons.withColumn(rows, F.lit(0).cast("long"))
        else:
            seasons = seasons.join(table.groupBy("season").agg(F.count(F.lit(1)).alias(rows)), "season", "left").na.fill(0, [rows])
    return seasons.select("season", (F.col("touched_games") > 0).alias("rebuilt"), "touched_games", "team_rows", "player_rows")


def season_tables_refresh(spark: SparkSession, folder: str, since: str = STORED_UNTIL) -> DataFrame:
    """Bring the stored season tables up to date with the loads after ``since``."""
    return refresh_seasons(Warehouse(spark, run_folder(spark, "season-tables"), base=folder), since)
