"""Live snapshot reports and stream runs over a folder of stored tables.

The stream runs read ``live_snapshots.parquet`` of the folder as a file stream
(``availableNow``: every file present, then stop), write into a fresh run
folder under the session's work root, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import live as L
from courtside.schemas import ddl
from courtside.session import run_folder
from courtside.sources.tables import Warehouse, read_table
from courtside.streaming import live_jobs as J

# A stream may not start from a single file, but from a pattern that matches it; this one fits a file and a folder of files.
SNAPSHOTS = "live_snapshots.parque[t]"
GAME_LOG = "live_game_log.parque[t]"


def upset_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Second-half games where the lower-ranked team is likely to win, per snapshot."""
    return L.upset_candidates(read_table(spark, folder, "live_snapshots"))


def live_activity_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Highest period, game count and games in progress of the newest snapshot."""
    return L.live_activity_probe(read_table(spark, folder, "live_snapshots"))


def run_upset_alerts(spark: SparkSession, source_dir: str, run: str,
                     max_files: int | None = None) -> DataFrame:
    """Run the alert stream over every file in ``source_dir`` and return the alerts."""
    warehouse = Warehouse(spark, f"{run}/tables")
    stream = J.snapshot_stream(spark, source_dir, max_files)
    J.start_upset_alerts(stream, warehouse, f"{run}/checkpoints/alerts", available_now=True).awaitTermination()
    return J.read_alerts(warehouse)


def run_live_refresh(spark: SparkSession, source_dir: str, run: str,
                     max_files: int | None = None) -> DataFrame:
    warehouse = Warehouse(spark, f"{run}/tables")
    stream = J.snapshot_stream(spark, source_dir, max_files)
    J.start_live_refresh(stream, warehouse, f"{run}/checkpoints/live_games",
                         available_now=True).awaitTermination()
    return J.read_live_games(warehouse)


def run_live_state(spark: SparkSession, source_dir: str, run: str,
                   max_files: int | None = None) -> DataFrame:
    warehouse = Warehouse(spark, f"{run}/tables")
    stream = J.snapshot_stream(spark, source_dir, max_files)
    J.start_live_state(stream, warehouse, f"{run}/checkpoints/live_state",
                       available_now=True).awaitTermination()
    return J.read_live_state(warehouse)


def run_game_swings(spark: SparkSession, source_dir: str, run: str,
                    max_files: int | None = None) -> DataFrame:
    """Run the stream of lead changes over every file of live states in ``source_dir``."""
    warehouse = Warehouse(spark, f"{run}/tables")
    reader = spark.readStream.schema(ddl(J.SCORE_TYPES))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    J.start_game_swings(reader.parquet(source_dir), warehouse, f"{run}/checkpoints/game_swings",
                        available_now=True).awaitTermination()
    return J.read_swings(warehouse)


def upset_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per game from the snapshot stream, with its message."""
    return run_upset_alerts(spark, f"{folder}/{SNAPSHOTS}", run_folder(spark, "upset-alerts"))


def live_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The current live-games table after streaming every snapshot."""
    return run_live_refresh(spark, f"{folder}/{SNAPSHOTS}", run_folder(spark, "live-refresh"))


def live_game_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's newest live state after streaming every snapshot."""
    return run_live_state(spark, f"{folder}/{SNAPSHOTS}", run_folder(spark, "live-state"))


def live_game_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's lead changes, largest leads and comeback after streaming every live state."""
    return run_game_swings(spark, f"{folder}/{GAME_LOG}", run_folder(spark, "game-swings"))
