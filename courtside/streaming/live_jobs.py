"""Structured Streaming jobs over arriving live snapshot files.

* :func:`start_upset_alerts` - one alert per game.  Each micro-batch leaves out
  the games that the alert table already holds and adds the rest, so a row
  counts however late it comes, and the stream itself keeps no state.
* :func:`start_live_refresh` - keeps the current live-games table: each
  micro-batch writes a new version holding the games of the newest snapshot
  seen so far (a late, older snapshot never wins).
* :func:`start_live_state` - keeps every game's newest live state: each
  micro-batch appends its newest row per game, and every COMPACT_EVERY-th one
  merges the table into a new version, so a batch costs what arrived in it.
* :func:`start_game_swings` - keeps each game's lead changes and comebacks: each
  micro-batch stores its scores and works out anew the games it touched, so
  neither order nor lateness of the rows matters.

The jobs write numbered segments of a :class:`Warehouse`; segment
``n`` is written by batch ``n`` and reads only segments before it, so a batch
re-run after a failure writes a new attempt of the same segment with the same
content, and readers take the newest committed attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside import schemas
from courtside.operators import live as L
from courtside.sources.tables import Warehouse

SNAPSHOT_DDL = "snapshot_ts timestamp, received_ts timestamp, html string"
ALERT_TABLE = "upset_alerts"
LIVE_GAMES_TABLE = "live_games"
LIVE_STATE_TABLE = "live_state"
SCORES_TABLE = "live_scores"
SWINGS_TABLE = "game_swings"
COMPACT_EVERY = 200

# Stored live rows: the realtime table's 49 columns with the snapshot's times
# (received_ts orders snapshots taken at the same time).
STORED_LIVE_COLUMNS = ([("snapshot_ts", "timestamp"), ("received_ts", "timestamp")]
                       + schemas.GAME_SUMMARIES_REALTIME)
_STORED = [c for c, _ in STORED_LIVE_COLUMNS]
ALERT_TYPES = [("game_id", "bigint"), ("snapshot_ts", "timestamp"), ("home_team_abbr", "string"), ("home_team_score", "int"),
               ("away_team_abbr", "string"), ("away_team_score", "int"), ("display_clock", "string"), ("message", "string")]
SCORE_TYPES = [("game_id", "bigint"), ("snapshot_ts", "timestamp"), ("home_team_score", "int"), ("away_team_score", "int")]
SWING_TYPES = [("game_id", "bigint"), ("last_ts", "timestamp"), ("home_team_score", "int"), ("away_team_score", "int"), ("lead_changes", "int"),
               ("home_largest_lead", "int"), ("away_largest_lead", "int"), ("comeback", "int"), ("batch", "bigint")]


def snapshot_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of snapshot rows from parquet files arriving in ``source_dir`` (a folder or a pattern), in any order."""
    reader = spark.readStream.schema(SNAPSHOT_DDL).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _stored(events: DataFrame) -> DataFrame:
    return events.select(*_STORED)


def newest_snapshot_rows(batch: DataFrame) -> DataFrame:
    """Games of the batch's newest snapshot plus one marker row (game_id NULL)
    that stands for the snapshot itself, so an empty snapshot still counts."""
    newest = L.newest_snapshot(batch)
    games = L.one_row_per_game(L.live_events(newest), ["game_id"])
    marker = newest.select(F.lit(None).cast("bigint").alias("game_id"), "snapshot_ts", "received_ts")
    return _stored(games).unionByName(marker, allowMissingColumns=True)


def refresh_current(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of the newest snapshot among the previous table and the batch.

    The newest key is one row, so joining on it is a broadcast of one row."""
    candidates = previous.select(*_STORED).unionByName(newest_snapshot_rows(batch))
    newest = candidates.agg(F.max(L.snapshot_key()).alias("k"))
    return (candidates.join(F.broadcast(newest), L.snapshot_key() == F.col("k"))
            .drop("k").dropDuplicates(["game_id"]))


def latest_states(rows: DataFrame) -> DataFrame:
    """Each game's newest stored live row.

    Order: greatest snapshot_ts, then greatest received_ts; identical repeats
    change nothing.  Pre-aggregated per game on the map side."""
    carried = [c for c in _STORED if c != "game_id"]
    best = F.max(F.struct(L.snapshot_key().alias("k"), *[F.col(c) for c in carried])).alias("b")
    return (rows.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(best)
            .select("game_id", *[F.col(f"b.{c}").alias(c) for c in carried]))


def _write_current(warehouse: Warehouse):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous = warehouse.read(LIVE_GAMES_TABLE, STORED_LIVE_COLUMNS, before=batch_id)
        warehouse.write_segment(refresh_current(previous, batch), LIVE_GAMES_TABLE, "replace", batch_id)
    return per_batch


def _write_states(warehouse: Warehouse, compact_every: int):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows, kind = _stored(L.live_events(batch)), "append"
        if batch_id % compact_every == 0:
            previous = warehouse.read(LIVE_STATE_TABLE, STORED_LIVE_COLUMNS, before=batch_id)
            rows, kind = previous.select(*_STORED).unionByName(rows), "replace"
        warehouse.write_segment(latest_states(rows), LIVE_STATE_TABLE, kind, batch_id)
    return per_batch


def _write_alerts(warehouse: Warehouse, compact_every: int):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        alerted = warehouse.read(ALERT_TABLE, ALERT_TYPES, before=batch_id)
        first = F.min(F.struct("snapshot_ts", *[c for c in L.ALERT_COLUMNS if c not in ("game_id", "snapshot_ts")])).alias("first")
        alerts = (L.upset_alert_rows(batch).groupBy("game_id").agg(first).select("game_id", "first.*")
                  .join(alerted.select("game_id"), "game_id", "left_anti"))
        kind = "append"
        if batch_id % compact_every == 0:
            alerts, kind = alerted.unionByName(alerts), "replace"
        warehouse.write_segment(alerts, ALERT_TABLE, kind, batch_id)
    return per_batch


def newest_swings(swings: DataFrame) -> DataFrame:
    """Each game's row of the last batch that touched it."""
    names = [name for name, _ in SWING_TYPES if name != "game_id"]
    return swings.groupBy("game_id").agg(F.max_by(F.struct(*names), "batch").alias("s")).select("game_id", "s.*")


def _write_swings(warehouse: Warehouse, compact_every: int):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        compact = batch_id % compact_every == 0
        earlier = warehouse.read(SCORES_TABLE, SCORE_TYPES, before=batch_id)
        scores = L.score_states(batch)
        merged = L.score_states(earlier.unionByName(scores)) if compact else scores
        warehouse.write_segment(merged, SCORES_TABLE, "replace" if compact else "append", batch_id)
        stored = warehouse.read(SCORES_TABLE, SCORE_TYPES, before=batch_id + 1)
        touched = stored.join(scores.select("game_id").distinct(), "game_id", "left_semi")
        swings = L.game_swings(L.score_states(touched)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        if compact:
            swings = newest_swings(warehouse.read(SWINGS_TABLE, SWING_TYPES, before=batch_id).unionByName(swings))
        warehouse.write_segment(swings, SWINGS_TABLE, "replace" if compact else "append", batch_id)
    return per_batch


def start_upset_alerts(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str,
                       available_now: bool = False, interval: str = "45 seconds", compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    writer = (snapshots.writeStream.foreachBatch(_write_alerts(warehouse, compact_every))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_game_swings(states: DataFrame, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = False, interval: str = "45 seconds", compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    writer = (states.writeStream.foreachBatch(_write_swings(warehouse, compact_every))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_live_refresh(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str,
                       available_now: bool = False, interval: str = "45 seconds") -> StreamingQuery:
    writer = (snapshots.writeStream.foreachBatch(_write_current(warehouse))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_live_state(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str,
                     available_now: bool = False, interval: str = "45 seconds", compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    writer = (snapshots.writeStream.foreachBatch(_write_states(warehouse, compact_every))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_live_games(warehouse: Warehouse) -> DataFrame:
    """The current live-games table (marker row dropped)."""
    return (warehouse.read(LIVE_GAMES_TABLE, STORED_LIVE_COLUMNS)
            .where(F.col("game_id").isNotNull()).select(*L.LIVE_GAME_COLUMNS))


def read_live_state(warehouse: Warehouse) -> DataFrame:
    return latest_states(warehouse.read(LIVE_STATE_TABLE, STORED_LIVE_COLUMNS)).select(
        "game_id", "snapshot_ts", "status", "period", "display_clock", "home_team_score",
        "away_team_score", "home_team_win_pct", "away_team_win_pct")


def read_alerts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(ALERT_TABLE, ALERT_TYPES).select(*L.ALERT_COLUMNS)


def read_swings(warehouse: Warehouse) -> DataFrame:
    return newest_swings(warehouse.read(SWINGS_TABLE, SWING_TYPES)).drop("batch")
