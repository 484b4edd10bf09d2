"""Season ratings of teams with the range that chance allows.

The range comes from drawing a team's games of the season anew, with replacement,
DRAWS times.  A game enters as its sums, so its rows are drawn together.  A team season
of more than CHUNK games is dealt into chunks, which several tasks draw from: then each
chunk draws a Poisson number of games about its size, and the sums are added up.

Draws start from a hash of season, team and chunk, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators import games as G

DRAWS = 2_000
CHUNK = 512
LISTS_AT_ONCE = 64  # lists whose draws a task holds at the same time
SUMS = ["pts", "pts_opp", "poss"]
LOW, HIGH = 5, 95
GAME_COLUMNS = ["status", "season", "postseason_tourney", "load_ts"]


def team_games(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """One row per season, team and final game with its points and possessions."""
    final = G.canonical_games(games.select("game_id", *GAME_COLUMNS), GAME_COLUMNS).where(F.col("status") == G.FINAL)
    rows = team_box.distinct().where("team_id is not null and poss > 0 and poss < double('infinity')")
    return rows.join(final.select("game_id", "season"), "game_id").groupBy("season", "team_id", "game_id").agg(
        *(F.sum(c).cast("double").alias(c) for c in SUMS))


def drawn_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of games, DRAWS times the three sums of games drawn from it."""
    for part in (batch.slice(at, LISTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, LISTS_AT_ONCE)):
        sums = draw(part["list"], part["chunks"], part["seed"])
        yield pa.RecordBatch.from_arrays([part["season"], part["team_id"], sums], ["season", "team_id", "sums"])


def draw(games: pa.Array, chunks: pa.Array, seeds: pa.Array) -> pa.Array:
    found = []
    for rows, parts, seed in zip(games, chunks.to_pylist(), seeds.to_pylist()):
        values = np.stack([rows.values.field(c).to_numpy() for c in SUMS], axis=1)
        rng = np.random.default_rng(seed % 2 ** 64)
        size = len(values) if parts == 1 else rng.poisson(len(values), DRAWS)
        times = rng.multinomial(size, np.full(len(values), 1 / len(values)), None if parts > 1 else DRAWS)
        found.append((times @ values).ravel())
    return pa.array(found, pa.list_(pa.float64()))


def bounds(parts: pd.DataFrame) -> pd.DataFrame:
    """The percentiles of each rating over all draws of one team season."""
    pts, against, poss = np.sum([np.asarray(s) for s in parts["sums"]], axis=0).reshape(DRAWS, len(SUMS)).T
    drawn = {"off": 100 * pts / poss, "def": 100 * against / poss, "net": 100 * (pts - against) / poss}
    found = {"season": [parts.season.iloc[0]], "team_id": [parts.team_id.iloc[0]]}
    for name, values in drawn.items():
        found[f"{name}_low"], found[f"{name}_high"] = ([x] for x in np.percentile(values, [LOW, HIGH]))
    return pd.DataFrame(found)


def in_order(rows: str) -> list[Column]:
    """The sums of an array of structs, added from first to last."""
    def total(name: str) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda done, row: done + row[name]).alias(name)

    return [total(name) for name in SUMS]


def rating_ranges(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Offensive, defensive and net rating per season and team, each with its 5th and 95th percentile."""
    rows = team_games(team_box, games).checkpoint()
    seasons = rows.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("games"))
    seasons = seasons.withColumn("chunks", F.ceil(F.col("games") / CHUNK).cast("int"))
    dealt = rows.join(seasons.select("season", "team_id", "chunks"), ["season", "team_id"]).withColumn(
        "chunk", F.pmod(F.xxhash64("game_id"), F.col("chunks")))
    lists = dealt.groupBy("season", "team_id", "chunk", "chunks").agg(F.sort_array(F.collect_list(F.struct("game_id", *SUMS))).alias("list"))
    # Added up in the order of games and chunks, as a sum of doubles depends on it.
    chunk_sums = lists.select("season", "team_id", F.struct("chunk", *in_order("list")).alias("part"))
    totals = chunk_sums.groupBy("season", "team_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "season", "team_id", *in_order("parts"))
    drawn = lists.select("season", "team_id", "list", "chunks", F.xxhash64("season", "team_id", "chunk").alias("seed")).mapInArrow(
        drawn_sums, "season int, team_id bigint, sums array<double>")
    sides = ("off", "def", "net")
    ranges = drawn.groupBy("season", "team_id").applyInPandas(
        bounds, "season int, team_id bigint, " + ", ".join(f"{s}_{end} double" for s in sides for end in ("low", "high")))
    rating = {"off": F.col("pts"), "def": F.col("pts_opp"), "net": F.col("pts") - F.col("pts_opp")}
    return seasons.join(totals, ["season", "team_id"]).join(ranges, ["season", "team_id"]).select("season", "team_id", "games", *(column for s in sides for column in (
        (100 * rating[s] / F.col("poss")).alias(f"{s}_rtg"), F.col(f"{s}_low"), F.col(f"{s}_high"))))
