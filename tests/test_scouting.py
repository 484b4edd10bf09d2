"""Similar seasons, percentiles, rating ranges, misfiled box scores and learnt aliases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.operators import misfiled, percentiles, rating_ranges
from courtside.operators import games as G
from courtside.plans import follow_ups, scouting
from courtside.plans import scouting_sql as SQL
from courtside.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", [
    (scouting.performance_percentiles, SQL.PERFORMANCE_PERCENTILES_SQL), (follow_ups.learned_team_aliases, SQL.LEARNED_TEAM_ALIASES_SQL)])
def test_reports_equal_sql(spark, tables_dir, name, report, sql):
    assert_same(report(spark, tables_dir(name)), duck(tables_dir(name)), sql)


def test_box_scores_under_a_second_game(spark, tables_dir, tmp_path):
    """Box scores copied to the id of another game, some with a few lines changed, as a wrong load would."""
    folder = tables_dir("sf0.01")
    players, games = read_table(spark, folder, "player_boxscores"), read_table(spark, folder, "game_summaries")
    ids = [r.game_id for r in players.select("game_id").distinct().orderBy("game_id").limit(80).collect()]
    wrong = dict(zip(ids[:40], ids[40:]))
    moved = players.where(F.col("game_id").isin(list(wrong))).replace(wrong, subset=["game_id"])
    moved = moved.withColumn("pts", F.when(F.pmod(F.xxhash64("player_id", "game_id"), F.lit(25)) == 0, F.col("pts") + 1).otherwise(F.col("pts")))
    stored = players.where(~F.col("game_id").isin(ids[40:])).unionByName(moved).unionByName(moved)
    found = misfiled.misfiled_boxscores(stored, games)
    con = duck(folder)
    stored.write.parquet(str(tmp_path / "players"))
    con.execute(f"CREATE OR REPLACE VIEW player_boxscores AS SELECT * FROM read_parquet('{tmp_path}/players/*.parquet')")
    assert_same(found, con, SQL.MISFILED_BOXSCORES_SQL)
    assert found.where(F.col("suspect_game_id").isin(ids[40:])).count() >= 35


def test_percentiles_grow_day_by_day(spark):
    rows = [(2020, v) for v in (5, 5, 1, 9, None, 3)] + [(2021, 5)]
    lines = spark.createDataFrame([(s, *[v] * 6) for s, v in rows], "season int, " + ", ".join(f"{c} int" for c in percentiles.FIGURES))
    days = percentiles.value_counts(lines.where("pts < 5 or pts is null")).union(percentiles.value_counts(lines.where("pts >= 5")))
    found = {(r.season, r.pts): r.tov_pctl for r in percentiles.with_percentiles(lines, days).collect()}
    assert found == {(2020, 1): 10, (2020, 3): 30, (2020, 5): 60, (2020, 9): 90, (2020, None): None, (2021, 5): 50}


def test_rating_ranges_against_many_more_draws(spark, tables_dir, monkeypatch):
    teams, games = (read_table(spark, tables_dir("sf0.01"), n) for n in ("team_boxscores", "game_summaries"))
    found = rating_ranges.rating_ranges(teams, games).toPandas().set_index(["season", "team_id"])
    again = rating_ranges.rating_ranges(teams.union(teams).repartition(5), games).toPandas().set_index(["season", "team_id"])
    assert (found == again.loc[found.index]).all().all()
    errors = []
    for key, rows in rating_ranges.team_games(teams, games).toPandas().groupby(["season", "team_id"]):
        given = found.loc[key]
        if len(rows) == 1:
            assert given.off_low == given.off_rtg == given.off_high
        if len(rows) < 20:
            continue
        times = np.random.default_rng(9).multinomial(len(rows), np.full(len(rows), 1 / len(rows)), 20_000)
        pts, against, poss = (times @ rows[c].to_numpy() for c in rating_ranges.SUMS)
        for name, values in (("off", pts / poss), ("def", against / poss), ("net", (pts - against) / poss)):
            low, high = np.percentile(100 * values, [5, 95])
            errors += [abs(given[f"{name}_low"] - low) / (high - low), abs(given[f"{name}_high"] - high) / (high - low)]
    assert np.mean(errors) < 0.03


def test_large_team_seasons_are_drawn_in_chunks(spark):
    """A made-up team with thousands of games: the range agrees with its standard error."""
    rng = np.random.default_rng(4)
    rows = [(i, 1, int(p), 70, 70.0) for i, p in enumerate(rng.normal(70, 10, 3000))]
    teams = spark.createDataFrame(rows, "game_id long, team_id long, pts int, pts_opp int, poss double")
    games = teams.select("game_id", F.lit("Final").alias("status"), F.lit(2020).alias("season"), F.lit(None).cast("string").alias("postseason_tourney"),
                         F.current_timestamp().alias("load_ts"))
    r = rating_ranges.rating_ranges(teams, games).first()
    spread = 100 / 70 * np.std([x[2] for x in rows]) / 3000 ** 0.5
    assert abs((r.off_high - r.off_low) / (2 * 1.645 * spread) - 1) < 0.08 and r.off_low < r.off_rtg < r.off_high


def test_teams_that_share_an_abbreviation_stay_apart(spark):
    teams = spark.createDataFrame([(1, 10, "AAA"), (2, 10, "BBB"), (2, 11, "AAA"), (2, 11, "AAA"), (3, None, "BBB")], "game_id long, team_id long, team_abbr string")
    games = spark.createDataFrame([(i, "Final", 2019 + i, None, None) for i in (1, 2, 3)],
                                  "game_id long, status string, season int, postseason_tourney string, load_ts timestamp")
    found = {(r.team_id, r.team_abbr): (r.current_abbr, r.games, r.shared) for r in G.learned_aliases(teams, games).collect()}
    assert found == {(10, "AAA"): ("BBB", 1, True), (10, "BBB"): ("BBB", 1, False), (11, "AAA"): ("AAA", 1, True)}


def test_draws_are_given_out_a_few_lists_at_a_time():
    games = [{"game_id": i, "pts": 70.0 + i, "pts_opp": 70.0, "poss": 68.0} for i in range(3)]
    count = 3 * rating_ranges.LISTS_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"season": [2024] * count, "team_id": list(range(count)), "list": [games] * count,
                                        "chunks": [1] * count, "seed": list(range(count))})
    found = list(rating_ranges.drawn_sums([batch]))
    assert max(part.num_rows for part in found) == rating_ranges.LISTS_AT_ONCE
    assert [team for part in found for team in part["team_id"].to_pylist()] == list(range(count))
