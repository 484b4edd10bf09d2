"""Previews, adjusted ratings, winning chances and clean player lines; small rows are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtside.operators import adjusted_ratings as AR
from courtside.operators import player_lines as PL
from courtside.operators import previews
from courtside.operators import win_chance as WC
from courtside.plans import outlook_sql as OS
from courtside.plans import outlooks as O
from courtside.sources.tables import Warehouse, read_table
from tests.compare import assert_same, duck


def test_previews_and_player_lines_equal_their_sql(spark, tables_dir):
    for name in ("sf0.01", "odd"):
        con = duck(tables_dir(name))
        assert_same(O.upcoming_game_previews(spark, tables_dir(name)), con, OS.UPCOMING_GAME_PREVIEWS_SQL)
        assert_same(O.canonical_player_lines(spark, tables_dir(name)), con, OS.CANONICAL_PLAYER_LINES_SQL)


def test_previews_read_only_seasons_with_games_ahead(spark):
    """Small tables made up for the test: an earlier season, games without season or team, and a team row stored twice."""
    games = [(1, "Final", 2025, "2025-03-01", 10, 11, 80, 70), (2, "Final", 2025, "2025-03-05", 11, 10, 60, 66), (3, "Final", 2024, "2024-03-01", 10, 11, 50, 90),
             (4, "Final", None, "2025-03-02", 10, 11, 50, 90), (5, "Final", 2025, "2025-03-06", None, 11, 50, 90),
             (6, "Scheduled", 2025, "2025-04-01", 10, 11, 0, 0), (7, "Scheduled", None, "2025-04-01", 10, 11, 0, 0), (8, "Scheduled", 2025, "2025-04-01", None, 12, 0, 0)]
    columns = "game_id long, status string, season int, date string, home_team_id long, away_team_id long, home_team_score int, away_team_score int"
    games = spark.createDataFrame(games, columns).selectExpr("*", "null postseason_tourney", "timestamp '2025-03-10' load_ts").withColumn("date", F.to_date("date"))
    box = spark.createDataFrame([(1, 10, 80, 70, 50.0, 0.0), (1, 10, 80, 70, 50.0, -0.0), (1, 10, 80, 70, 50.0, None), (2, 10, 66, 60, 100.0, 1.0), (3, 10, 50, 90, 50.0, 1.0)],
                                "game_id long, team_id long, pts int, pts_opp int, poss double, net_rtg double")
    found = previews.upcoming_games(games, box, "2025-03-22")
    assert sorted(tuple(r)[:1] + tuple(r)[5:] for r in found.collect()) == [
        (6, 2, 0, 27, 13.0, 1, 2, 26, None, 2, 2), (7, 0, 0, None, None, 0, 0, None, None, 0, 0), (8, 0, 0, None, None, 0, 0, None, None, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("Join LeftSemi" in line and "season" in line for line in plan)
    assert not any("Aggregate" in line and "net_rtg" in line for line in plan)


def test_every_player_line_is_merged_or_rejected(spark, tables_dir):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="lines-"))
    lines = read_table(spark, tables_dir("odd"), "player_boxscores")
    O.refresh_player_lines(warehouse, lines, read_table(spark, tables_dir("odd"), "game_summaries"))
    merged = warehouse.read(O.LINES).selectExpr("sum(lines)").first()[0]
    rejected = warehouse.read(O.LINE_REJECTS).count()
    assert rejected > 0 and merged + rejected == lines.count()


def test_an_id_is_restored_only_if_the_name_has_one(spark, tables_dir):
    games = read_table(spark, tables_dir("sf0.001"), "game_summaries").limit(0)
    rows = [(1, "A", 5, "ann"), (2, "A", None, "ann"), (1, "A", 6, "bo"), (2, "A", 7, "bo"), (3, "A", None, "bo"), (3, "B", None, "ann")]
    lines = spark.createDataFrame(rows, "game_id long, team_abbr string, player_id long, player_key string")
    found = PL.restore_ids(lines, games)
    assert {(r.game_id, r.team_abbr, r.player_key): r.player_id for r in found.collect() if r.game_id > 1} == {
        (2, "A", "ann"): 5, (2, "A", "bo"): 7, (3, "A", "bo"): None, (3, "B", "ann"): None}


def dense_ratings(pairs: pd.DataFrame) -> dict:
    """The same regression with one row per game sum and the normal equations written out."""
    teams = sorted({*pairs.team_id, *pairs.opp_team_id})
    mean = pairs.ortg.sum() / pairs.games.sum()
    design = np.zeros((len(pairs), 2 * len(teams) + 1))
    for i, row in enumerate(pairs.itertuples()):
        design[i, teams.index(row.team_id)] = 1
        design[i, len(teams) + teams.index(row.opp_team_id)] = -1
        design[i, -1] = row.site
    ridge = np.diag([1.0] * (2 * len(teams)) + [0.0])
    weighted = design.T * pairs.games.to_numpy()
    found = np.linalg.lstsq(weighted @ design + ridge, design.T @ (pairs.ortg - pairs.games * mean).to_numpy(), rcond=None)[0]
    return {t: (mean + found[i], mean - found[len(teams) + i]) for i, t in enumerate(teams)}


def test_ratings_solve_the_normal_equations(spark, tables_dir):
    box, games = (read_table(spark, tables_dir("sf0.01"), t) for t in ("team_boxscores", "game_summaries"))
    pairs = AR.pair_sums(box, games).toPandas()
    found = AR.adjusted_ratings(box.union(box), games).toPandas()
    assert len(found) and not found.duplicated(["season", "team_id"]).any()
    for season, part in pairs.groupby("season"):
        expected = dense_ratings(part)
        rows = found[found.season == season]
        assert set(rows.team_id) == set(expected) and rows.games.sum() == part.games.sum()
        for row in rows.itertuples():
            assert np.allclose((row.adj_off, row.adj_def), expected[row.team_id], rtol=1e-8)


def test_ratings_of_teams_that_never_meet_on_neutral_ground():
    pairs = pd.DataFrame({"season": 2020, "team_id": [1, 2, 3], "opp_team_id": [2, 1, 4], "site": 0, "games": 1, "ortg": [110.0, 90.0, 100.0]})
    found = AR.solve_season(pairs, 1.0).set_index("team_id")
    assert found.adj_off[1] > 100 > found.adj_off[2] and found.games[4] == 0
    assert np.allclose(found.loc[[3, 4], ["adj_off", "adj_def"]], 100)


def test_win_chances_beat_even_odds_on_a_later_season(spark, tables_dir):
    folder = tables_dir("sf0.1")
    chances = O.live_win_probability(spark, folder).toPandas()
    results = WC.outcomes(read_table(spark, folder, "game_summaries")).toPandas()
    assert not chances.duplicated(["game_id", "snapshot_ts"]).any() and chances.home_win_prob.between(0, 1).all()
    decided = chances.merge(results.dropna(subset="home_won"), on="game_id")
    assert ((decided.home_win_prob - decided.home_won) ** 2).mean() < 0.18


def test_win_chance_of_unreadable_states(spark, tables_dir):
    log = read_table(spark, tables_dir("sf0.01"), "live_game_log")
    results = WC.outcomes(read_table(spark, tables_dir("sf0.01"), "game_summaries"))
    blank = spark.createDataFrame([(1, "In Progress", None, "soon", None, float("nan")), (2, "In Progress", 2, None, 50, None)],
                                  "game_id long, status string, period int, display_clock string, home_team_score int, home_team_win_pct double")
    states = WC.running_states(log.limit(0).unionByName(blank, allowMissingColumns=True))
    for model in (WC.fit(WC.running_states(log), results), WC.fit(states, results)):
        assert all(0 <= r.home_win_prob <= 1 for r in WC.estimate(model, states).collect())
        assert WC.estimate(model, states).count() == 2


def test_forecasts_ignore_later_scores(spark, tables_dir, tmp_path):
    folder = tables_dir("sf0.01")
    games = read_table(spark, folder, "game_summaries")
    first = O.game_forecasts(spark, folder).toPandas()
    assert not first.game_id.duplicated().any() and first.home_win_prob.between(0, 1).all()
    day = first.date.sort_values().iloc[len(first) // 2]
    turned = games.withColumns({f"{side}_team_score": F.when(F.col("date") >= F.lit(day), F.col(f"{other}_team_score")).otherwise(F.col(f"{side}_team_score"))
                                for side, other in (("home", "away"), ("away", "home"))})
    turned.write.parquet(f"{tmp_path}/game_summaries.parquet")
    second = O.game_forecasts(spark, str(tmp_path)).toPandas().merge(first, on="game_id", suffixes=("", "_first"))
    early = second[second.date <= day]
    assert len(early) and (early.home_win_prob - early.home_win_prob_first).abs().max() < 1e-5


def test_forecasts_find_the_better_team(spark, tables_dir, tmp_path):
    """In a league made up for the test, the team with the better share of wins so far wins four games in five."""
    draw, rows = np.random.default_rng(3), []
    for season in (2023, 2024, 2025):
        wins, played = np.zeros(40), np.zeros(40)
        for day in range(50):
            teams, share = draw.permutation(40), wins / np.maximum(played, 1)
            for home, away in teams.reshape(-1, 2).tolist():
                likely = 0.5 if share[home] == share[away] else 0.8 if share[home] > share[away] else 0.2
                won = draw.random() < likely
                rows.append((len(rows), season, pd.Timestamp(season, 1, 1) + pd.Timedelta(days=day), home, away, 70 + 5 * int(won), 70 + 5 * int(not won)))
                wins[[home, away]] += won, not won
            played += 1
    league = pd.DataFrame(rows, columns=["game_id", "season", "date", "home_team_id", "away_team_id", "home_team_score", "away_team_score"])
    made = spark.createDataFrame(league).withColumns({"status": F.lit("Final"), "date": F.to_date("date")})
    empty = read_table(spark, tables_dir("sf0.001"), "game_summaries").limit(0)
    empty.unionByName(made, allowMissingColumns=True).write.parquet(f"{tmp_path}/game_summaries.parquet")
    found = O.game_forecasts(spark, str(tmp_path)).toPandas().merge(league, on="game_id")
    assert len(found) == 1000 and ((found.home_win_prob - (found.home_team_score > found.away_team_score)) ** 2).mean() < 0.20
