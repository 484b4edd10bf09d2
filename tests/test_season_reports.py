"""Season reports against their SQL statement, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import season_reports as R
from courtside.plans import season_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("segment_membership", S.SEGMENT_MEMBERSHIP_SQL),
    ("team_minutes_preagg", S.TEAM_MINUTES_PREAGG_SQL),
    ("team_alias_canonicalization", S.TEAM_ALIAS_CANONICALIZATION_SQL),
    ("team_season_record", S.TEAM_SEASON_RECORD_SQL),
    ("team_season_box_averages", S.TEAM_SEASON_BOX_AVERAGES_SQL),
    ("team_season_efficiency", S.TEAM_SEASON_EFFICIENCY_SQL),
    ("team_four_factors", S.TEAM_FOUR_FACTORS_SQL),
    ("player_season_totals", S.PLAYER_SEASON_TOTALS_SQL),
    ("player_per40_rates", S.PLAYER_PER40_RATES_SQL),
    ("player_shooting_efficiency", S.PLAYER_SHOOTING_EFFICIENCY_SQL),
    ("player_advanced_shares", S.PLAYER_ADVANCED_SHARES_SQL),
    ("player_season_leaders", S.PLAYER_SEASON_LEADERS_SQL),
    ("team_season_leaders", S.TEAM_SEASON_LEADERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables_dir, scale, name, sql):
    folder = tables_dir(scale)
    assert_same(getattr(R, name)(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_season_laws(spark, tables_dir, scale):
    rows = R.team_season_record(spark, tables_dir(scale)).collect()
    keys = [(r["team_id"], r["team_abbr"], r["season"], r["game_type"]) for r in rows]
    assert len(keys) == len(set(keys))
    gp = {k: r["gp"] for k, r in zip(keys, rows)}
    for (tid, abbr, season, seg), r in zip(keys, rows):
        assert r["wins"] + r["losses"] <= r["gp"]
        if seg != "All" and (tid, abbr, season, "All") in gp:
            assert gp[(tid, abbr, season, "All")] >= r["gp"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_player_keys_unique(spark, tables_dir, scale):
    rows = R.player_season_stats(spark, tables_dir(scale)).collect()
    keys = [(r["player_id"], r["team_id"], r["season"], r["game_type"]) for r in rows]
    assert len(keys) == len(set(keys)) and len(rows[0]) == 55


def test_team_minutes_edge_rows(spark):
    """Minutes per game and team against a plain-Python count over built rows."""
    from courtside import schemas
    from courtside.operators.player_stats import played_rows
    from courtside.operators.team_stats import team_minutes

    names = [c for c, _ in schemas.PLAYER_BOXSCORES]

    def row(game, pid, team, mp, dnp=None, name="A"):
        r = dict.fromkeys(names)
        r.update(game_id=game, player=name, player_id=pid, team_abbr="X", team_id=team,
                 starter_flg=False, mp=mp, pts=None if mp is None else 2, dnp_reason=dnp)
        return tuple(r[c] for c in names)

    rows = [
        row(1, 10, 5, 30), row(1, 10, 5, 30),            # exact repeat counts once
        row(1, 11, 5, 20, name="B "), row(1, 11, 5, 20, name="b"),  # differ in name only
        row(1, None, 5, 7),                               # minutes without a player id
        row(1, 12, 5, None, dnp="DNP-COACH'S DECISION"),
        row(2, 20, 6, None, dnp="DNP-INJURY"),            # a team with no minutes at all
        row(2, 21, None, 15),                              # no team id: left out
        row(3, 30, 7, None),                               # played row lacking minutes
    ]
    df = spark.createDataFrame(rows, schemas.ddl(schemas.PLAYER_BOXSCORES))
    got = {(r["game_id"], r["team_id"]): (r["mp"], r["players"])
           for r in team_minutes(df).collect()}
    shared = {(r["game_id"], r["team_id"]): (r["mp"], r["players"])
              for r in team_minutes(df, played_rows(df)).collect()}
    assert shared == got

    expected = {}
    for r in set(rows):
        d = dict(zip(names, r))
        if d["team_id"] is None:
            continue
        mp, n = expected.get((d["game_id"], d["team_id"]), (None, 0))
        if d["mp"] is not None:
            mp, n = (mp or 0) + d["mp"], n + 1
        expected[(d["game_id"], d["team_id"])] = (mp, n)
    assert got == expected == {(1, 5): (77, 4), (2, 6): (None, 0), (3, 7): (None, 0)}


def test_season_leaders_ties_and_threshold(spark):
    from courtside.operators.player_stats import season_leaders

    rows = [  # (player_id, season, game_type, gp, ppg)
        (1, 2025, "All", 20, 20.0), (2, 2025, "All", 20, 18.0), (3, 2025, "All", 20, 18.0),
        (4, 2025, "All", 20, 15.0), (5, 2025, "All", 5, 40.0),            # too few games
        (6, 2025, "Conference", 20, 30.0),                                 # other segment
        (7, 2024, "All", 12, 9.0), (8, 2025, "All", 20, None),            # no figure
    ]
    totals = spark.createDataFrame(
        [(p, f"P{p}", 10, s, g, gp, v, v, v, v, v) for p, s, g, gp, v in rows],
        "player_id bigint, player string, team_id bigint, season int, game_type string, "
        "gp bigint, ppg double, reb double, ast double, stl double, blk double")
    got = sorted((r["season"], r["rank"], r["player_id"])
                 for r in season_leaders(totals, k=2).where("stat = 'points'").collect())
    assert got == [(2024, 1, 7), (2025, 1, 1), (2025, 2, 2), (2025, 2, 3)]


def test_team_leaders_rank_one_is_best(spark, tables_dir):
    rows = R.team_season_leaders(spark, tables_dir("sf0.01")).collect()
    boards: dict = {}
    for r in rows:
        boards.setdefault((r["season"], r["stat"]), []).append(r)
    assert boards
    for (season, stat), board in boards.items():
        values = [r["value"] for r in board]
        best = min(values) if stat == "defensive_rating" else max(values)
        assert all(r["value"] == best for r in board if r["rank"] == 1)
        assert max(r["rank"] for r in board) <= 10


def shuffles(df):
    """The physical plan's shuffles, as text."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_team_minutes_shuffle_narrow_rows_once(spark, tables_dir):
    """Rows are not compared before they are shuffled, so no task holds a whole input split."""
    assert len(shuffles(R.team_minutes_preagg(spark, tables_dir("sf0.01")))) == 1


def test_repeats_are_looked_for_in_all_shuffle_partitions(spark):
    """Merged partitions would have a task hold many times the rows."""
    from courtside.operators.games import distinct_rows

    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("mp"))
    assert distinct_rows(rows, ["id", "mp"], ["id"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_team_rows_are_shuffled_before_they_take_segments(spark, tables_dir):
    """Sums of every segment, from every task, would take more room than the rows."""
    found = shuffles(R.team_season_record(spark, tables_dir("sf0.01")))
    assert not [line for line in found if "segment#" in line]


def test_team_minutes_are_summed_apart_from_the_rows_they_are_joined_to(spark, tables_dir):
    """Otherwise a task holds a share of the player lines and of the team rows at once."""
    teams = spark.read.parquet(f"{tables_dir('sf0.01')}/team_boxscores.parquet").select("game_id", "team_id", "pts")
    found = shuffles(teams.join(R.team_minutes_preagg(spark, tables_dir("sf0.01")).hint("merge"), ["game_id", "team_id"]))
    assert len(found) == 3


def test_player_lines_are_shuffled_once(spark, tables_dir):
    """They meet their game and add up where they were compared; only one wide row per line is ever sent."""
    from courtside.operators.player_stats import player_sums

    lines = R.SeasonInputs.from_folder(spark, tables_dir("sf0.01")).lines()
    plan = player_sums(lines)._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [below for line, below in zip(plan, plan[1:]) if "Exchange" in line]
    assert len([row for row in sent if "fg3a" in row]) == 1


def test_rows_that_differ_only_in_unread_columns_stay_apart(spark):
    from courtside.operators.games import distinct_rows

    rows = [(1, 5, "x", None), (1, 5, None, "x"), (1, 5, None, None), (1, 5, "x", None), (1, 6, "x", None)]
    df = spark.createDataFrame(rows, "game_id long, mp int, fg string, ft string")
    found = distinct_rows(df, ["game_id", "mp"], ["game_id"]).collect()
    assert sorted(map(tuple, found)) == [(1, 5), (1, 5), (1, 5), (1, 6)]
