"""Games-table operators and the load jobs: laws and reruns."""

from __future__ import annotations

import re
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import games as G
from courtside.plans import loads
from courtside.sources.tables import Warehouse, read_table


def test_canonical_games_laws(spark, tables_dir):
    games = read_table(spark, tables_dir("odd"), "game_summaries")
    canon = G.canonical_games(games)
    assert canon.count() == games.select("game_id").distinct().count()
    again = G.canonical_games(canon)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, canon.collect()))
    finals = games.where("status = 'Final'").select("game_id").distinct()
    assert canon.join(finals, "game_id").where("status <> 'Final'").count() == 0


def test_canonical_prefers_final_then_tourney_then_latest(spark):
    rows = [(1, "Scheduled", None, datetime(2025, 3, 3)),
            (1, "Final", None, datetime(2025, 3, 1)),
            (1, "Final", "NCAA", datetime(2025, 2, 1)),
            (2, "Scheduled", None, datetime(2025, 3, 1)),
            (2, "Postponed", None, datetime(2025, 3, 2))]
    df = spark.createDataFrame(rows, "game_id bigint, status string, postseason_tourney string, load_ts timestamp")
    got = {r["game_id"]: r for r in G.canonical_games(df).collect()}
    assert got[1]["postseason_tourney"] == "NCAA" and got[2]["status"] == "Postponed"


def test_segments(spark):
    rows = [(1, "Final", 2025, "Regular Season", True), (2, "Final", 2025, None, None),
            (3, "Scheduled", 2025, "Regular Season", True), (4, "Final", 2024, "Postseason", False)]
    df = spark.createDataFrame(rows, "game_id bigint, status string, season int, game_type string, "
                                     "conference_game_flg boolean").withColumn(
        "postseason_tourney", F.lit(None).cast("string")).withColumn("load_ts", F.current_timestamp())
    for c in ["home_team", "away_team"]:
        df = df.withColumn(c, F.lit("x"))
    for c in ["home_team_id", "away_team_id"]:
        df = df.withColumn(c, F.lit(1).cast("bigint"))
    got = sorted((r["game_id"], r["segment"]) for r in G.final_game_segments(df).collect())
    assert got == [(1, "All"), (1, "Conference"), (1, "Regular Season"), (2, "All"), (4, "All")]


def test_stale_cleanup_and_work_list(spark):
    rows = [(1, "Scheduled", date(2025, 3, 20)), (2, "Scheduled", date(2025, 3, 21)),
            (3, "Scheduled", None), (4, "Final", date(2025, 1, 1)), (5, None, date(2025, 1, 1)),
            (6, "Scheduled", date(2025, 10, 2))]
    df = spark.createDataFrame(rows, "game_id bigint, status string, date date")
    kept = {r["game_id"] for r in G.stale_scheduled_cleanup(df, "2025-03-22 00:00:00").collect()}
    assert kept == {2, 3, 4, 5, 6}
    work = G.date_work_list(df).collect()
    days = {r["page_date"] for r in work}
    assert date(2025, 3, 20) in days and date(2025, 7, 15) not in days and date(2025, 10, 2) in days
    assert sum(1 for r in work if r["page_date"] == date(2025, 3, 20)) == 5
    assert sum(1 for r in work if r["page_date"] == date(2025, 5, 1)) == 1
    assert all(r["page_text"] == r["page_date"].strftime("%Y%m%d") for r in work)
    assert G.date_work_list(df.where("status = 'Final'")).count() == 0


def test_box_score_load_is_incremental(spark, tables_dir):
    folder = tables_dir("odd")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=folder)
    pages = read_table(spark, folder, "player_pages")
    before = wh.read("player_boxscores").count()
    loads.load_player_boxscores(wh, pages)
    after = wh.read("player_boxscores").count()
    rejects = wh.read("bad_gameids").count()
    loads.load_player_boxscores(wh, pages)
    assert wh.read("player_boxscores").count() == after
    assert wh.read("bad_gameids").count() == rejects
    assert after > before
    new = wh.read("player_boxscores").join(
        read_table(spark, folder, "player_boxscores").select("game_id").distinct(), "game_id", "left_anti")
    rejected = wh.read("bad_gameids").where("table_name = 'player_boxscores'").select("game_id")
    assert new.join(rejected, "game_id", "left_semi").count() == 0


def test_team_load_and_game_refresh_rerun(spark, tables_dir):
    folder = tables_dir("odd")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=folder)
    loads.load_team_boxscores(wh, read_table(spark, folder, "matchup_pages"))
    teams = wh.read("team_boxscores")
    assert [c for c, _ in schemas.TEAM_BOXSCORES if c not in teams.columns] == []
    loaded = teams.where("win_flg is not null")
    assert loaded.count() > 0 and loaded.groupBy("game_id").count().where("count <> 2").count() == 0
    pages = read_table(spark, folder, "scoreboard_pages")
    loads.refresh_games(wh, pages)
    first = sorted(map(tuple, wh.read("game_summaries").collect()))
    loads.refresh_games(wh, pages)
    assert sorted(map(tuple, wh.read("game_summaries").collect())) == first
    assert len(first) == wh.read("game_summaries").select("game_id").distinct().count()


def test_rebuilt_season_tables_equal_the_reports(spark, tables_dir):
    """The nightly rebuild (checkpointed played lines and team sums, written
    partitioned by season) writes the same rows the season reports return."""
    from courtside.plans import season_reports

    folder = tables_dir("odd")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=folder)
    loads.rebuild_season_stats(wh)
    for table, report in (("team_stats_agg", season_reports.team_season_stats),
                          ("player_stats_agg", season_reports.player_season_stats)):
        want = report(spark, folder).drop("last_update_dts")
        got = wh.read(table).select(*want.columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fused_cleanup_and_refresh_equal_two_steps(spark, tables_dir):
    """Dropping stale scheduled rows inside the refresh rewrite gives the same
    games table as the cleanup followed by the refresh."""
    folder = tables_dir("odd")
    pages = read_table(spark, folder, "scoreboard_pages")
    as_of = "2025-03-22 00:00:00"
    two = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=folder)
    loads.drop_stale_scheduled(two, as_of)
    loads.refresh_games(two, pages)
    one = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=folder)
    loads.refresh_games(one, pages, stale_before=as_of)
    a, b = two.read("game_summaries"), one.read("game_summaries")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
