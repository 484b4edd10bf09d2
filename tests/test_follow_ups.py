"""Follow-up reports, and pages with odd or broken documents made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from courtside.operators import games as G
from courtside.operators import scoreboard as SB
from courtside.plans import follow_up_sql as FS
from courtside.plans import follow_ups as FU
from courtside.plans import live_reports as LR
from courtside.plans import loads
from courtside.sources.tables import Warehouse, read_table
from tests.compare import assert_same, duck

PAGE = "page_date string, group_num string, html string, fetched_ts timestamp"
EARLY, LATE = datetime(2025, 3, 1), datetime(2025, 3, 2)


def page(document: str) -> str:
    return f"<html><script>window.x={document};window.y=1;</script>"


def document(*events) -> str:
    return json.dumps({"leagues": [], "events": list(events)}, separators=(",", ":"))


def event(game: int, venue, status: str = "Final") -> dict:
    return {"id": str(game), "status": {"type": {"description": status}}, "competitions": [{"venue": venue, "competitors": []}]}


def test_alerts_and_reconciliation_equal_their_sql(spark, tables_dir):
    for name in ("sf0.01", "odd"):
        con = duck(tables_dir(name))
        assert_same(FU.unsent_upset_alerts(spark, tables_dir(name)), con, FS.UNSENT_UPSET_ALERTS_SQL)
        assert_same(FU.boxscore_reconciliation(spark, tables_dir(name)), con, FS.BOXSCORE_RECONCILIATION_SQL)


def test_reconciliation_compares_player_lines_by_few_columns(spark, tmp_path):
    """Small tables made up for the test: one line stored twice, two that differ only in the name, and lines without team or points."""
    tables = {
        "game_summaries": ("status string, season int, home_team_id long, away_team_id long, home_team_score int, away_team_score int, "
                           "postseason_tourney string, load_ts timestamp", [(1, "Final", 2020, 10, 11, 8, 5, None, None), (2, "Final", 2020, 10, None, 3, 5, None, None)]),
        "team_boxscores": ("team_id long, pts int", [(1, 10, 8), (1, 11, 5), (2, None, 5)]),
        "player_boxscores": ("team_id long, player string, pts int, dnp_reason string", [
            (1, 10, "Ann", 4, None), (1, 10, "Ann", 4, None), (1, 10, "Bo", 4, None), (1, 10, None, None, "ill"), (1, 11, "Cy", None, None), (2, None, "Di", 5, None)]),
    }
    for name, (columns, rows) in tables.items():
        spark.createDataFrame(rows, f"game_id long, {columns}").write.parquet(f"{tmp_path}/{name}.parquet")
    found = FU.boxscore_reconciliation(spark, str(tmp_path))
    assert sorted((r.game_id, r.side, r.team_pts, r.player_pts, r.verdict) for r in found.collect()) == [
        (1, "away", 5, None, "incomplete"), (1, "home", 8, 8, "agree"), (2, "away", None, None, "incomplete"), (2, "home", None, None, "incomplete")]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("Aggregate" in line and "dnp_reason" in line for line in plan)


def test_lines_of_one_game_are_compared_in_many_tasks(spark):
    rows = spark.createDataFrame([(1, 10, 2, k // 2) for k in range(400)], "game_id long, team_id long, pts int, player_id long")
    found = G.distinct_rows(rows, ["game_id", "team_id", "pts"])
    sizes = [len(part) for part in found.rdd.glom().collect()]
    assert sum(sizes) == 200 and max(sizes) < 60


def test_no_game_is_alerted_twice(spark, tables_dir):
    states, sent = (read_table(spark, tables_dir("sf0.01"), t) for t in ("live_game_log", "sent_alerts"))
    first = FU.unsent_alerts(states, sent)
    assert first.count() > 0
    assert FU.unsent_alerts(states, sent.select("game_id").union(first.select("game_id"))).count() == 0


def test_odd_field_costs_only_itself(spark):
    rows = [("20250301", "50", page(document(event(1, "plain text"), event(2, {"id": "7", "fullName": "Hall"}))), EARLY)]
    found = SB.event_venue_location(spark.createDataFrame(rows, PAGE)).orderBy("game_id").collect()
    assert [(r.game_id, r.venue) for r in found] == [(1, None), (2, "Hall")]


def test_what_is_no_document_is_rejected(spark):
    good = document()
    texts = [good, good + " trailing", good.replace('"events"', "'events'"), good + "," + good, '{"leagues":[]}', good[:-1]]
    rows = [("20250301", str(i), page(t), EARLY) for i, t in enumerate(texts)]
    found = SB.scoreboard_page_rejects(spark.createDataFrame(rows, PAGE)).collect()
    assert sorted(r.group_num for r in found) == [1, 2, 3, 4, 5]


def test_each_page_is_parsed_once(spark, tables_dir):
    pages = read_table(spark, tables_dir("sf0.001"), "scoreboard_pages")
    for made in (SB.scoreboard_event_flatten(pages), SB.scoreboard_games(pages), SB.scoreboard_page_rejects(pages)):
        # One call cuts the page into events, the other types each event.
        assert made._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_fetch_plan_until_a_later_fetch_is_usable(spark):
    folder = tempfile.mkdtemp(prefix="fetch-plan-")
    games = spark.createDataFrame([("Scheduled", datetime(2025, 5, 2).date())], "status string, date date")
    games.write.parquet(f"{folder}/game_summaries.parquet")
    good, bad = page(document()), page("{")
    rows = [("20250301", "50", bad, EARLY), ("20250301", "50", good, LATE), ("20250302", "50", good, EARLY), ("20250302", "50", bad, LATE),
            ("20250502", "50", bad, EARLY), ("20250502", "50", bad, EARLY), ("20250502", "50", bad, LATE)]
    spark.createDataFrame(rows, PAGE).write.parquet(f"{folder}/scoreboard_fetch_log.parquet")
    found = sorted((str(r.page_date), r.group_num, r.scheduled, r.retry, r.rejected_fetches) for r in FU.scoreboard_fetch_plan(spark, folder).collect())
    assert found == [("2025-03-02", 50, False, True, 1), ("2025-05-02", 50, True, True, 2)]


def test_streams_read_a_table_stored_as_files_in_a_folder(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    read_table(spark, tables_dir("sf0.01"), "live_snapshots").repartition(3).write.parquet(f"{folder}/live_snapshots.parquet")
    for job in (LR.live_snapshot_refresh, LR.live_game_latest, LR.upset_alerts_stream):
        one, many = (job(spark, at).select("game_id").distinct().count() for at in (tables_dir("sf0.01"), folder))
        assert one == many
    assert LR.live_game_latest(spark, folder).count() > 0


def test_refresh_keeps_tournament_labels_and_logs_rejects_once(spark, tables_dir):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"), base=tables_dir("sf0.01"))
    pages = spark.createDataFrame([("20250301", "50", page("{"), EARLY)], PAGE)
    labelled = warehouse.read(loads.GAMES).where("postseason_tourney is not null").select("game_id").distinct().count()
    for _ in range(2):
        loads.refresh_games(warehouse, pages)
        assert warehouse.read(loads.GAMES).where("postseason_tourney is not null").count() == labelled > 0
        assert warehouse.read(loads.PAGE_REJECTS).count() == 1


def test_scoreboard_load_appends_games_and_rejects(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="load-"))
    rows = [("20250301", "50", page(document(event(1, None), event(2, None, "Scheduled"))), EARLY), ("20250301", "100", page("{"), EARLY)]
    loads.load_scoreboard(warehouse, spark.createDataFrame(rows, PAGE), LATE)
    games = warehouse.read(loads.GAMES).orderBy("game_id").collect()
    assert [(g.game_id, g.status, str(g.date), g.load_ts) for g in games] == [(1, "Final", "2025-03-01", LATE), (2, "Scheduled", "2025-03-01", LATE)]
    assert [r.group_num for r in warehouse.read(loads.PAGE_REJECTS).collect()] == [100]


def test_two_appends_at_the_same_moment_both_survive(spark, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="appends-"))
    monkeypatch.setattr(warehouse, "_next_index", lambda name: 0)
    for value in (1, 2):
        warehouse.append(spark.createDataFrame([(value,)], "x int"), "t")
    assert sorted(r.x for r in warehouse.read("t").collect()) == [1, 2]
    assert len(os.listdir(f"{warehouse.root}/t")) == 2
