"""Scoreboard pages built here with odd rows (made up for the test)."""

from __future__ import annotations

import json
from datetime import datetime

from courtside import schemas
from courtside.operators import scoreboard as SB

HOME = {"team": {"id": "10", "displayName": "Home U", "abbreviation": "HOM", "logo": "l.png"},
        "score": "70", "winner": True, "curatedRank": {"current": 99},
        "records": [{"summary": "20-5"}, {"summary": "12-1"}, {"summary": "8-4"},
                    {"summary": "10-2"}]}
AWAY = {"team": {"id": "20", "displayName": "Away St"}, "score": "65",
        "curatedRank": {"current": 7}, "records": [{"summary": "18-7"}, {"summary": "9-3"}]}


def ev(gid, **over):
    comp = {"attendance": 1200, "neutralSite": False, "conferenceCompetition": True,
            "venue": {"id": "55", "fullName": "Dôme Arena", "address": {"city": "Lakeside", "state": "MN"}},
            "headlines": [{"description": "Home&#39;s true comeback", "shortLinkText": "It&#39;s on"}],
            "notes": [], "broadcasts": [], "competitors": [HOME, AWAY]}
    comp.update(over.pop("comp", {}))
    event = {"id": str(gid), "season": {"year": 2025, "type": 2},
             "status": {"type": {"description": "Final"}}, "competitions": [comp]}
    event.update(over)
    return event


def page(events, end=";window.__x={};"):
    return ("<html><script>window.a={};</script><script>window.__s="
            + json.dumps({"leagues": [1], "events": events}) + end + "</script></html>")


def frame(spark, rows):
    return spark.createDataFrame(
        [(d, g, h, datetime(2025, 3, 20, hr)) for d, g, h, hr in rows],
        "page_date string, group_num string, html string, fetched_ts timestamp")


def test_rejects_and_empty_pages(spark):
    rows = [("20250320", "50", page([ev(1)]), 9),
            ("20250320", "50", page([ev(1)], end=""), 10),                  # no end marker
            ("20250321", "100", "<html>no data</html>", 9),                  # no start marker
            ("20250322", "98", '<script>{"leagues":[1],"events":[{"id":1};window.</script>', 9),
            ("20250323", "55", '<script>{"leagues":[1],"events":{"id":"1"}};window.</script>', 9),
            ("20250324", "56", '<script>{"leagues":[1]};window.</script>', 9),  # no events list
            ("20250325", "50", page([]), 9)]                                 # empty list is fine
    pages = frame(spark, rows)
    got = {(str(r["page_date"]), r["group_num"]) for r in SB.scoreboard_page_rejects(pages).collect()}
    assert got == {("2025-03-20", 50), ("2025-03-21", 100), ("2025-03-22", 98),
                   ("2025-03-23", 55), ("2025-03-24", 56)}
    assert SB.scoreboard_event_flatten(pages).count() == 1


def test_odd_events_cost_only_themselves(spark):
    """Events of another shape and a repeated key, made up for the test."""
    odd = page([ev(1), "text", None, 7, ["list"], ev(2)]).replace('"id": "1"', '"id": "0", "id": "1"', 1)
    pages = frame(spark, [("20250320", "50", odd, 9), ("20250321", "50", page([ev(4)]).replace("};window", "} x;window"), 9)])
    got = [r["game_id"] for r in SB.scoreboard_event_flatten(pages).collect()]
    assert sorted(g for g in got if g is not None) == [1, 2] and len(got) == 6
    assert [str(r["page_date"]) for r in SB.scoreboard_page_rejects(pages).collect()] == ["2025-03-21"]


def test_event_fields(spark):
    events = [ev(1),
              ev(2, season={"year": 2025, "type": 4}, status={"type": {"description": "Final",
                                                                      "altDetail": "OT"}},
                 comp={"venue": {"id": "56", "fullName": "Open Court", "address": {"city": "X"}},
                       "competitors": [{**HOME, "records": [{"summary": "1-1"}] * 3},
                                       {**AWAY, "records": []}],
                       "notes": [{"headline": "Final Four"}],
                       "broadcasts": [{"names": ["NET"]}]}),
              {k: v for k, v in ev(3, comp={"headlines": []}).items() if k != "status"},
              ev(4, comp={"venue": None})]
    pages = frame(spark, [("20250320", "100", page(events), 9),
                          ("20250320", "100", page([ev(9)]), 8)])  # older fetch: ignored
    lab = {r["game_id"]: r for r in SB.event_labels(pages).collect()}
    assert set(lab) == {1, 2, 3, 4}
    assert lab[1]["game_type"] == "Regular Season" and lab[2]["game_type"] is None
    assert (lab[1]["status_detail"], lab[2]["status_detail"], lab[3]["status_detail"]) == ("Reg", "OT", None)
    assert lab[1]["postseason_tourney"] == "NCAA" and lab[1]["ncaa_tournament_flg"]
    assert (lab[1]["home_rank"], lab[1]["away_rank"]) == (None, 7)
    rec = {r["game_id"]: r for r in SB.event_team_records(pages).collect()}
    assert (rec[1]["home_team_overall_record"], rec[1]["home_team_home_record"],
            rec[1]["home_team_away_record"], rec[1]["home_team_conference_record"]) == \
        ("20-5", "12-1", "8-4", "10-2")
    assert (rec[1]["away_team_overall_record"], rec[1]["away_team_conference_record"],
            rec[1]["away_team_home_record"]) == ("18-7", "9-3", None)
    assert rec[2]["home_team_overall_record"] is None and rec[2]["away_team_overall_record"] is None
    ven = {r["game_id"]: r for r in SB.event_venue_location(pages).collect()}
    assert (ven[1]["venue"], ven[1]["venue_id"], ven[1]["location"]) == ("Dôme Arena", 55, "Lakeside, MN")
    assert ven[2]["location"] is None and ven[2]["venue"] == "Open Court"
    assert (ven[4]["venue"], ven[4]["venue_id"], ven[4]["location"]) == (None, None, None)
    txt = {r["game_id"]: r for r in SB.event_text_fields(pages).collect()}
    assert txt[1]["headline_long"] == "Home's true comeback" and txt[1]["headline_short"] == "It's on"
    assert txt[1]["notes"] is None and txt[1]["broadcast"] is None
    assert txt[2]["notes"] == "Final Four" and txt[2]["broadcast"] == "NET"
    assert txt[3]["headline_long"] is None


def test_games_rows_and_merge(spark):
    pages = frame(spark, [("20250320", "50", page([ev(1, status={"type": {"description": "Scheduled"}})]), 8),
                          ("20250320", "100", page([ev(1)]), 9)])
    rows = SB.page_game_versions(pages)
    assert rows.columns == [c for c, _ in schemas.GAME_SUMMARIES]
    merged = SB.merge_game_versions(rows.limit(0), rows).collect()
    assert len(merged) == 1 and merged[0]["status"] == "Final"
    assert merged[0]["postseason_tourney"] == "NCAA" and merged[0]["home_team_d1_flg"]
    assert merged[0]["away_team_d1_flg"] is False and merged[0]["home_team_winner"] is True
    again = SB.merge_game_versions(spark.createDataFrame(merged, rows.schema), rows).collect()
    assert again == merged
