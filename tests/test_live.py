"""Live snapshots: the upset rule, the alert and live-table streams, the probe.

Snapshots here are made up for the test (invented teams, scores and times).
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtside.operators import live as L
from courtside.plans import live_reports as LR
from courtside.sources.tables import Warehouse
from courtside.streaming import live_jobs as J
from courtside.plans import live_sql as LS
from tests.compare import assert_same, duck

SCHEMA = pa.schema([("snapshot_ts", pa.timestamp("us", tz="UTC")),
                    ("received_ts", pa.timestamp("us", tz="UTC")), ("html", pa.string())])


def event(gid, status="In Progress", period=2, clock="5:00", scores=(60, 50), ranks=(99, 99),
          wp=None):
    comp = {"competitors": [
        {"team": {"id": "1", "abbreviation": f"H{gid}"}, "score": str(scores[0]),
         "curatedRank": {"current": ranks[0]}},
        {"team": {"id": "2", "abbreviation": f"A{gid}"}, "score": str(scores[1]),
         "curatedRank": {"current": ranks[1]}}]}
    if wp is not None:
        comp["situation"] = {"lastPlay": {"probability": {
            "homeWinPercentage": wp[0], "awayWinPercentage": wp[1]}}}
    return {"id": str(gid), "competitions": [comp],
            "status": {"displayClock": clock, "period": period, "type": {"description": status}}}


def page(events):
    return ("<html><script>window.__state=" + json.dumps({"leagues": [], "events": events})
            + ";window.__flags={};</script></html>")


def ts(hour, minute=0):
    return datetime(2025, 3, 21, hour, minute)


# snapshot rows: (snapshot_ts, received_ts, html)
ROWS = [
    (ts(18), ts(18, 1), page([event(1, ranks=(12, 3), wp=(0.85, 0.15)),     # home upset
                              event(2, ranks=(2, 9), wp=(0.1, 0.9)),        # away upset
                              event(3, ranks=(99, 5), wp=(0.95, 0.05)),     # unranked home: ranks 99 -> NULL
                              event(4, period=1, ranks=(12, 3), wp=(0.9, 0.1))])),
    (ts(18, 30), ts(18, 31), page([event(1, ranks=(12, 3), wp=(0.9, 0.1), clock="1:00"),
                                   event(5, ranks=(10, 4), wp=None)])),     # no probability
    (ts(18, 30), ts(18, 31), page([event(1, ranks=(12, 3), wp=(0.9, 0.1), clock="1:00"),
                                   event(5, ranks=(10, 4), wp=None)])),     # identical repeat
    (ts(19), ts(19, 2), page([event(6, scores=(40, 41), ranks=(20, 1), wp=(0.81, 0.19)),
                              event(1, status="Final", period=2, ranks=(12, 3), wp=(1.0, 0.0))])),
    (ts(17), ts(19, 5), page([event(7, ranks=(30, 2), wp=(0.99, 0.01))])),  # arrives late, older
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, "snapshot_ts timestamp, received_ts timestamp, html string")


def write_files(rows, folder):
    """One parquet file per row, modification times in arrival order."""
    for i, row in enumerate(rows):
        path = os.path.join(folder, f"snap-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row))], schema=SCHEMA), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_upset_candidates(spark):
    got = {(r["snapshot_ts"], r["game_id"]): r["underdog_side"]
           for r in L.upset_candidates(frame(spark)).collect()}
    assert got == {(ts(18), 1): "home", (ts(18), 2): "away", (ts(18, 30), 1): "home",
                   (ts(19), 6): "home", (ts(17), 7): "home"}


def test_alert_message(spark):
    rows = L.upset_alert_rows(frame(spark)).where("game_id = 6").collect()
    assert rows[0]["message"] == "\U0001F6A8 #UpsetAlert \U0001F6A8\n\nA6 41, H6 40 with 5:00 remaining"


def _alerts(spark, rows, max_files):
    src = tempfile.mkdtemp(prefix="snaps-")
    write_files(rows, src)
    run = tempfile.mkdtemp(prefix="alerts-")
    return LR.run_upset_alerts(spark, src, run, max_files=max_files).collect()


def test_alerts_once_per_game_any_batching(spark):
    one = _alerts(spark, ROWS, None)
    many = _alerts(spark, ROWS, 1)
    assert sorted(r["game_id"] for r in one) == [1, 2, 6, 7]
    assert sorted(r["game_id"] for r in many) == [1, 2, 6, 7]


def test_alerts_restart_does_not_repeat(spark):
    src = tempfile.mkdtemp(prefix="snaps-")
    run = tempfile.mkdtemp(prefix="alerts-")
    write_files(ROWS[:2], src)
    first = LR.run_upset_alerts(spark, src, run).collect()
    write_files(ROWS, src)  # rewrites the first two files unchanged, adds the rest
    second = LR.run_upset_alerts(spark, src, run).collect()
    assert sorted(r["game_id"] for r in first) == [1, 2]
    assert sorted(r["game_id"] for r in second) == [1, 2, 6, 7]


def test_a_row_three_days_late_still_alerts_once(spark):
    late = (datetime(2025, 3, 18, 20), ts(20), page([event(8, ranks=(15, 1), wp=(0.9, 0.1)), event(1, ranks=(12, 3), wp=(0.9, 0.1))]))
    for max_files in (None, 1):
        assert sorted(r["game_id"] for r in _alerts(spark, [*ROWS, late], max_files)) == [1, 2, 6, 7, 8]


def test_swings_in_any_order_of_arrival(spark):
    scores = [(0, 0, 0), (1, 2, 0), (2, 2, 2), (3, 2, 5), (4, 12, 5), (5, 12, 12), (6, 12, 13), (6, 11, 30), (7, None, 40)]
    rows = [{"game_id": 1, "snapshot_ts": ts(18, minute), "home_team_score": home, "away_team_score": away} for minute, home, away in scores]
    rows += [{"game_id": 2, "snapshot_ts": ts(18), "home_team_score": 3, "away_team_score": 3}]
    schema = pa.schema([("game_id", pa.int64()), ("snapshot_ts", pa.timestamp("us", tz="UTC")), ("home_team_score", pa.int32()), ("away_team_score", pa.int32())])
    for order, max_files in ((rows, None), (rows[::-1] + rows[:2], 4)):
        src, run = tempfile.mkdtemp(prefix="states-"), tempfile.mkdtemp(prefix="swings-")
        for part in (order[:4], order):  # the second run goes on from the first one's checkpoint
            for i, row in enumerate(part):
                if not os.path.exists(f"{src}/{i:02d}.parquet"):
                    pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{src}/{i:02d}.parquet")
                    os.utime(f"{src}/{i:02d}.parquet", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
            found = {r.game_id: tuple(r)[1:] for r in LR.run_game_swings(spark, src, run, max_files).collect()}
        assert found == {1: (ts(18, 6), 12, 13, 3, 7, 3, 7), 2: (ts(18), 3, 3, 0, 0, 0, None)}


def test_live_refresh_keeps_newest_snapshot(spark):
    for max_files in (None, 1):
        src = tempfile.mkdtemp(prefix="snaps-")
        write_files(ROWS, src)
        got = LR.run_live_refresh(spark, src, tempfile.mkdtemp(prefix="live-"), max_files=max_files)
        rows = {r["game_id"]: r for r in got.collect()}
        assert set(rows) == {6, 1}, max_files
        assert rows[1]["status"] == "Final" and rows[6]["snapshot_ts"] == ts(19)


def test_live_state_upserts_newest_per_game(spark):
    for max_files in (None, 1):
        src = tempfile.mkdtemp(prefix="snaps-")
        write_files(ROWS, src)
        got = {r["game_id"]: r for r in LR.run_live_state(
            spark, src, tempfile.mkdtemp(prefix="state-"), max_files=max_files).collect()}
        assert set(got) == {1, 2, 3, 4, 5, 6, 7}
        assert got[1]["status"] == "Final" and got[1]["snapshot_ts"] == ts(19)
        assert got[7]["snapshot_ts"] == ts(17)
        assert got[5]["home_team_win_pct"] is None


def test_live_state_appends_and_compacts_now_and_then(spark):
    src, checkpoint = tempfile.mkdtemp(prefix="snaps-"), tempfile.mkdtemp(prefix="checkpoint-")
    write_files(ROWS, src)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="state-"))
    J.start_live_state(J.snapshot_stream(spark, src, 1), warehouse, checkpoint, available_now=True, compact_every=3).awaitTermination()
    kinds = [name.split(".")[1] for name in sorted(os.listdir(f"{warehouse.root}/{J.LIVE_STATE_TABLE}"))]
    assert kinds[:5] == ["replace", "append", "append", "replace", "append"]
    got = {r["game_id"]: r["snapshot_ts"] for r in J.read_live_state(warehouse).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7} and got[1] == ts(19)


def test_live_activity_probe(spark):
    row = L.live_activity_probe(frame(spark)).collect()
    assert len(row) == 1
    assert (row[0]["snapshot_ts"], row[0]["max_period"], row[0]["games"], row[0]["in_progress"]) \
        == (ts(19), 2, 2, 1)


def test_stored_snapshot_reports_run(spark, tables_dir):
    folder = tables_dir("sf0.01")
    current = LR.live_snapshot_refresh(spark, folder).collect()
    assert len({r["game_id"] for r in current}) == len(current)
    assert len({r["snapshot_ts"] for r in current}) <= 1


LIVE_SQL_CASES = [
    ("upset_candidates", LS.UPSET_CANDIDATES_SQL),
    ("live_activity_probe", LS.LIVE_ACTIVITY_PROBE_SQL),
    ("live_snapshot_refresh", LS.LIVE_SNAPSHOT_REFRESH_SQL),
    ("live_game_latest", LS.LIVE_GAME_LATEST_SQL),
    ("live_game_swings", LS.LIVE_GAME_SWINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql", LIVE_SQL_CASES, ids=[c[0] for c in LIVE_SQL_CASES])
def test_live_report_matches_sql(spark, tables_dir, scale, name, sql):
    folder = tables_dir(scale)
    assert_same(getattr(LR, name)(spark, folder), duck(folder), sql)


def test_stream_alerts_each_game_with_a_qualifying_state_once(spark, tables_dir):
    folder = tables_dir("sf0.1")
    alerted = [r.game_id for r in LR.upset_alerts_stream(spark, folder).collect()]
    assert alerted and sorted(alerted) == sorted(r.game_id for r in LR.upset_candidates(spark, folder).select("game_id").distinct().collect())
