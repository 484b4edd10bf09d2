"""Season tables after an update against a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.plans import season_reports
from courtside.plans import season_updates as U
from courtside.session import run_folder
from courtside.sources.tables import Warehouse


def rows(table):
    return sorted(map(str, table.drop("last_update_dts").select(sorted(set(table.columns) - {"last_update_dts"})).collect()))


def test_update_equals_full_rebuild_and_leaves_other_seasons(spark, tables_dir):
    folder = tables_dir("sf0.001")
    warehouse = Warehouse(spark, run_folder(spark, "test-seasons"), base=folder)
    found = {r.season: r for r in U.refresh_seasons(warehouse, U.STORED_UNTIL).collect()}
    assert [s for s, r in found.items() if r.rebuilt] == [2025]
    versions = {(r.table_name, r.season): r.version for r in warehouse.read(U.VERSIONS).collect()}
    assert len({v for (name, season), v in versions.items() if season != 2025 and v}) == 1

    whole = Warehouse(spark, run_folder(spark, "test-seasons"), base=folder)
    U.rebuild(whole, whole.read(U.GAMES))
    for name in (U.TEAM_STATS, U.PLAYER_STATS):
        assert rows(U.current(warehouse, name)) == rows(U.current(whole, name))
    for report, column in ((season_reports.team_season_record, "team_rows"), (season_reports.player_season_totals, "player_rows")):
        counts = {r.season: r["count"] for r in report(spark, folder).groupBy("season").count().collect()}
        assert {s: r[column] for s, r in found.items() if r[column]} == counts

    again = U.refresh_seasons(warehouse, "2030-01-01")
    assert again.where("rebuilt or touched_games > 0").isEmpty()
    assert {(r.table_name, r.season): r.version for r in warehouse.read(U.VERSIONS).collect()} == versions


def test_touched_seasons(spark):
    games = spark.createDataFrame(
        [(1, "Final", 2020, "2020-01-01"), (1, "Final", 2021, "2025-03-02"), (2, "Final", 2021, "2021-01-01"), (3, "Scheduled", 2022, "2025-03-02"),
         (4, "Final", 2021, "2025-03-02"), (4, "Final", 2021, "2025-03-02")], "game_id long, status string, season int, load string")
    found = U.touched_seasons(games.withColumn("load_ts", F.col("load").cast("timestamp")), U.STORED_UNTIL)
    assert {r.season: r.touched_games for r in found.collect()} == {2020: 1, 2021: 2}
