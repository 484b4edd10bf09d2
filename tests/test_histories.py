"""Game histories and the alert backtest against SQL, and a few built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.operators import histories
from courtside.plans import follow_up_sql, follow_ups
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", [
    (follow_ups.game_state_history, follow_up_sql.GAME_STATE_HISTORY_SQL), (follow_ups.upset_alert_backtest, follow_up_sql.UPSET_ALERT_BACKTEST_SQL)])
def test_reports_equal_sql(spark, tables_dir, name, report, sql):
    assert_same(report(spark, tables_dir(name)), duck(tables_dir(name)), sql)


def test_a_value_may_return(spark):
    rows = [(1, "Scheduled", 1), (1, "Scheduled", 1), (1, None, 2), (1, "Postponed", 3), (1, "Scheduled", 4), (1, "Final", 5), (1, "Scheduled", 5)]
    games = spark.createDataFrame(rows, "game_id long, status string, day int").select(
        "game_id", "status", F.timestamp_seconds(F.col("day") * 86400).alias("load_ts"), F.lit(None).cast("date").alias("date"),
        F.lit(0).alias("home_team_score"), F.lit(0).alias("away_team_score"))
    found = histories.state_history(games).orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.day, r.loads) for r in found] == [("Scheduled", 2, 2), ("Postponed", 4, 1), ("Scheduled", 5, 1), ("Final", 6, 1)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]
