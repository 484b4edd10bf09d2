"""Game, work-list and scoreboard reports against their SQL statements."""

import pytest

from courtside.plans import game_reports


def test_pending_games_ordered_by_season_nulls_last(spark, tables_dir):
    rows = game_reports.pending_games(spark, tables_dir("odd")).collect()
    seasons = [r["season"] for r in rows]
    known = [s for s in seasons if s is not None]
    assert known == sorted(known)
    if None in seasons:
        assert all(s is None for s in seasons[seasons.index(None):])
