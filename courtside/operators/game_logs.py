"""Game logs: one row per team game and per player line, with running season
figures through each game's date.

The season tables answer "how did a team or player do over a season"; the logs
answer "how did they get there": each final game with its result and the
record or averages the team or player carried after that day.

Running figures are computed from per-day sums, never from a window over a
team's or player's raw rows: a window partition holds one row per day of the
season (a few hundred at most), so a team that plays a large share of all
games does not put its whole history into one task.  The per-day cumulative
rows are then joined back on (key, date); adaptive execution broadcasts them
when they are small and otherwise sort-merge joins with skew splitting.

"Through the date" counts every game of the key on or before that date, so two
games of one team on one day carry the same running figures.  A game without a
date gets its own figures but no running ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import ratio
from courtside.operators import games as G
from courtside.operators.player_stats import played_rows

# Game columns the logs carry from the canonical games table.
LOG_GAME_COLUMNS = ["status", "season", "date", "game_type", "conference_game_flg",
                    "postseason_tourney", "load_ts", "home_team_id", "away_team_id"]

TEAM_LOG_KEYS = ["team_id", "season"]
PLAYER_LOG_KEYS = ["player_id", "team_id", "season"]


def final_games(games: DataFrame) -> DataFrame:
    """(game_id, season, date, game_type, conference_game_flg, home/away team ids)
    of every final canonical game."""
    canon = G.canonical_games(games.select("game_id", *LOG_GAME_COLUMNS), LOG_GAME_COLUMNS)
    return canon.where(F.col("status") == G.FINAL).select(
        "game_id", "season", "date", "game_type", "conference_game_flg",
        "home_team_id", "away_team_id")


def through_date(rows: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Running sums per ``keys`` through each date: (keys..., date, name...).

    Rows are first summed per key and day (partially aggregated on the map
    side); the window then runs over days only.  Rows without a date are left
    out: they have no place in the order."""
    daily = (rows.where(F.col("date").isNotNull())
             .groupBy(*keys, "date")
             .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()]))
    running = (Window.partitionBy(*keys).orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(*keys, "date", *[F.sum(n).over(running).alias(n) for n in sums])


def _result(pts: Column, pts_opp: Column) -> Column:
    return (F.when(pts > pts_opp, F.lit("W")).when(pts < pts_opp, F.lit("L"))
            .when(pts == pts_opp, F.lit("T")))


def team_games(team_box: DataFrame, games: DataFrame,
               aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct team box-score row (with a team id) of a final game,
    with the opponent's id (the other team of the game), the result and the
    game's ratings; abbreviations are read through the alias map as in the
    season tables."""
    rows = team_box.where(F.col("team_id").isNotNull()).distinct()
    tid = F.col("team_id")
    opp_id = (F.when(tid == F.col("home_team_id"), F.col("away_team_id"))
              .when(tid == F.col("away_team_id"), F.col("home_team_id")))
    log = rows.join(final_games(games), "game_id").select(
        "team_id", G.canonical_abbr(F.col("team_abbr"), aliases).alias("team_abbr"),
        "season", "date", "game_id", "game_type", "conference_game_flg",
        opp_id.alias("opp_team_id"),
        G.canonical_abbr(F.col("opp_team_abbr"), aliases).alias("opp_team_abbr"),
        "pts", "pts_opp", _result(F.col("pts"), F.col("pts_opp")).alias("result"),
        "poss", "ortg", "drtg", "net_rtg")
    return log


def team_game_log(team_box: DataFrame, games: DataFrame,
                  aliases: dict[str, str] | None = None) -> DataFrame:
    """:func:`team_games` with running games, wins and losses through each
    date, per team and season whatever the abbreviation."""
    log = team_games(team_box, games, aliases)
    running = through_date(log, TEAM_LOG_KEYS, {
        "games_to_date": F.lit(1),
        "wins_to_date": F.when(F.col("result") == "W", 1).otherwise(0),
        "losses_to_date": F.when(F.col("result") == "L", 1).otherwise(0),
    })
    return log.join(running, TEAM_LOG_KEYS + ["date"], "left").select(
        *log.columns, "games_to_date", "wins_to_date", "losses_to_date")


# Counts a player log carries per line and sums through each date.
PLAYER_LOG_COUNTS = ["mp", "pts", "reb", "ast", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]


def player_game_log(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """One row per distinct played line (player and team id known) of a final
    game, with the player's running games, minutes and per-game averages of
    points, rebounds and assists, and shooting, for that team and season."""
    fg = final_games(games).select("game_id", "season", "date")
    log = played_rows(player_box).join(fg, "game_id").select(
        "player_id", "player", "team_id", "season", "date", "game_id", "starter_flg",
        *PLAYER_LOG_COUNTS)
    sums = {"games_to_date": F.lit(1)}
    sums.update({f"c_{c}": F.col(c) for c in PLAYER_LOG_COUNTS})
    sums.update({f"n_{c}": F.col(c).isNotNull().cast("int") for c in ("pts", "reb", "ast")})
    running = through_date(log, PLAYER_LOG_KEYS, sums)
    c = {k: F.col(f"c_{k}") for k in PLAYER_LOG_COUNTS}
    figures = [
        F.col("games_to_date"),
        c["mp"].alias("mp_to_date"),
        ratio(c["pts"], F.col("n_pts")).alias("ppg_to_date"),
        ratio(c["reb"], F.col("n_reb")).alias("rpg_to_date"),
        ratio(c["ast"], F.col("n_ast")).alias("apg_to_date"),
        ratio(c["fgm"], c["fga"]).alias("fg_pct_to_date"),
        ratio(c["fg3m"], c["fg3a"]).alias("fg3_pct_to_date"),
        ratio(c["ftm"], c["fta"]).alias("ft_pct_to_date"),
    ]
    running = running.select(*PLAYER_LOG_KEYS, "date", *figures)
    return log.join(running, PLAYER_LOG_KEYS + ["date"], "left").select(
        *log.columns, *[c for c in running.columns if c not in log.columns])
