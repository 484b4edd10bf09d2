"""Previews of scheduled games: each side's form so far, and how the two did against each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import ratio
from courtside.operators import games as G

GAME_COLUMNS = ["status", "season", "date", "postseason_tourney", "load_ts", "home_team_id", "away_team_id",
                "home_team_score", "away_team_score"]


def before_date(past: DataFrame, asked: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """For each (keys..., date) of ``asked``: sums over the rows of ``past`` with an
    earlier date, and the latest such date as ``last_date``.

    Rows are summed per day first, so a window holds the days of a season,
    however many games a team played.  A day that is asked for stands before
    the games of that day.
    """
    days = past.where("date is not null").groupBy(*keys, "date").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    both = days.withColumn("played", F.lit(True)).unionByName(
        asked.select(*keys, "date").distinct().withColumn("played", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("date", "played").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(*keys, "date", "played", *(F.sum(name).over(so_far).alias(name) for name in sums),
                       F.max(F.when(F.col("played"), F.col("date"))).over(so_far).alias("last_date")).where("not played").drop("played")


def upcoming_games(games: DataFrame, team_box: DataFrame, as_of: str | date) -> DataFrame:
    """One row per scheduled game from ``as_of`` on, with wins, losses, days of rest
    and net rating of both sides, and their earlier meetings in the season."""
    canon = G.canonical_games(games.select("game_id", *GAME_COLUMNS), GAME_COLUMNS)
    upcoming = canon.where((F.col("status") == G.SCHEDULED) & (F.col("date") >= F.lit(str(as_of)).cast("date")))

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opp_team_id"),
                        (F.col(f"{own}_team_score") - F.col(f"{other}_team_score")).alias("margin"))

    def by_side(rows: DataFrame) -> DataFrame:
        sides = F.explode(F.array(side("home", "away"), side("away", "home"))).alias("side")
        return rows.select("game_id", "season", "date", sides).select("game_id", "season", "date", "side.*")

    sums = ["pts", "pts_opp", "poss"]
    figures = G.distinct_rows(team_box, ["game_id", "team_id", *sums]).groupBy("game_id", "team_id").agg(*(F.sum(c).alias(c) for c in sums))
    # Only the seasons with games ahead count: one small row each, however many games are stored.
    seasons = F.broadcast(upcoming.select("season").distinct())
    past = by_side(canon.where(F.col("status") == G.FINAL).join(seasons, "season", "left_semi"))
    won, lost = (F.when(test, 1).otherwise(0) for test in (F.col("margin") > 0, F.col("margin") < 0))
    form = before_date(past.join(figures, ["game_id", "team_id"], "left"), by_side(upcoming), ["team_id", "season"],
                       {"wins": won, "losses": lost} | {c: F.col(c) for c in ("pts", "pts_opp", "poss")})
    met = before_date(past, upcoming.select("season", "date", F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp_team_id")),
                      ["team_id", "opp_team_id", "season"], {"meetings": F.lit(1), "home_meeting_wins": won})

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    for own in ("home", "away"):
        net = F.when(F.col("poss") > 0, ratio(100 * (F.col("pts") - F.col("pts_opp")), F.col("poss")))
        record = form.select(F.col("team_id").alias(f"{own}_team_id"), "season", "date", F.col("wins").alias(f"{own}_wins"),
                             F.col("losses").alias(f"{own}_losses"), F.date_diff("date", "last_date").alias(f"{own}_rest_days"),
                             net.alias(f"{own}_net_rtg"))
        upcoming = upcoming.join(record, [f"{own}_team_id", "season", "date"], "left")
    met = met.withColumnsRenamed({"team_id": "home_team_id", "opp_team_id": "away_team_id"}).drop("last_date")
    return upcoming.join(met, ["home_team_id", "away_team_id", "season", "date"], "left").select(
        "game_id", "date", "season", "home_team_id", "away_team_id",
        *(c for own in ("home", "away") for c in (count(f"{own}_wins").alias(f"{own}_wins"), count(f"{own}_losses").alias(f"{own}_losses"),
                                                  F.col(f"{own}_rest_days"), F.col(f"{own}_net_rtg"))),
        *(count(c).alias(c) for c in ("meetings", "home_meeting_wins")))
