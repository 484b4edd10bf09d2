"""Results measured against the schedule: upsets among final games and the
strength of each team's schedule.

``final_upsets`` is the after-the-fact companion of the live upset alert: the
same rank gap, applied to the final score of every canonical game.

``conference_standings`` orders each conference's teams by their conference
record; its window runs over one conference season (a few dozen team rows),
never over games.

``team_schedule_strength`` gives the three parts of the rating percentage
index per team and season: the team's win share (WP), its opponents' win share
with the games against the team left out (OWP), and the mean OWP of its
opponents (OOWP), combined as 0.25 WP + 0.50 OWP + 0.25 OOWP.  Every step is
an aggregation or an equi-join on (team, season) or (team, opponent, season);
the per-team tables are one row per team season, so adaptive execution
broadcasts them or, when they are large, splits a hot opponent's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import ratio
from courtside.operators import games as G

# Rank gap that makes a win an upset (the live alert uses the same gap).
MIN_RANK_GAP = 4

# Weights of win share, opponents' and opponents' opponents' win share.
RPI_WEIGHTS = (0.25, 0.50, 0.25)

UPSET_GAME_COLUMNS = ["status", "season", "date", "game_type", "postseason_tourney", "load_ts",
                      "home_team", "away_team", "home_team_id", "away_team_id",
                      "home_team_score", "away_team_score",
                      "home_team_rank_seed", "away_team_rank_seed"]


def final_upsets(games: DataFrame, min_rank_gap: int = MIN_RANK_GAP) -> DataFrame:
    """Final games the lower-ranked team won: both ranked and the winner at least
    ``min_rank_gap`` places lower ('ranked'), or an unranked winner over a ranked
    loser ('unranked winner').  Ties are never upsets."""
    canon = G.canonical_games(games.select("game_id", *UPSET_GAME_COLUMNS), UPSET_GAME_COLUMNS)
    home_won = F.col("home_team_score") > F.col("away_team_score")
    away_won = F.col("home_team_score") < F.col("away_team_score")

    def side(prefix: str, winner: bool) -> Column:
        a, b = ("home", "away") if winner else ("away", "home")

        def pick(c: str) -> Column:
            return F.when(home_won, F.col(f"{a}_{c}")).when(away_won, F.col(f"{b}_{c}"))

        return F.struct(pick("team_id").alias("team_id"), pick("team").alias("team"),
                        pick("team_rank_seed").alias("rank"), pick("team_score").alias("score")
                        ).alias(prefix)

    results = (canon.where((F.col("status") == G.FINAL) & (home_won | away_won))
               .select("game_id", "season", "date", "game_type",
                       side("w", True), side("l", False)))
    gap = F.col("w.rank") - F.col("l.rank")
    kind = (F.when(gap >= min_rank_gap, F.lit("ranked"))
            .when(F.col("w.rank").isNull() & F.col("l.rank").isNotNull(), F.lit("unranked winner")))
    return (results.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("game_id", "season", "date", "game_type",
                    F.col("w.team_id").alias("winner_team_id"), F.col("w.team").alias("winner_team"),
                    F.col("w.rank").alias("winner_rank"), F.col("w.score").alias("winner_score"),
                    F.col("l.team_id").alias("loser_team_id"), F.col("l.team").alias("loser_team"),
                    F.col("l.rank").alias("loser_rank"), F.col("l.score").alias("loser_score"),
                    gap.alias("rank_gap"), "kind"))


def team_schedule_strength(log: DataFrame) -> DataFrame:
    """WP, OWP, OOWP and their weighted index per (team_id, season).

    ``log`` holds one row per team row of a final game with opp_team_id and
    result (:func:`courtside.operators.game_logs.team_games`).  Rows without a known opponent count in WP but
    not in OWP; a tie is a game and not a win."""
    games = log.select("team_id", "season", "opp_team_id",
                       (F.col("result") == "W").cast("int").alias("win"))
    record = games.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").alias("wins"))
    versus = (games.where(F.col("opp_team_id").isNotNull())
              .groupBy("team_id", "opp_team_id", "season")
              .agg(F.count(F.lit(1)).alias("h_games"), F.sum("win").alias("h_wins")))

    # Each game seen from the opponent: its record minus its games against this team.
    opp_record = record.select(F.col("team_id").alias("opp_team_id"), "season",
                               F.col("games").alias("o_games"), F.col("wins").alias("o_wins"))
    opp_versus = versus.select(F.col("team_id").alias("opp_team_id"),
                               F.col("opp_team_id").alias("team_id"), "season",
                               "h_games", "h_wins")
    owp_rows = (games.where(F.col("opp_team_id").isNotNull())
                .join(opp_record, ["opp_team_id", "season"], "left")
                .join(opp_versus, ["team_id", "opp_team_id", "season"], "left")
                .select("team_id", "season", "opp_team_id",
                        ratio(F.col("o_wins") - F.coalesce(F.col("h_wins"), F.lit(0)),
                              F.col("o_games") - F.coalesce(F.col("h_games"), F.lit(0)))
                        .alias("opp_wp")))
    owp = owp_rows.groupBy("team_id", "season").agg(F.avg("opp_wp").alias("owp"))

    oowp = (owp_rows.select("team_id", "season", "opp_team_id")
            .join(owp.select(F.col("team_id").alias("opp_team_id"), "season",
                             F.col("owp").alias("opp_owp")), ["opp_team_id", "season"], "left")
            .groupBy("team_id", "season").agg(F.avg("opp_owp").alias("oowp")))

    wp = ratio(F.col("wins"), F.col("games"))
    w1, w2, w3 = (F.lit(w) for w in RPI_WEIGHTS)
    return (record.join(owp, ["team_id", "season"], "left")
            .join(oowp, ["team_id", "season"], "left")
            .select("team_id", "season", "games", "wins", wp.alias("wp"), "owp", "oowp",
                    (w1 * wp + w2 * F.col("owp") + w3 * F.col("oowp")).alias("rpi")))


STANDINGS_GAME_COLUMNS = ["status", "season", "conference_game_flg", "postseason_tourney",
                          "load_ts", "home_team_id", "away_team_id",
                          "home_team_conference_id", "away_team_conference_id",
                          "home_team_score", "away_team_score"]


def conference_standings(games: DataFrame) -> DataFrame:
    """Per (season, conference_id, team_id): conference and overall wins and
    losses over final canonical games, the conference win share, the rank in
    the conference and games behind.

    A team belongs to the conference its games name for it that season (a
    team named under two conferences appears in both).  Ties count as neither
    a win nor a loss.  Rank: conference win share (teams without a decided
    conference game last), then conference wins, then overall win share; equal
    teams share a rank.  Games behind = (best wins-minus-losses in the
    conference - own) / 2."""
    canon = G.canonical_games(games.select("game_id", *STANDINGS_GAME_COLUMNS),
                              STANDINGS_GAME_COLUMNS)
    final = canon.where(F.col("status") == G.FINAL)

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{own}_team_conference_id").alias("conference_id"),
            (F.col(f"{own}_team_score") > F.col(f"{other}_team_score")).cast("int").alias("win"),
            (F.col(f"{own}_team_score") < F.col(f"{other}_team_score")).cast("int").alias("loss"))

    rows = (final.select("season", F.coalesce(F.col("conference_game_flg"), F.lit(False)).alias("conf"),
                         F.explode(F.array(side("home", "away"), side("away", "home"))).alias("t"))
            .select("season", "conf", "t.*")
            .where(F.col("team_id").isNotNull() & F.col("conference_id").isNotNull()))
    in_conf = F.col("conf")
    record = rows.groupBy("season", "conference_id", "team_id").agg(
        F.sum(F.when(in_conf, F.col("win")).otherwise(0)).alias("conf_wins"),
        F.sum(F.when(in_conf, F.col("loss")).otherwise(0)).alias("conf_losses"),
        F.coalesce(F.sum("win"), F.lit(0)).alias("wins"),
        F.coalesce(F.sum("loss"), F.lit(0)).alias("losses"))
    conf_pct = ratio(F.col("conf_wins"), F.col("conf_wins") + F.col("conf_losses"))
    win_pct = ratio(F.col("wins"), F.col("wins") + F.col("losses"))
    record = (record.withColumn("conf_win_pct", conf_pct).withColumn("win_pct", win_pct)
              .withColumn("conf_wins", F.coalesce("conf_wins", F.lit(0)))
              .withColumn("conf_losses", F.coalesce("conf_losses", F.lit(0))))
    conference = Window.partitionBy("season", "conference_id")
    order = conference.orderBy(F.desc_nulls_last("conf_win_pct"), F.desc("conf_wins"),
                               F.desc_nulls_last("win_pct"))
    diff = F.col("conf_wins") - F.col("conf_losses")
    return record.select(
        "season", "conference_id", "team_id", "conf_wins", "conf_losses", "conf_win_pct",
        "wins", "losses", "win_pct", F.rank().over(order).alias("conf_rank"),
        ((F.max(diff).over(conference) - diff) / F.lit(2.0)).alias("games_behind"))


def head_to_head(log: DataFrame) -> DataFrame:
    """Per season, team and opponent met: games, wins, losses, points for and
    against, and the mean point margin, from the team's side.

    ``log`` holds one row per team row of a final game
    (:func:`courtside.operators.game_logs.team_games`); rows without a known
    opponent are left out.  Only teams that actually met appear, and the
    aggregation is partial on the map side, so a team in many games costs one
    row per opponent and map task in the shuffle."""
    margin = F.col("pts") - F.col("pts_opp")
    return (log.where(F.col("opp_team_id").isNotNull())
            .groupBy("season", "team_id", "opp_team_id")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum(F.when(F.col("result") == "W", 1).otherwise(0)).alias("wins"),
                 F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).alias("losses"),
                 F.sum("pts").alias("points_for"), F.sum("pts_opp").alias("points_against"),
                 F.avg(margin).alias("avg_margin")))


RANK_GAME_COLUMNS = ["status", "season", "date", "postseason_tourney", "load_ts",
                     "home_team_id", "away_team_id", "home_team_rank_seed", "away_team_rank_seed"]


def team_rank_history(games: DataFrame) -> DataFrame:
    """Each ranked team's rank by date through a season, with the previous
    ranked date, its rank then and the move (positive = rose).

    Read from every canonical game with a date, whatever its status: the rank
    a game shows is the poll of that day.  A team shown with two ranks on one
    day keeps the better one.  Rows are reduced to one per (team, season,
    date) before the window, so a window partition holds a season's dates."""
    canon = G.canonical_games(games.select("game_id", *RANK_GAME_COLUMNS), RANK_GAME_COLUMNS)
    sides = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_rank_seed").alias("rank")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_rank_seed").alias("rank"))))
    ranked = (canon.where(F.col("date").isNotNull())
              .select("season", "date", sides.alias("s")).select("season", "date", "s.*")
              .where(F.col("team_id").isNotNull() & F.col("rank").isNotNull())
              .groupBy("team_id", "season", "date").agg(F.min("rank").alias("rank")))
    order = Window.partitionBy("team_id", "season").orderBy("date")
    return (ranked.withColumn("prev_date", F.lag("date").over(order))
            .withColumn("prev_rank", F.lag("rank").over(order))
            .withColumn("move", F.col("prev_rank") - F.col("rank"))
            .select("team_id", "season", "date", "rank", "prev_date", "prev_rank", "move"))
