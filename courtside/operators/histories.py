"""What was known of each game when, and how the upset alert would have done with other thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators import games as G

STATE = ["status", "date", "home_team_score", "away_team_score"]
RANK_GAPS = range(1, 11)
WIN_PERCENTS = range(50, 100, 5)


def state_history(games: DataFrame) -> DataFrame:
    """Each game's stretches of unchanged status, date and score, with the loads that showed them.

    Rows of one load form one state.  A missing status or date is taken over from the state before."""
    final = F.max(F.when(F.col("status") == G.FINAL, F.lit(G.FINAL)))
    states = games.groupBy("game_id", "load_ts").agg(F.coalesce(final, F.max("status")).alias("status"), *(F.max(c).alias(c) for c in STATE[1:]))
    by_load = Window.partitionBy("game_id").orderBy("load_ts")
    states = states.withColumns({c: F.last(c, ignorenulls=True).over(by_load) for c in ("status", "date")})
    same = F.struct(*STATE).eqNullSafe(F.lag(F.struct(*STATE)).over(by_load))
    starts = F.when(same & (F.row_number().over(by_load) > 1), 0).otherwise(1)
    stretches = states.withColumn("start", starts).withColumn("stretch", F.sum("start").over(by_load)).groupBy("game_id", "stretch").agg(
        F.min("load_ts").alias("valid_from"), *(F.first(c).alias(c) for c in STATE), F.count(F.lit(1)).alias("loads"))
    following = F.lead("valid_from").over(Window.partitionBy("game_id").orderBy("valid_from"))
    return stretches.select("game_id", "valid_from", following.alias("valid_to"), *STATE, "loads")


def alert_backtest(states: DataFrame, games: DataFrame) -> DataFrame:
    """For each pair of thresholds, the alerts that past live states would have raised, and how many were right.

    Each side of a game is first reduced to its best chance at each rank gap, so the thresholds meet a few rows for each game."""
    columns = ["status", "postseason_tourney", "load_ts", "home_team_score", "away_team_score"]
    decided = G.canonical_games(games.select("game_id", *columns), columns).where((F.col("status") == G.FINAL) & (F.col("home_team_score") != F.col("away_team_score")))
    home_won = decided.select("game_id", (F.col("home_team_score") > F.col("away_team_score")).alias("home_won"))
    running = (F.col("status") == "In Progress") & (F.col("period") == 2)
    sides = F.explode(F.array(*(F.struct(F.lit(side == "home").alias("home"), (F.col(f"{side}_team_rank_seed") - F.col(f"{other}_team_rank_seed")).alias("gap"),
                                         F.when(running, F.col(f"{side}_team_win_pct")).alias("chance")) for side, other in (("home", "away"), ("away", "home")))))
    rows = states.select("game_id", sides.alias("s")).select("game_id", "s.*").where(F.col("gap") >= min(RANK_GAPS))
    best = rows.groupBy("game_id", "home", "gap").agg(F.max("chance").alias("chance")).join(home_won, "game_id")
    best = best.withColumn("won", F.col("home") == F.col("home_won"))
    gaps = F.explode(F.sequence(F.lit(min(RANK_GAPS)), F.least(F.col("gap"), F.lit(max(RANK_GAPS)))))
    best = best.withColumn("min_rank_gap", gaps).groupBy("game_id", "home", "won", "min_rank_gap").agg(F.max("chance").alias("chance"))
    counts = best.groupBy("min_rank_gap").agg(F.count_if("won").alias("upsets"), *(
        F.count_if((F.col("chance") >= percent / 100) & right).alias(f"{name}_{percent}")
        for percent in WIN_PERCENTS for name, right in (("alerts", F.lit(True)), ("right", F.col("won")))))
    settings = states.sparkSession.range(min(RANK_GAPS), max(RANK_GAPS) + 1).select(F.col("id").cast("int").alias("min_rank_gap"))
    each = F.explode(F.array(*(F.struct(F.lit(p).alias("min_win_percent"), F.col(f"alerts_{p}").alias("alerts"), F.col(f"right_{p}").alias("right_alerts"))
                               for p in WIN_PERCENTS)))
    found = settings.join(counts, "min_rank_gap", "left").na.fill(0).select("min_rank_gap", each.alias("s"), "upsets").select("min_rank_gap", "s.*", "upsets")
    return found.withColumns({"precision": F.try_divide("right_alerts", "alerts"), "recall": F.try_divide("right_alerts", "upsets")})
