"""Season statistics per player, team, season and segment.

Played lines (no did-not-play reason, known player id) of final games are
aggregated to the player grain first; the team's season row is joined after,
on (team_id, season, segment), so the shuffle key stays small and the team row
(one per team season, a few hundred bytes) is joined to already-aggregated
players.  As for teams, ratios come from staged sums after the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import FTA_WEIGHT, dbl, positive, ratio
from courtside.operators.games import distinct_rows, segments_of

# Player box-score counts summed and averaged per season.
LINE_COUNTS = ["mp", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
               "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]
# The fifteen counts reported per 40 minutes, in report order.
PER40_COUNTS = ["pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
                "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]

PLAYER_KEYS = ["player_id", "team_id", "season", "segment"]
LINE_COLUMNS = ["game_id", "player_id", "player", "team_id", "starter_flg", *LINE_COUNTS]


def played() -> Column:
    """A played line with a known player: no did-not-play reason and a player id
    (never NULL itself, so its negation is exact)."""
    return F.col("dnp_reason").isNull() & F.col("player_id").isNotNull()


def played_rows(player_box: DataFrame) -> DataFrame:
    """LINE_COLUMNS of the distinct played lines with a player and team id, brought together by team.

    The season sums and the team minutes build the same distinct-lines
    exchange, so adaptive execution shuffles the lines once."""
    return distinct_rows(_with_ids(player_box), LINE_COLUMNS, ["team_id"])


def _with_ids(player_box: DataFrame) -> DataFrame:
    return player_box.where(played() & F.col("team_id").isNotNull() & F.col("game_id").isNotNull())


def played_lines(played: DataFrame, player_box: DataFrame, finals: DataFrame) -> DataFrame:
    """Distinct played lines (:func:`played_rows`) of final games, with ``game``: what tells the game's season and segments.

    A join by game would shuffle every line a second time.  Instead one row per
    game and team is sent to where the team's lines are, and each line takes
    the game from there."""
    parts = int(played.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    game = F.struct("season", "game_type", "conference_game_flg").alias("game")
    of_team = (_with_ids(player_box).select("game_id", "team_id").distinct().join(finals.select("game_id", game), "game_id")
               .repartition(parts, "team_id"))
    no_game = F.lit(None).cast(of_team.schema["game"].dataType).alias("game")
    rows = played.select("*", no_game).unionByName(of_team, allowMissingColumns=True)
    found = F.max("game").over(Window.partitionBy("team_id", "game_id"))
    return rows.withColumn("game", found).where(F.col("player_id").isNotNull() & F.col("game").isNotNull())


def player_sums(lines: DataFrame) -> DataFrame:
    """Games, sums, counts and a written name per player, team, season and segment.

    A team's lines lie together (:func:`played_rows`), so they take their
    segments and add up without another shuffle."""
    counts = [*(F.sum(c).alias(f"s_{c}") for c in LINE_COUNTS), *(F.count(c).alias(f"n_{c}") for c in LINE_COUNTS)]
    by_name = (lines.select("player_id", "player", "team_id", "game.*", *LINE_COUNTS).select("*", segments_of())
               .groupBy(*PLAYER_KEYS, "player").agg(F.count(F.lit(1)).alias("gp"), *counts))
    return by_name.groupBy(*PLAYER_KEYS).agg(
        F.max("player").alias("player"), *(F.sum(c).alias(c) for c in by_name.columns if c not in (*PLAYER_KEYS, "player")))


def staged_player_sums(lines: DataFrame, context: DataFrame, named_by: tuple[str, ...] = ("player_id",)) -> DataFrame:
    """Player sums joined to the team context, with the keep filter
    (attempts, free throws, turnovers and minutes above zero, and a positive
    assist-share denominator) applied.  ``player`` is one of the names written
    for all lines that share ``named_by``."""
    name = F.max("player").over(Window.partitionBy(*named_by))
    players = player_sums(lines).withColumn("player", name)
    staged = players.join(context, ["team_id", "season", "segment"])
    staged = staged.withColumn("share", ratio(F.col("s_mp"), dbl(F.col("t_mp")) / 5.0))
    staged = staged.withColumn(
        "ast_den", F.col("share") * F.col("t_fgm") * dbl(F.col("t_gp")) - dbl(F.col("s_fgm")))
    keep = (positive(F.col("s_fga")) & positive(F.col("s_fta")) & positive(F.col("s_tov"))
            & positive(F.col("s_mp")) & positive(F.col("ast_den")))
    return staged.where(keep).select("*", *(ratio(F.col(f"s_{c}"), F.col(f"n_{c}")).alias(f"m_{c}") for c in LINE_COUNTS))


def _s(c: str) -> Column:
    return dbl(F.col(f"s_{c}"))


def key_columns() -> list[Column]:
    return [F.col("player_id"), F.col("team_id"), F.col("season"),
            F.col("segment").alias("game_type")]


def total_columns() -> list[Column]:
    m = {c: F.col(f"m_{c}") for c in LINE_COUNTS}
    return [
        F.col("gp"), F.col("s_mp").alias("mp"), m["pts"].alias("ppg"),
        m["fgm"].alias("fgm"), m["fga"].alias("fga"),
        ratio(F.col("s_fgm"), F.col("s_fga")).alias("fg_pct"),
        m["fg3m"].alias("fg3m"), m["fg3a"].alias("fg3a"),
        F.when(positive(F.col("s_fg3a")), ratio(F.col("s_fg3m"), F.col("s_fg3a"))).alias("fg3_pct"),
        m["ftm"].alias("ftm"), m["fta"].alias("fta"),
        ratio(F.col("s_ftm"), F.col("s_fta")).alias("ft_pct"),
        *[m[c].alias(c) for c in ["oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]],
    ]


def per40_columns() -> list[Column]:
    return [ratio(_s(c) * 40.0, F.col("s_mp")).alias(f"{c}_40") for c in PER40_COUNTS]


def _used() -> Column:
    return _s("fga") + F.lit(FTA_WEIGHT) * _s("fta") + _s("tov")


def shooting_columns() -> list[Column]:
    return [
        ratio(_s("fgm") + F.lit(0.5) * _s("fg3m"), F.col("s_fga")).alias("efg_pct"),
        ratio(_s("pts"), F.lit(2.0) * (_s("fga") + F.lit(FTA_WEIGHT) * _s("fta"))).alias("ts_pct"),
        ratio(F.col("s_fg3a"), F.col("s_fga")).alias("fg3_rate"),
        ratio(F.col("s_fta"), F.col("s_fga")).alias("ft_rate"),
    ]


def tov_pct_column() -> Column:
    return ratio(_s("tov"), _used()).alias("tov_pct")


def share_columns() -> list[Column]:
    t = {c: F.col(f"t_{c}") for c in ["oreb", "dreb", "reb", "oreb_opp", "dreb_opp", "reb_opp",
                                      "fgm", "fga", "fta", "tov", "fga_opp", "fg3a_opp", "poss"]}
    gp = dbl(F.col("t_gp"))
    on_court = dbl(F.col("t_mp")) / 5.0
    share = F.col("share")
    mp = _s("mp")
    return [
        ratio(_s("oreb") * on_court, mp * (t["oreb"] + t["dreb_opp"]) * gp).alias("oreb_pct"),
        ratio(_s("dreb") * on_court, mp * (t["dreb"] + t["oreb_opp"]) * gp).alias("dreb_pct"),
        ratio(_s("reb") * on_court, mp * (t["reb"] + t["reb_opp"]) * gp).alias("reb_pct"),
        ratio(_s("ast"), F.col("ast_den")).alias("ast_pct"),
        ratio(_s("stl"), share * t["poss"]).alias("stl_pct"),
        ratio(_s("blk"), share * (t["fga_opp"] - t["fg3a_opp"]) * gp).alias("blk_pct"),
        ratio(_used(), share * (t["fga"] + F.lit(FTA_WEIGHT) * t["fta"] + t["tov"]) * gp)
        .alias("usg_pct"),
    ]


def player_season_totals(staged: DataFrame) -> DataFrame:
    cols = key_columns()
    return staged.select(cols[0], F.col("player"), *cols[1:], *total_columns())


def player_per40_rates(staged: DataFrame) -> DataFrame:
    return staged.select(*key_columns(), *per40_columns())


def player_shooting_efficiency(staged: DataFrame) -> DataFrame:
    return staged.select(*key_columns(), *shooting_columns(), tov_pct_column())


def player_advanced_shares(staged: DataFrame) -> DataFrame:
    return staged.select(*key_columns(), *share_columns())


def player_season_stats(staged: DataFrame) -> DataFrame:
    """All 55 columns of a player season row, load timestamp last."""
    shares = share_columns()
    return staged.select(
        "player", "player_id", "team",
        F.col("t_team_abbr").alias("team_abbr"), "team_id", "season",
        F.col("segment").alias("game_type"),
        *total_columns(), *per40_columns(), *shooting_columns(),
        *shares[:6], tov_pct_column(), shares[6],
        F.current_timestamp().alias("last_update_dts"))


# Per-game figures ranked in the season leader boards: stat name -> column of
# the player season totals.
LEADER_STATS = {"points": "ppg", "rebounds": "reb", "assists": "ast", "steals": "stl",
                "blocks": "blk"}


def season_leaders(totals: DataFrame, k: int = 10, min_games: int = 10,
                   segment: str = "All") -> DataFrame:
    """The top ``k`` players per season and stat by per-game average, among
    player season rows of ``segment`` with at least ``min_games`` games.

    Ties share a rank, so a board can hold more than ``k`` rows.  The rank
    filter lets Spark keep only each map task's top rows per (season, stat)
    before the shuffle, so a season's board never gathers all of its players
    in one task."""
    board = (totals.where((F.col("game_type") == segment) & (F.col("gp") >= min_games))
             .select("season", "player_id", "player", "team_id", "gp",
                     F.explode(F.array(*[F.struct(F.lit(stat).alias("stat"),
                                                  F.col(col).alias("value"))
                                         for stat, col in LEADER_STATS.items()])).alias("s"))
             .select("season", "s.stat", "player_id", "player", "team_id", "gp", "s.value")
             .where(F.col("value").isNotNull()))
    order = Window.partitionBy("season", "stat").orderBy(F.desc("value"))
    return (board.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)
            .select("season", "stat", "rank", "player_id", "player", "team_id", "gp", "value"))
