"""Season statistics per team, season and segment.

One pass over the team box-score rows computes every raw sum and count a
segment needs (``s_<x>``, ``n_<x>``); ratios are derived from those sums only
after the positivity filter, so a zero denominator can never fail the job
whatever order Spark evaluates the projection in.  The three segments are one
aggregation over games exploded into their segments, not three scans.

Plan shape: distinct team rows -> left join per-game team minutes -> join final
games -> one shuffle by team and season -> segments and aggregation on (team_id,
team_abbr, season, segment).  The possession estimate is then a window over the (small)
aggregated rows of a team's season and segment, whatever the abbreviation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import dbl, positive, possessions, ratio
from courtside.operators.games import canonical_abbr, distinct_rows, segments_of
from courtside.operators.player_stats import played

# Alias map of renamed teams: old abbreviation -> current abbreviation.
DEFAULT_ALIASES = {"EKY": "EKU"}

# Box-score counts averaged per game for a team and (suffix _opp) its opponent.
COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "pts", "oreb", "dreb",
          "ast", "stl", "blk", "tov", "pf", "tech_fl", "flag_fl"]
BOTH_SIDES = COUNTS + [f"{c}_opp" for c in COUNTS]

GROUP_KEYS = ["team_id", "team_abbr", "season", "segment"]
SEASON_KEYS = ["team_id", "season", "segment"]


def team_minutes(player_box: DataFrame, played_lines: DataFrame | None = None) -> DataFrame:
    """(game_id, team_id, mp, players): player minutes per game and team.

    Identical repeated player rows count once; ``mp`` is NULL when no row has
    minutes, ``players`` counts rows with minutes.

    Alone, this is one distinct and one aggregation after a single shuffle of
    narrow rows by game.  A join by game and team then shuffles the few sums
    again, so no task holds the lines and the rows they are joined to at once.  When the plan also needs the distinct played lines
    (:func:`played_rows`), pass them as ``played_lines``: distinct rows split
    exactly into played lines with a player id and the rest, so the minutes
    are then summed from that shared exchange (or checkpoint), plus the few
    remaining rows that carry minutes, with the (game, team) keys from a
    two-column scan that collapses on the map side."""
    with_team = player_box.where(F.col("team_id").isNotNull() & F.col("game_id").isNotNull())
    if played_lines is None:
        rows = distinct_rows(with_team, ["game_id", "team_id", "mp"], ["game_id"])
    else:
        keys = (with_team.select("game_id", "team_id").distinct()
                .select("game_id", "team_id", F.lit(None).cast("int").alias("mp")))
        lines = played_lines.select("game_id", "team_id", "mp")
        rest = distinct_rows(with_team.where(~played() & F.col("mp").isNotNull()), ["game_id", "team_id", "mp"], ["game_id", "team_id"])
        rows = keys.unionByName(lines).unionByName(rest)
    return (rows.groupBy("game_id", "team_id")
            .agg(F.sum("mp").alias("mp"), F.count("mp").alias("players")))


def team_game_rows(team_box: DataFrame, finals: DataFrame, minutes: DataFrame,
                   aliases: dict[str, str] | None = None) -> DataFrame:
    """Distinct team rows with a team id, on final games, once per segment.

    ``finals`` carries (game_id, season, game_type, conference_game_flg);
    ``minutes`` is :func:`team_minutes`.  A team's games of a season lie in many
    tasks and hardly add up there, so the rows are brought together as they
    are and take their segments after it.
    """
    rows = distinct_rows(team_box.where(F.col("team_id").isNotNull()), ["game_id", "team_id", "team_abbr", *BOTH_SIDES], ["game_id", "team_id"])
    rows = rows.join(minutes.select("game_id", "team_id", F.col("mp").alias("team_mp")),
                     ["game_id", "team_id"], "left")
    rows = rows.join(finals.select("game_id", "season", "game_type", "conference_game_flg"), "game_id")
    return rows.select(
        "team_id", canonical_abbr(F.col("team_abbr"), aliases).alias("team_abbr"),
        "season", "game_type", "conference_game_flg", "team_mp", *BOTH_SIDES).repartition("team_id", "season").select("*", segments_of())


def team_names(segments: DataFrame) -> DataFrame:
    """(team_id, season, segment, team): a team's display name in a season segment,
    read from the games (home or away side).  Kept apart from the sums so the big
    aggregation holds only fixed-width buffers (a hash aggregation); this one is
    over two rows per game and is reduced on the map side."""
    sides = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team"))))
    named = segments.select("season", "segment", sides.alias("s")).select(
        "s.team_id", "season", "segment", "s.team")
    return (named.where(F.col("team_id").isNotNull() & F.col("team").isNotNull())
            .groupBy(*SEASON_KEYS).agg(F.max("team").alias("team")))


def staged_team_sums(rows: DataFrame) -> DataFrame:
    """Raw sums and non-NULL counts per (team_id, team_abbr, season, segment),
    plus the season possession estimate and the keep flag of the filter."""
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("gp"),
        F.sum(F.when(F.col("pts") > F.col("pts_opp"), 1).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("pts") < F.col("pts_opp"), 1).otherwise(0)).alias("losses"),
        F.sum("team_mp").alias("mp"),
    ]
    for c in BOTH_SIDES:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    sums = rows.groupBy(*GROUP_KEYS).agg(*aggs)

    season = Window.partitionBy(*SEASON_KEYS)

    def season_sum(c: str) -> Column:
        return F.sum(f"s_{c}").over(season)

    own = possessions(season_sum("fga"), season_sum("fta"), season_sum("oreb"), season_sum("tov"))
    opp = possessions(season_sum("fga_opp"), season_sum("fta_opp"),
                      season_sum("oreb_opp"), season_sum("tov_opp"))
    keep = (positive(F.col("s_fga")) & positive(F.col("s_fta")) & positive(F.col("s_fg3a"))
            & positive(F.col("s_fga_opp")) & positive(F.col("s_fta_opp"))
            & positive(F.col("s_fg3a_opp")) & positive(F.col("s_oreb_opp") + F.col("s_dreb")))
    return sums.withColumn("poss", F.lit(0.5) * own + F.lit(0.5) * opp).withColumn("keep", keep)


def kept(staged: DataFrame) -> DataFrame:
    """Groups that pass the filter: attempts of both sides and the rebound
    chances all above zero."""
    return staged.where("keep")


def _mean(c: str) -> Column:
    return ratio(F.col(f"s_{c}"), F.col(f"n_{c}"))


def _s(c: str) -> Column:
    return dbl(F.col(f"s_{c}"))


def record_columns() -> list[Column]:
    return [F.col("gp"), F.col("wins"), F.col("losses"),
            ratio(F.col("wins"), F.col("gp")).alias("win_pct")]


def _side_averages(sfx: str) -> list[Column]:
    def m(c: str) -> Column:
        return _mean(f"{c}{sfx}")

    return [
        m("fgm").alias(f"fgm{sfx}"), m("fga").alias(f"fga{sfx}"),
        ratio(F.col(f"s_fgm{sfx}"), F.col(f"s_fga{sfx}")).alias(f"fg_pct{sfx}"),
        m("fg3m").alias(f"fg3m{sfx}"), m("fg3a").alias(f"fg3a{sfx}"),
        ratio(F.col(f"s_fg3m{sfx}"), F.col(f"s_fg3a{sfx}")).alias(f"fg3_pct{sfx}"),
        m("ftm").alias(f"ftm{sfx}"), m("fta").alias(f"fta{sfx}"),
        ratio(F.col(f"s_ftm{sfx}"), F.col(f"s_fta{sfx}")).alias(f"ft_pct{sfx}"),
        m("pts").alias(f"pts{sfx}"),
        (m("oreb") + m("dreb")).alias(f"reb{sfx}"),
        m("oreb").alias(f"oreb{sfx}"), m("dreb").alias(f"dreb{sfx}"),
        m("ast").alias(f"ast{sfx}"), m("stl").alias(f"stl{sfx}"), m("blk").alias(f"blk{sfx}"),
        m("tov").alias(f"tov{sfx}"), m("pf").alias(f"pf{sfx}"),
        m("tech_fl").alias(f"tech_fl{sfx}"), m("flag_fl").alias(f"flag_fl{sfx}"),
    ]


def box_average_columns() -> list[Column]:
    return _side_averages("") + _side_averages("_opp")


def efficiency_columns() -> list[Column]:
    poss, mp = F.col("poss"), F.col("mp")
    has_poss = positive(poss)
    off = F.when(has_poss, F.lit(100.0) * _s("pts") / poss)
    dfn = F.when(has_poss, F.lit(100.0) * _s("pts_opp") / poss)
    pace = F.when(positive(mp), F.lit(40.0) * (F.lit(2.0) * poss) / (F.lit(2.0) * (dbl(mp) / 5.0)))
    return [mp.alias("mp"), poss.alias("poss"), pace.alias("pace"),
            off.alias("off_rtg"), dfn.alias("def_rtg"), (off - dfn).alias("net_rtg")]


def _factors(own: str, other: str, sfx: str) -> list[Column]:
    def s(c: str, side: str) -> Column:
        return _s(f"{c}{side}")

    return [
        ratio(s("fg3a", own), s("fga", own)).alias(f"fg3_rate{sfx}"),
        ratio(s("fta", own), s("fga", own)).alias(f"ft_rate{sfx}"),
        ratio(s("fgm", own) + F.lit(0.5) * s("fg3m", own), s("fga", own)).alias(f"efg_pct{sfx}"),
        ratio(s("tov", own),
              s("fga", own) + F.lit(0.475) * s("fta", own) + s("tov", own)).alias(f"tov_pct{sfx}"),
        ratio(s("oreb", own), s("oreb", own) + s("dreb", other)).alias(f"oreb_pct{sfx}"),
        ratio(s("ftm", own), s("fga", own)).alias(f"ff_ft_rate{sfx}"),
    ]


def four_factor_columns() -> list[Column]:
    return _factors("", "_opp", "") + _factors("_opp", "", "_opp")


def key_columns() -> list[Column]:
    return [F.col("team_id"), F.col("team_abbr"), F.col("season"),
            F.col("segment").alias("game_type")]


def team_season_record(staged: DataFrame) -> DataFrame:
    return kept(staged).select(*key_columns(), *record_columns())


def team_season_box_averages(staged: DataFrame) -> DataFrame:
    return kept(staged).select(*key_columns(), *box_average_columns())


def team_season_efficiency(staged: DataFrame) -> DataFrame:
    return kept(staged).select(*key_columns(), *efficiency_columns())


def team_four_factors(staged: DataFrame) -> DataFrame:
    return kept(staged).select(*key_columns(), *four_factor_columns())


def team_season_stats(staged: DataFrame, names: DataFrame) -> DataFrame:
    """All 68 columns of a team season row, load timestamp last; ``names`` is
    :func:`team_names` (one small row per team season segment)."""
    return kept(staged).join(names, SEASON_KEYS, "left").select(
        "team", "team_abbr", "team_id", "season", F.col("segment").alias("game_type"),
        *record_columns(), *box_average_columns(), *efficiency_columns(),
        *four_factor_columns(), F.current_timestamp().alias("last_update_dts"))


# Team figures a player's shares are measured against.
CONTEXT_COUNTS = ["fgm", "fga", "fta", "tov", "oreb", "dreb",
                  "fga_opp", "fg3a_opp", "oreb_opp", "dreb_opp"]


def team_context(staged: DataFrame) -> DataFrame:
    """The team season row of (team_id, season, segment) that player shares use:
    per-game means, gp, mp and poss.  When a team wrote two abbreviations in
    one season, their kept rows are combined into one."""
    aggs = [F.sum("gp").alias("t_gp"), F.sum("mp").alias("t_mp"), F.max("poss").alias("t_poss"),
            F.max("team_abbr").alias("t_team_abbr")]
    for c in CONTEXT_COUNTS:
        aggs += [F.sum(f"s_{c}").alias(f"s_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    ctx = kept(staged).groupBy(*SEASON_KEYS).agg(*aggs)
    means = [_mean(c).alias(f"t_{c}") for c in CONTEXT_COUNTS]
    out = ctx.select(*SEASON_KEYS, "t_gp", "t_mp", "t_poss", "t_team_abbr", *means)
    return (out.withColumn("t_reb", F.col("t_oreb") + F.col("t_dreb"))
            .withColumn("t_reb_opp", F.col("t_oreb_opp") + F.col("t_dreb_opp")))


# Team season figures ranked in the leader boards: stat name -> (column, higher is better).
TEAM_LEADER_STATS = {"net_rating": ("net_rtg", True), "offensive_rating": ("off_rtg", True),
                     "defensive_rating": ("def_rtg", False), "pace": ("pace", True),
                     "effective_fg": ("efg_pct", True)}


def team_season_leaders(stats: DataFrame, k: int = 10, segment: str = "All") -> DataFrame:
    """The top ``k`` team rows per season and stat of ``segment`` (a lower
    defensive rating is better); ties share a rank.  ``stats`` has the team
    season columns (:func:`team_season_stats`).  The rank filter lets Spark
    keep each map task's top rows per (season, stat) before the shuffle."""
    boards = [F.struct(F.lit(stat).alias("stat"), F.col(col).alias("value"),
                       (F.col(col) if higher else -F.col(col)).alias("score"))
              for stat, (col, higher) in TEAM_LEADER_STATS.items()]
    board = (stats.where(F.col("game_type") == segment)
             .select("season", "team_id", "team_abbr", F.explode(F.array(*boards)).alias("b"))
             .select("season", "b.stat", "team_id", "team_abbr", "b.value", "b.score")
             .where(F.col("value").isNotNull()))
    order = Window.partitionBy("season", "stat").orderBy(F.desc("score"))
    return (board.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)
            .select("season", "stat", "rank", "team_id", "team_abbr", "value"))
