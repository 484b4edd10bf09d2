"""Column layouts of the stored tables and of the scoreboard page JSON.

Stored tables are written through :func:`typed`, which projects a DataFrame to
the table's column order and casts every column to its declared type, so a
value that does not fit becomes NULL instead of failing the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# game_summaries: one row per game per load (45 scoreboard columns + load time).
GAME_SUMMARIES = [
    ("game_id", "bigint"), ("status", "string"), ("status_detail", "string"),
    ("game_type", "string"), ("neutral_site_flg", "boolean"), ("date", "date"),
    ("season", "int"), ("home_team", "string"), ("away_team", "string"),
    ("home_team_rank_seed", "int"), ("away_team_rank_seed", "int"),
    ("home_team_score", "int"), ("away_team_score", "int"), ("location", "string"),
    ("venue", "string"), ("venue_id", "bigint"), ("attendance", "int"),
    ("broadcast", "string"), ("headline_long", "string"), ("headline_short", "string"),
    ("home_team_abbr", "string"), ("home_team_id", "bigint"),
    ("home_team_conference_id", "int"), ("home_team_d1_flg", "boolean"),
    ("home_team_winner", "boolean"), ("away_team_abbr", "string"),
    ("away_team_id", "bigint"), ("away_team_conference_id", "int"),
    ("away_team_d1_flg", "boolean"), ("away_team_winner", "boolean"),
    ("conference_game_flg", "boolean"), ("notes", "string"),
    ("group_conference_flg", "boolean"), ("group_id", "int"), ("group_name", "string"),
    ("home_team_overall_record", "string"), ("home_team_conference_record", "string"),
    ("home_team_home_record", "string"), ("home_team_away_record", "string"),
    ("away_team_overall_record", "string"), ("away_team_conference_record", "string"),
    ("away_team_home_record", "string"), ("away_team_away_record", "string"),
    ("postseason_tourney", "string"), ("ncaa_tournament_flg", "boolean"),
    ("load_ts", "timestamp"),
]

# player_boxscores: one row per game, team and player line (did-not-play included).
PLAYER_BOXSCORES = [
    ("game_id", "bigint"), ("player", "string"), ("player_id", "bigint"),
    ("position", "string"), ("team_abbr", "string"), ("team_id", "bigint"),
    ("starter_flg", "boolean"), ("mp", "int"), ("fg", "string"), ("fgm", "int"),
    ("fga", "int"), ("fg3", "string"), ("fg3m", "int"), ("fg3a", "int"),
    ("ft", "string"), ("ftm", "int"), ("fta", "int"), ("oreb", "int"), ("dreb", "int"),
    ("reb", "int"), ("ast", "int"), ("stl", "int"), ("blk", "int"), ("tov", "int"),
    ("pf", "int"), ("pts", "int"), ("dnp_reason", "string"),
]

# The box-score figures a team row carries for itself and, with suffix _opp,
# for its opponent.
TEAM_FIGURES = [
    ("pts", "int"), ("fg", "string"), ("fgm", "int"), ("fga", "int"), ("fg_pct", "double"),
    ("fg3", "string"), ("fg3m", "int"), ("fg3a", "int"), ("fg3_pct", "double"),
    ("ft", "string"), ("ftm", "int"), ("fta", "int"), ("ft_pct", "double"),
    ("oreb", "int"), ("dreb", "int"), ("reb", "int"), ("ast", "int"), ("stl", "int"),
    ("blk", "int"), ("tov", "int"), ("pf", "int"), ("tech_fl", "int"), ("flag_fl", "int"),
]

# team_boxscores: two rows per game, own figures then the opponent's.
TEAM_BOXSCORES = (
    [("game_id", "bigint"), ("team_abbr", "string"), ("team_id", "bigint")]
    + TEAM_FIGURES
    + [("largest_lead", "int"), ("opp_team_abbr", "string")]
    + [(f"{name}_opp", kind) for name, kind in TEAM_FIGURES]
    + [("poss", "double"), ("poss_opp", "double"), ("ortg", "double"),
       ("drtg", "double"), ("net_rtg", "double")]
    # Written by the team box-score load; older stored rows read them as NULL.
    + [("opp_team_id", "bigint"), ("win_flg", "boolean")]
)

# game_summaries_realtime: the games of one live snapshot, the 45 scoreboard
# columns plus the live fields.
GAME_SUMMARIES_REALTIME = [c for c in GAME_SUMMARIES if c[0] != "load_ts"] + [
    ("home_team_win_pct", "double"), ("away_team_win_pct", "double"),
    ("display_clock", "string"), ("period", "int"),
]

# bad_gameids: reject log of games whose page could not be loaded into a table.
BAD_GAMEIDS = [("game_id", "bigint"), ("table_name", "string")]

# page_rejects: scoreboard pages that could not be parsed, retried on the next load.
PAGE_REJECTS = [("page_date", "date"), ("group_num", "int"), ("table_name", "string")]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project ``df`` to ``columns`` in order, casting each (misfits become NULL)."""
    present = set(df.columns)
    out: list[Column] = []
    for name, kind in columns:
        value = F.col(f"`{name}`") if name in present else F.lit(None)
        out.append(value.try_cast(kind).alias(name) if name in present
                   else value.cast(kind).alias(name))
    return df.select(*out)


# ---------------------------------------------------------------------------
# Scoreboard page JSON: the object from '{"leagues"' up to ';window.'.
# Every scalar leaf is read as text and cast afterwards, so one odd value
# (a number written as text, say) never makes the whole page unreadable.
# ---------------------------------------------------------------------------

def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_TEAM = T.StructType(_s("id", "displayName", "abbreviation", "logo", "conferenceId"))
_COMPETITOR = T.StructType(
    _s("id", "homeAway")
    + [T.StructField("team", _TEAM)]
    + _s("score", "winner")
    + [T.StructField("records", T.ArrayType(T.StructType(_s("name", "summary")))),
       T.StructField("curatedRank", T.StructType(_s("current")))]
)
_VENUE = T.StructType(
    _s("id", "fullName") + [T.StructField("address", T.StructType(_s("city", "state")))])
_PROBABILITY = T.StructType(_s("homeWinPercentage", "awayWinPercentage"))
_COMPETITION = T.StructType(
    _s("id", "attendance", "neutralSite", "conferenceCompetition")
    + [
        T.StructField("venue", _VENUE),
        T.StructField("headlines", T.ArrayType(T.StructType(_s("description", "shortLinkText")))),
        T.StructField("notes", T.ArrayType(T.StructType(_s("headline")))),
        T.StructField("broadcasts", T.ArrayType(T.StructType(
            _s("market") + [T.StructField("names", T.ArrayType(T.StringType()))]))),
        T.StructField("groups", T.StructType(_s("isConference", "id", "name"))),
        T.StructField("situation", T.StructType([T.StructField("lastPlay", T.StructType(
            _s("id") + [T.StructField("probability", _PROBABILITY)]))])),
        T.StructField("competitors", T.ArrayType(_COMPETITOR)),
    ]
)
_STATUS = T.StructType(
    _s("clock", "displayClock", "period")
    + [T.StructField("type", T.StructType(_s("id", "state", "description", "altDetail")))])
EVENT = T.StructType(
    _s("id", "date", "name")
    + [T.StructField("season", T.StructType(_s("year", "type"))),
       T.StructField("competitions", T.ArrayType(_COMPETITION)),
       T.StructField("status", _STATUS)]
)
# A page as a list of one object, its events still as text.
PAGE_JSON = T.ArrayType(T.StructType([T.StructField("events", T.ArrayType(T.StringType()))]))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
