"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-throw weight in the possession estimate (attempts that end a possession).
FTA_WEIGHT = 0.475


def dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(dbl(num), dbl(den))


def positive(c: Column) -> Column:
    """True only when c is a known value above 0 (NULL counts as false)."""
    return F.coalesce(c > 0, F.lit(False))


def possessions(fga: Column, fta: Column, oreb: Column, tov: Column) -> Column:
    """Possession estimate of one side: fga + 0.475 fta - oreb + tov."""
    return dbl(fga) + F.lit(FTA_WEIGHT) * dbl(fta) - dbl(oreb) + dbl(tov)


# -- box-score cells ---------------------------------------------------------

# A pair cell is two whole numbers joined by one '-', spaces allowed around each.
_PAIR = r"^\s*(\d+)\s*-\s*(\d+)\s*$"
# Older pages write an empty pair as five dashes; it means 0 of 0.
EMPTY_PAIR = "-----"
# A dash-dash cell stands for zero in a count column.
ZERO_CELL = "--"


def made(pair: Column) -> Column:
    """Made count of a 'M-A' text pair; 0 for '-----'; NULL for anything else."""
    return (F.when(pair == EMPTY_PAIR, F.lit(0))
            .when(pair.rlike(_PAIR), F.regexp_extract(pair, _PAIR, 1).try_cast("int")))


def attempted(pair: Column) -> Column:
    """Attempted count of a 'M-A' text pair; 0 for '-----'; NULL for anything else."""
    return (F.when(pair == EMPTY_PAIR, F.lit(0))
            .when(pair.rlike(_PAIR), F.regexp_extract(pair, _PAIR, 2).try_cast("int")))


def count_cell(cell: Column) -> Column:
    """A count cell as int: '--' is 0, text that is no number is NULL."""
    return F.when(cell == ZERO_CELL, F.lit(0)).otherwise(F.trim(cell).try_cast("int"))


def strip_tabs_newlines(c: Column) -> Column:
    return F.regexp_replace(c, r"[\t\n]", "")


def decode_apostrophe(c: Column) -> Column:
    """Pages write an apostrophe as the entity '&#39;'."""
    return F.replace(c, F.lit("&#39;"), F.lit("'"))


# -- scoreboard codes ----------------------------------------------------------

# Season type code on the scoreboard: 1 preseason, 2 regular season, 3 postseason.
SEASON_TYPES = {1: "Preseason", 2: "Regular Season", 3: "Postseason"}
# Scoreboard group numbers: 50 lists all games; the others list one tournament.
ALL_GAMES_GROUP = 50
TOURNAMENT_GROUPS = {100: "NCAA", 98: "NIT", 55: "CIT", 56: "CBI"}
NCAA_GROUP = 100
# Rank 99 on the scoreboard means "not ranked".
UNRANKED = 99


def _code_map(mapping: dict[int, str]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def season_type_label(code: Column) -> Column:
    """Preseason / Regular Season / Postseason; NULL for other or absent codes."""
    return F.try_element_at(_code_map(SEASON_TYPES), code.try_cast("int"))


def tourney_label(group_num: Column) -> Column:
    return F.try_element_at(_code_map(TOURNAMENT_GROUPS), group_num.try_cast("int"))


def ncaa_flag(group_num: Column) -> Column:
    return F.coalesce(group_num.try_cast("int") == NCAA_GROUP, F.lit(False))


def rank_or_null(rank: Column) -> Column:
    r = rank.try_cast("int")
    return F.when(r != UNRANKED, r)
