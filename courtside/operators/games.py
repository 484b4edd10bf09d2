"""The games table: one canonical row per game, season segments, cleanup and work lists.

The games table is appended to by every scoreboard load, so a game appears
many times: once per load, again under a tournament group, as exact repeats,
and as old 'Scheduled' rows next to its later 'Final' row.  Everything that
counts games first reduces it with :func:`canonical_games`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ALL_GAMES_GROUP, TOURNAMENT_GROUPS

FINAL = "Final"
SCHEDULED = "Scheduled"

# Season segments a final game can belong to; they overlap.
SEG_ALL = "All"
SEG_REGULAR = "Regular Season"
SEG_CONFERENCE = "Conference"
SEGMENTS = (SEG_ALL, SEG_REGULAR, SEG_CONFERENCE)


def choice_key(status: Column, postseason_tourney: Column, version_ts: Column) -> Column:
    """Order of preference among versions of one game: a 'Final' row first,
    then a tournament row, then the newest version."""
    return F.struct(
        F.coalesce(status == FINAL, F.lit(False)).alias("is_final"),
        postseason_tourney.isNotNull().alias("is_tourney"),
        version_ts.alias("version_ts"),
    )


def canonical_games(games: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per game_id, the preferred version (see :func:`choice_key`).

    ``columns`` limits the carried columns (all by default).  Written as an
    aggregation of ``max(struct(key, row))``: the partial aggregation on each
    map task already collapses the copies of a game, so a game stored a
    million times costs one row in the shuffle.  Rows still tied are copies or
    differ only in free columns; the struct order makes the pick stable.
    """
    carried = [c for c in (columns or games.columns) if c != "game_id"]
    key = choice_key(F.col("status"), F.col("postseason_tourney"), F.col("load_ts"))
    best = F.max(F.struct(key.alias("k"), *[F.col(c) for c in carried])).alias("best")
    return games.groupBy("game_id").agg(best).select(
        "game_id", *[F.col(f"best.{c}").alias(c) for c in carried])


def distinct_rows(rows: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """``columns`` of every different row; rows that differ only elsewhere stay apart, by a 64-bit hash of the other columns.

    Few stored rows are repeats, so they are brought together by ``keys`` first:
    no task then holds the rows of a whole input split to compare them.  The
    session's number of shuffle partitions is kept: merged partitions would
    have a task compare, join and sum up several times as many rows at once.
    Without ``keys`` rows are spread evenly, also where one game holds many of them."""
    others = [c for c in rows.columns if c not in columns]
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    rest = F.xxhash64(F.lit(0), *others, *(F.isnull(c) for c in others)).alias("_rest")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*columns, rest).repartition(parts, *(keys or [*columns, "_rest"])).distinct().drop("_rest")


def segment_list(game_type: Column, conference_game_flg: Column) -> Column:
    """The segments of one game: always 'All', plus 'Regular Season' and
    'Conference' when they apply (a NULL type or flag adds nothing)."""
    return F.filter(
        F.array(
            F.lit(SEG_ALL),
            F.when(game_type == SEG_REGULAR, F.lit(SEG_REGULAR)),
            F.when(conference_game_flg, F.lit(SEG_CONFERENCE)),
        ),
        lambda s: s.isNotNull(),
    )


# Game columns the season statistics need from the games table.
STAT_GAME_COLUMNS = [
    "status", "season", "game_type", "conference_game_flg", "postseason_tourney", "load_ts",
    "home_team", "away_team", "home_team_id", "away_team_id",
]


def final_stat_games(games: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every final canonical game with the columns that the season statistics need."""
    columns = list(dict.fromkeys(STAT_GAME_COLUMNS + list(extra or [])))
    return canonical_games(games.select("game_id", *columns), columns).where(F.col("status") == FINAL)


def segments_of() -> Column:
    """One row per segment of a game, from its ``game_type`` and ``conference_game_flg``."""
    return F.explode(segment_list(F.col("game_type"), F.col("conference_game_flg"))).alias("segment")


def final_game_segments(games: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(game_id, season, segment, ...extra) for every final canonical game and segment."""
    return final_stat_games(games, extra).select("game_id", "season", segments_of(), *(extra or []))


def stale_scheduled_cleanup(games: DataFrame,
                            as_of: str | datetime = "2025-03-22 00:00:00") -> DataFrame:
    """The rows kept when scheduled rows dated more than a day before ``as_of``
    are deleted.  Dates are read as midnight; NULL dates or statuses are kept."""
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")
    stale = (F.col("status") == SCHEDULED) & (F.col("date").cast("timestamp_ntz") < cutoff)
    return games.where(~F.coalesce(stale, F.lit(False)))


def date_work_list(games: DataFrame) -> DataFrame:
    """(page_date, group_num, page_text) scoreboard pages to fetch.

    The span runs from the first to the last scheduled date.  Every in-season
    day (not July to September) gives the all-games page; March and April days
    also give the four tournament pages.  The span is one aggregated row, so
    the day list is bounded by the calendar, not by the data.
    """
    span = (games.where((F.col("status") == SCHEDULED) & F.col("date").isNotNull())
            .agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    days = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("page_date")))
    month = F.month("page_date")
    groups = F.when(month.isin(3, 4),
                    F.array(*[F.lit(g) for g in [ALL_GAMES_GROUP, *TOURNAMENT_GROUPS]]))
    groups = groups.otherwise(F.array(F.lit(ALL_GAMES_GROUP)))
    return (days.where((month < 7) | (month >= 10))
            .select("page_date", F.explode(groups).alias("group_num"),
                    F.date_format("page_date", "yyyyMMdd").alias("page_text")))


def pending_games(games: DataFrame, loaded: DataFrame, rejects: DataFrame,
                  target: str) -> DataFrame:
    """(target, season, game_id) of final games with no row in ``loaded`` and no
    reject for ``target``.  Both right sides are reduced to distinct ids
    before the anti-joins, so only ids cross the shuffle."""
    final = games.where(F.col("status") == FINAL).select("season", "game_id").distinct()
    done = loaded.select("game_id").distinct()
    refused = rejects.where(F.col("table_name") == target).select("game_id").distinct()
    return (final.join(done, "game_id", "left_anti")
            .join(refused, "game_id", "left_anti")
            .select(F.lit(target).alias("target"), "season", "game_id"))


def order_pending(pending: DataFrame) -> DataFrame:
    return pending.orderBy(F.asc_nulls_last("season"), "target", "game_id")


def canonical_abbr(abbr: Column, aliases: dict[str, str] | None) -> Column:
    """The current abbreviation of a team: the alias map's value, else as given."""
    if not aliases:
        return abbr
    mapping = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, abbr), abbr)


def team_alias_canonicalization(team_box: DataFrame,
                                aliases: dict[str, str] | None) -> DataFrame:
    return (team_box.where(F.col("team_abbr").isNotNull())
            .select("team_id", "team_abbr").distinct()
            .withColumn("canonical_abbr", canonical_abbr(F.col("team_abbr"), aliases)))


def learned_aliases(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Every abbreviation that a team has used, with its current one.

    Teams are told apart by id alone, so two teams that share an abbreviation are never taken for one.
    The current abbreviation is that of the latest season; of several, the one with most games then."""
    columns = ["status", "season", "postseason_tourney", "load_ts"]
    seasons = canonical_games(games.select("game_id", *columns), columns).select("game_id", "season")
    used = team_box.where("team_id is not null and team_abbr is not null").select("game_id", "team_id", "team_abbr").distinct()
    by_season = used.join(seasons, "game_id").groupBy("team_id", "team_abbr", "season").agg(F.count(F.lit(1)).alias("games"))
    latest = F.max(F.struct("season", "games")).alias("latest")
    aliases = by_season.groupBy("team_id", "team_abbr").agg(
        F.sum("games").alias("games"), F.min("season").alias("first_season"), F.max("season").alias("last_season"), latest)
    order = F.struct(-F.col("latest.season"), -F.col("latest.games"), "team_abbr")
    names = aliases.groupBy("team_id").agg(F.min_by("team_abbr", order).alias("current_abbr"))
    teams = aliases.groupBy("team_abbr").agg((F.count(F.lit(1)) > 1).alias("shared"))
    return aliases.join(names, "team_id").join(teams, "team_abbr").select(
        "team_id", "team_abbr", "current_abbr", "games", "first_season", "last_season", "shared")
