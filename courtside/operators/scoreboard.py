"""Scoreboard and live pages: embedded JSON to typed game rows.

A page carries one JSON object, from the text '{"leagues"' up to the first
';window.' after it.  Its events are cut out as text first, then each is parsed with
an explicit nested schema (:data:`courtside.schemas.EVENT`); absent keys and values of another
shape become NULL, and only text that is not JSON or has no events list marks the page rejected.
Parsing is a narrow, per-row step: pages are never shuffled with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.columns import (
    decode_apostrophe,
    ncaa_flag,
    rank_or_null,
    season_type_label,
    tourney_label,
)
from courtside.operators.games import FINAL

JSON_START = '{"leagues"'
JSON_END = ";window."
PAGE_KEYS = ["page_date", "group_num"]
TOURNEY_COLUMNS = ["postseason_tourney", "ncaa_tournament_flg"]


def page_json(html: Column) -> Column:
    """The JSON text of a page, or NULL when either marker is missing."""
    start = F.instr(html, JSON_START)
    end = F.call_function("locate", F.lit(JSON_END), html, start)
    return F.when((start > 0) & (end > 0),
                  F.call_function("substring", html, start, end - start))


def parse_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``doc`` (the parsed JSON) and ``usable`` to each page row; drop the text.

    Usable: both markers found, the text between is JSON, and it holds an
    events list (an empty list is usable)."""
    text = page_json(F.col(html))
    # As the only element of a list, the text must be one whole JSON value: nothing may follow it.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schemas.PAGE_JSON, schemas.STRICT_JSON)
    # Inside the function the parsed list has a name, so that using it twice doesn't parse it twice.
    events = F.get(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, 0)["events"])), 0)
    # Each event is typed on its own, so one of another shape costs nothing but itself.
    page = F.struct(F.transform(events, lambda event: F.from_json(event, schemas.EVENT)).alias("events"))
    # Filters on a generator's output stay above it, so each page is parsed once.
    parsed = pages.select(*[c for c in pages.columns if c != html], F.explode(F.array(page)).alias("page"))
    return parsed.withColumnRenamed("page", "doc").withColumn("usable", F.col("doc.events").isNotNull())


def typed_page_keys(pages: DataFrame) -> DataFrame:
    """page_date text (yyyymmdd) as a date and group_num text as an int."""
    return (pages.withColumn("page_date",
                             F.try_to_timestamp(F.col("page_date"), F.lit("yyyyMMdd")).cast("date"))
            .withColumn("group_num", F.col("group_num").try_cast("int")))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with typed keys, ``doc`` and ``usable``; pages that have them already stay as they are."""
    return pages if "doc" in pages.columns else typed_page_keys(parse_pages(pages))


def page_events(parsed: DataFrame) -> DataFrame:
    """One row per usable page and element of its events list (``ev``, ``ev_pos``)."""
    return (parsed.where("usable")
            .select("*", F.posexplode("doc.events").alias("ev_pos", "ev"))
            .drop("doc"))


def _comp(ev: Column) -> Column:
    return F.get(ev["competitions"], 0)


def _team(ev: Column, side: int) -> Column:
    return F.get(_comp(ev)["competitors"], side)


def _records(competitor: Column, prefix: str) -> dict[str, Column]:
    """Season records by the length of the list: 4 = overall, home, away,
    conference; 2 = overall, conference; anything else gives none."""
    recs = competitor["records"]
    n = F.size(recs)

    def summary(i: int) -> Column:
        return F.get(recs, i)["summary"]

    return {
        f"{prefix}_overall_record": F.when(n == 4, summary(0)).when(n == 2, summary(0)),
        f"{prefix}_home_record": F.when(n == 4, summary(1)),
        f"{prefix}_away_record": F.when(n == 4, summary(2)),
        f"{prefix}_conference_record": F.when(n == 4, summary(3)).when(n == 2, summary(1)),
    }


def record_columns(ev: Column) -> dict[str, Column]:
    return {**_records(_team(ev, 0), "home_team"), **_records(_team(ev, 1), "away_team")}


def status_columns(ev: Column) -> dict[str, Column]:
    status = ev["status"]
    return {
        "status": status["type"]["description"],
        "status_detail": F.when(status.isNotNull(),
                                F.coalesce(status["type"]["altDetail"], F.lit("Reg"))),
    }


def venue_columns(ev: Column) -> dict[str, Column]:
    venue = _comp(ev)["venue"]
    address = venue["address"]
    return {
        "venue": venue["fullName"],
        "venue_id": venue["id"].try_cast("bigint"),
        "location": F.concat(address["city"], F.lit(", "), address["state"]),
    }


def text_columns(ev: Column) -> dict[str, Column]:
    comp = _comp(ev)
    headline = F.get(comp["headlines"], 0)
    return {
        "headline_long": decode_apostrophe(headline["description"]),
        "headline_short": decode_apostrophe(headline["shortLinkText"]),
        "notes": F.get(comp["notes"], 0)["headline"],
        "broadcast": F.get(F.get(comp["broadcasts"], 0)["names"], 0),
    }


def named(cols: dict[str, Column], names: list[str] | None = None) -> list[Column]:
    return [cols[n].alias(n) for n in (names or list(cols))]


def side_columns(ev: Column, side: int, prefix: str) -> dict[str, Column]:
    c = _team(ev, side)
    team = c["team"]
    return {
        f"{prefix}": team["displayName"],
        f"{prefix}_abbr": team["abbreviation"],
        f"{prefix}_id": team["id"].try_cast("bigint"),
        f"{prefix}_conference_id": team["conferenceId"].try_cast("int"),
        f"{prefix}_d1_flg": team["logo"].isNotNull(),
        f"{prefix}_winner": c["winner"].try_cast("boolean"),
        f"{prefix}_score": c["score"].try_cast("int"),
        f"{prefix}_rank_seed": rank_or_null(c["curatedRank"]["current"]),
    }


def game_columns(ev: Column, page_date: Column, group_num: Column) -> list[Column]:
    """The 45 scoreboard columns of the games table, in table order."""
    comp = _comp(ev)
    groups = comp["groups"]
    cols: dict[str, Column] = {
        "game_id": ev["id"].try_cast("bigint"),
        "game_type": season_type_label(ev["season"]["type"]),
        "neutral_site_flg": comp["neutralSite"].try_cast("boolean"),
        "date": page_date,
        "season": ev["season"]["year"].try_cast("int"),
        "attendance": comp["attendance"].try_cast("int"),
        "conference_game_flg": comp["conferenceCompetition"].try_cast("boolean"),
        "group_conference_flg": groups["isConference"].try_cast("boolean"),
        "group_id": groups["id"].try_cast("int"),
        "group_name": groups["name"],
        "postseason_tourney": tourney_label(group_num),
        "ncaa_tournament_flg": ncaa_flag(group_num),
        **side_columns(ev, 0, "home_team"),
        **side_columns(ev, 1, "away_team"),
    }
    cols.update({**status_columns(ev), **venue_columns(ev), **text_columns(ev),
                 **record_columns(ev)})
    return named(cols, [name for name, _ in schemas.GAME_SUMMARIES if name != "load_ts"])


def live_columns(ev: Column) -> list[Column]:
    """Live-only fields: period, clock and the win probabilities of the last play."""
    status = ev["status"]
    prob = _comp(ev)["situation"]["lastPlay"]["probability"]
    return [
        status["period"].try_cast("int").alias("period"),
        status["displayClock"].alias("display_clock"),
        prob["homeWinPercentage"].try_cast("double").alias("home_team_win_pct"),
        prob["awayWinPercentage"].try_cast("double").alias("away_team_win_pct"),
    ]


# -- scoreboard page queries --------------------------------------------------

def scoreboard_games(pages: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Every event of every usable page as a 46-column games-table row."""
    events = page_events(parsed_pages(pages))
    ev = F.col("ev")
    stamp = load_ts if load_ts is not None else F.current_timestamp()
    return events.select(*game_columns(ev, F.col("page_date"), F.col("group_num")),
                         stamp.cast("timestamp").alias("load_ts"))


def scoreboard_event_flatten(pages: DataFrame) -> DataFrame:
    """One row per usable page and event with the core game fields."""
    events = page_events(parsed_pages(pages))
    ev = F.col("ev")
    side = {**side_columns(ev, 0, "home_team"), **side_columns(ev, 1, "away_team")}
    return events.select(
        "page_date", "group_num", ev["id"].try_cast("bigint").alias("game_id"),
        ev["season"]["year"].try_cast("int").alias("season"),
        ev["status"]["type"]["description"].alias("status"),
        *[side[c].alias(c) for c in ["home_team_id", "away_team_id", "home_team_score",
                                     "away_team_score", "home_team_rank_seed",
                                     "away_team_rank_seed"]],
        _comp(ev)["neutralSite"].try_cast("boolean").alias("neutral_site_flg"),
        _comp(ev)["attendance"].try_cast("int").alias("attendance"),
    )


def scoreboard_page_rejects(pages: DataFrame, table_name: str = "game_summaries") -> DataFrame:
    """Distinct (page_date, group_num) with at least one page that cannot be parsed."""
    parsed = parsed_pages(pages)
    return (parsed.where(~F.col("usable")).select(*PAGE_KEYS).distinct()
            .withColumn("table_name", F.lit(table_name)))


def latest_page_events(pages: DataFrame) -> DataFrame:
    """Events of the newest usable page of each (page_date, group_num), one row
    per (page_date, group_num, game_id).

    The newest fetch time per date and group is a tiny table, bounded by the
    calendar (days x five groups), so it is broadcast to the parsed pages."""
    parsed = typed_page_keys(parse_pages(pages.select(*PAGE_KEYS, "fetched_ts", "html")))
    usable = parsed.where("usable")
    newest = usable.groupBy(*PAGE_KEYS).agg(F.max("fetched_ts").alias("fetched_ts"))
    latest = usable.join(F.broadcast(newest), PAGE_KEYS + ["fetched_ts"])
    events = page_events(latest).withColumn("game_id", F.col("ev.id").try_cast("bigint"))
    keys = PAGE_KEYS + ["game_id"]
    first = F.min_by(F.col("ev"), F.struct("ev_pos", F.xxhash64(F.col("ev").cast("string"))))
    return events.groupBy(*keys).agg(first.alias("ev"))


def event_team_records(pages: DataFrame) -> DataFrame:
    ev = F.col("ev")
    return latest_page_events(pages).select(
        *PAGE_KEYS, "game_id",
        *named(record_columns(ev), [f"{side}_team_{kind}_record" for side in ("home", "away")
                                    for kind in ("overall", "home", "away", "conference")]))


def event_labels(pages: DataFrame) -> DataFrame:
    ev = F.col("ev")
    return latest_page_events(pages).select(
        *PAGE_KEYS, "game_id",
        season_type_label(ev["season"]["type"]).alias("game_type"),
        status_columns(ev)["status_detail"].alias("status_detail"),
        tourney_label(F.col("group_num")).alias("postseason_tourney"),
        ncaa_flag(F.col("group_num")).alias("ncaa_tournament_flg"),
        rank_or_null(_team(ev, 0)["curatedRank"]["current"]).alias("home_rank"),
        rank_or_null(_team(ev, 1)["curatedRank"]["current"]).alias("away_rank"),
    )


def event_venue_location(pages: DataFrame) -> DataFrame:
    return latest_page_events(pages).select(*PAGE_KEYS, "game_id", *named(venue_columns(F.col("ev"))))


def event_text_fields(pages: DataFrame) -> DataFrame:
    return latest_page_events(pages).select(*PAGE_KEYS, "game_id", *named(text_columns(F.col("ev"))))


# -- merging new versions into the games table --------------------------------

def merge_game_versions(games: DataFrame, page_games: DataFrame) -> DataFrame:
    """One row per game_id over the stored rows and freshly parsed page rows.

    A 'Final' version wins; then the newest version time (``load_ts``); on
    equal times a page row wins over a stored one.  ``page_games`` has the
    games-table columns with ``load_ts`` = the page's fetch time.  A tournament
    label, with its flag, comes from the best version that has one, as only the
    tournament's own pages give it.  Written as one aggregation of
    max(struct(key, row)), pre-aggregated on the map side."""
    stored = games.select(*[c for c, _ in schemas.GAME_SUMMARIES]).withColumn("from_page", F.lit(False))
    fresh = page_games.select(*[c for c, _ in schemas.GAME_SUMMARIES]).withColumn("from_page", F.lit(True))
    both = stored.unionByName(fresh)
    carried = [c for c, _ in schemas.GAME_SUMMARIES if c != "game_id"]
    key = F.struct(F.coalesce(F.col("status") == FINAL, F.lit(False)).alias("is_final"),
                   F.col("load_ts").alias("version_ts"), F.col("from_page"))
    best = F.max(F.struct(key.alias("k"), *[F.col(c) for c in carried])).alias("best")
    label = F.struct(key.alias("k"), *TOURNEY_COLUMNS)
    labelled = F.max(F.when(F.col("postseason_tourney").isNotNull(), label)).alias("labelled")

    def column(name: str) -> Column:
        own = F.col(f"best.{name}")
        if name in TOURNEY_COLUMNS:
            own = F.when(F.col("labelled").isNotNull(), F.col(f"labelled.{name}")).otherwise(own)
        return own.alias(name)

    return both.groupBy("game_id").agg(best, labelled).select("game_id", *map(column, carried))


def page_game_versions(pages: DataFrame) -> DataFrame:
    """Games-table rows of every usable page, versioned by the page's fetch time."""
    events = page_events(parsed_pages(pages))
    return events.select(*game_columns(F.col("ev"), F.col("page_date"), F.col("group_num")),
                         F.col("fetched_ts").alias("load_ts"))


def incremental_game_refresh(games: DataFrame, pages: DataFrame) -> DataFrame:
    merged = merge_game_versions(games, page_game_versions(pages))
    return merged.select("game_id", "status", "season", "home_team_id", "away_team_id",
                         "home_team_score", "away_team_score",
                         F.col("load_ts").alias("version_ts"))
