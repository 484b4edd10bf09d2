"""Live scoreboard snapshots: parsed games, the upset rule, alert text, activity.

A snapshot is one live page taken at ``snapshot_ts`` and received at
``received_ts``; rows can arrive late and repeated.  "Newest" always means the
greatest (snapshot_ts, received_ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import NCAA_GROUP
from courtside.operators import scoreboard as SB

IN_PROGRESS = "In Progress"
# Upset rule defaults: rank gap toward the trailing-ranked team, its win
# probability, and the period (second half).
MIN_RANK_GAP = 4
MIN_WIN_PCT = 0.8
UPSET_PERIOD = 2
# Alert text: siren emoji, the hashtag, siren emoji, a blank line, then the score.
SIREN = "\U0001F6A8"
ALERT_HEAD = f"{SIREN} #UpsetAlert {SIREN}\n\n"

LIVE_GAME_COLUMNS = ["game_id", "snapshot_ts", "status", "period", "display_clock",
                     "home_team_abbr", "away_team_abbr", "home_team_score", "away_team_score",
                     "home_team_rank_seed", "away_team_rank_seed",
                     "home_team_win_pct", "away_team_win_pct"]


def snapshot_key() -> Column:
    return F.struct(F.col("snapshot_ts"), F.col("received_ts"))


def live_events(snapshots: DataFrame, group_num: int = NCAA_GROUP) -> DataFrame:
    """One row per snapshot row and event: the 49 realtime columns (the 45
    scoreboard columns, win probabilities, clock, period) with the snapshot's
    times and the event's position.  The live page carries no group, so its
    games take ``group_num`` (by default the NCAA tournament group) and the
    snapshot's date."""
    parsed = SB.parse_pages(snapshots.select("snapshot_ts", "received_ts", "html"))
    events = SB.page_events(parsed)
    ev = F.col("ev")
    return events.select(
        "snapshot_ts", "received_ts", "ev_pos",
        *SB.game_columns(ev, F.to_date("snapshot_ts"), F.lit(group_num)),
        *SB.live_columns(ev),
    )


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The single newest snapshot row (ties on both times: any identical copy).

    The greatest times are found without the page text; only the rows that have
    them are then read with it."""
    newest = snapshots.agg(F.max(snapshot_key()).alias("newest")).select("newest.*")
    keys = ["snapshot_ts", "received_ts"]
    return snapshots.join(F.broadcast(newest), keys).groupBy(*keys).agg(F.max("html").alias("html"))


def one_row_per_game(events: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one event per ``keys`` (the newest received, then the first listed)."""
    carried = [c for c in events.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in carried]),
                    F.struct(F.col("received_ts"), -F.col("ev_pos"))).alias("b")
    return events.groupBy(*keys).agg(best).select(*keys, *[F.col(f"b.{c}").alias(c) for c in carried])


def upset_branches(min_rank_gap: int = MIN_RANK_GAP, min_win_pct: float = MIN_WIN_PCT,
                   period: int = UPSET_PERIOD) -> tuple[Column, Column]:
    """(home is the likely upset winner, away is) for a live game row; NULL
    ranks or probabilities make a branch false."""
    live = (F.col("status") == IN_PROGRESS) & (F.col("period") == period)
    home = ((F.col("home_team_rank_seed") - F.col("away_team_rank_seed") >= min_rank_gap)
            & (F.col("home_team_win_pct") >= min_win_pct))
    away = ((F.col("away_team_rank_seed") - F.col("home_team_rank_seed") >= min_rank_gap)
            & (F.col("away_team_win_pct") >= min_win_pct))
    return F.coalesce(live & home, F.lit(False)), F.coalesce(live & away, F.lit(False))


def upset_candidates(snapshots: DataFrame, min_rank_gap: int = MIN_RANK_GAP,
                     min_win_pct: float = MIN_WIN_PCT, period: int = UPSET_PERIOD) -> DataFrame:
    """(snapshot_ts, game_id) of every snapshot where a lower-ranked team is
    likely to win in the given period.  Events are filtered first; what is left of
    repeated snapshot rows then collapses per snapshot and game."""
    home, away = upset_branches(min_rank_gap, min_win_pct, period)
    shown = ["underdog_side", "home_team_rank_seed", "away_team_rank_seed", "home_team_win_pct", "away_team_win_pct"]
    side = F.when(home, F.lit("home")).otherwise(F.lit("away"))
    found = live_events(snapshots).where(home | away).withColumn("underdog_side", side)
    found = found.select("snapshot_ts", "game_id", "received_ts", "ev_pos", *shown)
    return one_row_per_game(found, ["snapshot_ts", "game_id"]).select("snapshot_ts", "game_id", *shown)


def alert_message(blank: bool = False) -> Column:
    """'<siren> #UpsetAlert <siren>', a blank line, then 'A s1, B s2 with C remaining'
    with the leading team first (home on a tie).  A missing part makes the
    message NULL, or with ``blank`` an empty part."""
    home_leads = F.col("home_team_score") >= F.col("away_team_score")

    def pick(home: str, away: str) -> tuple[Column, Column]:
        return (F.when(home_leads, F.col(home)).otherwise(F.col(away)),
                F.when(home_leads, F.col(away)).otherwise(F.col(home)))

    lead_abbr, trail_abbr = pick("home_team_abbr", "away_team_abbr")
    lead_pts, trail_pts = pick("home_team_score", "away_team_score")
    def text(part: Column) -> Column:
        return F.coalesce(part.cast("string"), F.lit("")) if blank else part.cast("string")

    return F.concat(F.lit(ALERT_HEAD), text(lead_abbr), F.lit(" "), text(lead_pts), F.lit(", "),
                    text(trail_abbr), F.lit(" "), text(trail_pts), F.lit(" with "),
                    text(F.col("display_clock")), F.lit(" remaining"))


ALERT_COLUMNS = ["game_id", "snapshot_ts", "home_team_abbr", "home_team_score",
                 "away_team_abbr", "away_team_score", "display_clock", "message"]


def upset_alert_rows(snapshots: DataFrame, min_rank_gap: int = MIN_RANK_GAP,
                     min_win_pct: float = MIN_WIN_PCT, period: int = UPSET_PERIOD) -> DataFrame:
    """Qualifying (snapshot, game) rows with the alert text (works on a stream)."""
    home, away = upset_branches(min_rank_gap, min_win_pct, period)
    return (live_events(snapshots).where(home | away)
            .withColumn("message", alert_message()).select(*ALERT_COLUMNS))


def live_activity_probe(snapshots: DataFrame) -> DataFrame:
    """One row: the newest snapshot's time, its highest period, its game count
    and how many games are in progress (counted over the events list, no
    explode)."""
    parsed = SB.parse_pages(newest_snapshot(snapshots))
    events = F.when(F.col("usable"), F.col("doc.events"))
    periods = F.transform(events, lambda e: e["status"]["period"].try_cast("int"))
    in_progress = F.filter(events, lambda e: e["status"]["type"]["description"] == IN_PROGRESS)
    probe = parsed.select(
        "snapshot_ts",
        F.array_max(periods).alias("max_period"),
        F.when(events.isNull(), F.lit(0)).otherwise(F.size(events)).cast("bigint").alias("games"),
        F.when(events.isNull(), F.lit(0)).otherwise(F.size(in_progress)).cast("bigint")
        .alias("in_progress"),
    )
    return probe


def score_states(states: DataFrame) -> DataFrame:
    """One score per game and time: of several, the one with more home points, then more away points.  Rows without both scores are left out."""
    scores = ["home_team_score", "away_team_score"]
    both = F.col(scores[0]).isNotNull() & F.col(scores[1]).isNotNull()
    return states.where(both).groupBy("game_id", "snapshot_ts").agg(F.max(F.struct(*scores)).alias("s")).select("game_id", "snapshot_ts", "s.*")


def game_swings(scores: DataFrame) -> DataFrame:
    """Lead changes, largest leads and the comeback of each game, from one score per game and time.

    Level scores don't end a lead: it changes when the team that did not lead last goes ahead.
    A comeback is the other side's largest lead, for the team ahead at last."""
    margin = F.col("home_team_score") - F.col("away_team_score")
    before = Window.partitionBy("game_id").orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, -1)
    leader = F.when(margin != 0, margin > 0)
    rows = scores.withColumn("margin", margin).withColumn("leader", leader)
    rows = rows.withColumn("changed", F.col("leader") != F.last("leader", ignorenulls=True).over(before))
    last = F.max(F.struct(F.col("snapshot_ts").alias("last_ts"), "home_team_score", "away_team_score", "leader")).alias("last")
    games = rows.groupBy("game_id").agg(
        last, F.count_if("changed").cast("int").alias("lead_changes"), F.greatest(F.max("margin"), F.lit(0)).alias("home_largest_lead"),
        F.greatest(-F.min("margin"), F.lit(0)).alias("away_largest_lead"))
    comeback = F.when(F.col("last.leader"), F.col("away_largest_lead")).when(~F.col("last.leader"), F.col("home_largest_lead"))
    return games.select("game_id", "last.last_ts", "last.home_team_score", "last.away_team_score", "lead_changes",
                        "home_largest_lead", "away_largest_lead", comeback.alias("comeback"))
