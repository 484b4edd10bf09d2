"""Season statistic reports over a folder of stored tables.

Each report takes a session and the folder holding ``game_summaries``,
``team_boxscores`` and ``player_boxscores`` (as ``<name>.parquet``) and returns
a DataFrame; nothing is collected.  The building blocks are also exposed as
:class:`SeasonInputs` so a job can compute several reports from one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import games as G
from courtside.operators import player_stats as P
from courtside.operators import team_stats as TS
from courtside.sources.tables import read_table


class SeasonInputs:
    """The staged tables the season reports share, built lazily from DataFrames."""

    def __init__(self, games: DataFrame, team_box: DataFrame, player_box: DataFrame,
                 aliases: dict[str, str] | None = None):
        self.games = games
        self.team_box = team_box
        self.player_box = player_box
        self.aliases = TS.DEFAULT_ALIASES if aliases is None else aliases
        self._built: dict[tuple, DataFrame] = {}

    def _once(self, key: tuple, build) -> DataFrame:
        """Build each staged DataFrame once per instance.  Every report then
        shares the same plan objects: building the plan is cheaper, and equal
        sub-plans let adaptive execution reuse their exchanges."""
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    aliases: dict[str, str] | None = None) -> SeasonInputs:
        return cls(read_table(spark, folder, "game_summaries"),
                   read_table(spark, folder, "team_boxscores"),
                   read_table(spark, folder, "player_boxscores"), aliases)

    def finals(self) -> DataFrame:
        return self._once(("finals",), lambda: G.final_stat_games(self.games))

    def segments(self) -> DataFrame:
        return self._once(("segments",), lambda: self.finals().select(
            "game_id", "season", G.segments_of(), "home_team", "away_team", "home_team_id", "away_team_id"))

    def played(self) -> DataFrame:
        """Distinct played lines with player and team id (before segments)."""
        return self._once(("played",), lambda: P.played_rows(self.player_box))

    def minutes(self, with_lines: bool = False) -> DataFrame:
        """Team minutes per game; summed from the played lines when the plan
        uses them anyway (``with_lines``)."""
        return self._once(("minutes", with_lines), lambda: TS.team_minutes(
            self.player_box, self.played() if with_lines else None))

    def team_staged(self, with_lines: bool = False) -> DataFrame:
        return self._once(("team_staged", with_lines), lambda: TS.staged_team_sums(
            TS.team_game_rows(self.team_box, self.finals(), self.minutes(with_lines),
                              self.aliases)))

    def checkpoint_team_sums(self) -> None:
        """Work out the team sums once, for a job that writes team and player tables one after the other."""
        staged = self.team_staged().checkpoint()
        self._built |= {("team_staged", False): staged, ("team_staged", True): staged}

    def team_names(self) -> DataFrame:
        return self._once(("team_names",), lambda: TS.team_names(self.segments()))

    def lines(self) -> DataFrame:
        return self._once(("lines",), lambda: P.played_lines(self.played(), self.player_box, self.finals()))

    def player_staged(self, named_by: tuple[str, ...] = ("player_id",)) -> DataFrame:
        return self._once(("player_staged", named_by), lambda: P.staged_player_sums(
            self.lines(), TS.team_context(self.team_staged(with_lines=True)), named_by))

    def named_player_staged(self, named_by: tuple[str, ...] = ("player_id",)) -> DataFrame:
        """Player sums with the player's name and the team's name."""
        return self.player_staged(named_by).join(self.team_names(), ["team_id", "season", "segment"], "left")


def _inputs(spark: SparkSession, folder: str) -> SeasonInputs:
    return SeasonInputs.from_folder(spark, folder)


# -- games --------------------------------------------------------------------

CANONICAL_COLUMNS = ["status", "season", "date", "game_type", "conference_game_flg",
                     "postseason_tourney", "home_team_id", "away_team_id",
                     "home_team_score", "away_team_score", "load_ts"]


def canonical_games(spark: SparkSession, folder: str) -> DataFrame:
    """One row per game: the final row first, then a tournament row, then the newest load."""
    games = read_table(spark, folder, "game_summaries")
    return G.canonical_games(games, CANONICAL_COLUMNS)


def segment_membership(spark: SparkSession, folder: str) -> DataFrame:
    """(game_id, season, segment) for each final game and overlapping segment."""
    return G.final_game_segments(read_table(spark, folder, "game_summaries"))


def team_minutes_preagg(spark: SparkSession, folder: str) -> DataFrame:
    """Player minutes per game and team, the team-minutes input of pace."""
    return TS.team_minutes(read_table(spark, folder, "player_boxscores"))


def team_alias_canonicalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each (team_id, abbreviation) seen with its current abbreviation."""
    return G.team_alias_canonicalization(read_table(spark, folder, "team_boxscores"),
                                         TS.DEFAULT_ALIASES)


# -- team season --------------------------------------------------------------

def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins, losses and win share per team, season and segment."""
    return TS.team_season_record(_inputs(spark, folder).team_staged())


def team_season_box_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-game averages and season shooting, own and opponent."""
    return TS.team_season_box_averages(_inputs(spark, folder).team_staged())


def team_season_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes, possessions, pace and ratings per team, season and segment."""
    return TS.team_season_efficiency(_inputs(spark, folder).team_staged())


def team_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Shooting, turnover, rebounding and free-throw factors, own and opponent."""
    return TS.team_four_factors(_inputs(spark, folder).team_staged())


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The full 68-column team season table (record, averages, ratings, factors)."""
    inputs = _inputs(spark, folder)
    return TS.team_season_stats(inputs.team_staged(), inputs.team_names())


# -- player season ------------------------------------------------------------

def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Games, minutes, per-game averages and shooting per player season segment."""
    return P.player_season_totals(_inputs(spark, folder).player_staged())


def player_per40_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-40-minute rates of fifteen counts per player season segment."""
    return P.player_per40_rates(_inputs(spark, folder).player_staged())


def player_shooting_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Effective and true shooting, shot mix and turnover share."""
    return P.player_shooting_efficiency(_inputs(spark, folder).player_staged())


def player_advanced_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Minute-adjusted shares of team rebounds, assists, steals, blocks and possessions."""
    return P.player_advanced_shares(_inputs(spark, folder).player_staged())


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The full 55-column player season table."""
    return P.player_season_stats(_inputs(spark, folder).named_player_staged())


def player_season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per season in points, rebounds, assists, steals and blocks per
    game (all games, at least ten played)."""
    return P.season_leaders(P.player_season_totals(_inputs(spark, folder).player_staged()))


def team_season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten teams per season by net, offensive and defensive rating, pace
    and effective field-goal share (all games)."""
    staged = _inputs(spark, folder).team_staged()
    stats = TS.kept(staged).select(*TS.key_columns(), *TS.efficiency_columns(),
                                   *TS.four_factor_columns())
    return TS.team_season_leaders(stats)
