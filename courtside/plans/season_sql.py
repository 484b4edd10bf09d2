"""The season reports written as plain SQL (DuckDB dialect), one constant per report.

They state what each report returns in a second, independent form: the tests
run them over the same tables, registered as views under their table names,
and compare the result with the Spark report row by row.  Arithmetic follows
the same order as the Spark expressions so doubles agree to the last bit.
"""

# One row per game: 'Final' first, then a tournament row, then the newest load.
_CANONICAL = """
canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id
      ORDER BY coalesce(status = 'Final', false) DESC, (postseason_tourney IS NOT NULL) DESC,
               load_ts DESC NULLS LAST) AS rn
    FROM game_summaries) WHERE rn = 1
)"""

# Final games once per overlapping segment.
_SEGMENTS = _CANONICAL + """,
seg AS (
  SELECT game_id, season, 'All' AS segment, home_team, away_team, home_team_id, away_team_id
    FROM canon WHERE status = 'Final'
  UNION ALL
  SELECT game_id, season, 'Regular Season', home_team, away_team, home_team_id, away_team_id
    FROM canon WHERE status = 'Final' AND game_type = 'Regular Season'
  UNION ALL
  SELECT game_id, season, 'Conference', home_team, away_team, home_team_id, away_team_id
    FROM canon WHERE status = 'Final' AND conference_game_flg
)"""

TEAM_MINUTES_PREAGG_SQL = """
SELECT game_id, team_id, CAST(sum(mp) AS BIGINT) AS mp, count(mp) AS players
FROM (SELECT DISTINCT * FROM player_boxscores)
WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
"""

_COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "pts", "oreb", "dreb",
           "ast", "stl", "blk", "tov", "pf", "tech_fl", "flag_fl"]
_SIDES = _COUNTS + [f"{c}_opp" for c in _COUNTS]
_SUMS = ",\n    ".join(
    f"CAST(sum(r.{c}) AS BIGINT) AS s_{c}, count(r.{c}) AS n_{c}" for c in _SIDES)


def _poss(sfx: str) -> str:
    return (f"(CAST(sum(s_fga{sfx}) OVER w AS DOUBLE) + 0.475 * CAST(sum(s_fta{sfx}) OVER w AS DOUBLE)"
            f" - CAST(sum(s_oreb{sfx}) OVER w AS DOUBLE) + CAST(sum(s_tov{sfx}) OVER w AS DOUBLE))")


# Staged sums per (team_id, team_abbr, season, segment); poss over the team's
# season and segment whatever the abbreviation; keep = the positivity filter.
_TEAM_STAGED = _SEGMENTS + f""",
tb AS (SELECT DISTINCT * FROM team_boxscores WHERE team_id IS NOT NULL),
pm AS ({TEAM_MINUTES_PREAGG_SQL}),
rows AS (
  SELECT tb.*, pm.mp AS team_mp, seg.season, seg.segment,
         CASE WHEN seg.home_team_id = tb.team_id THEN seg.home_team
              WHEN seg.away_team_id = tb.team_id THEN seg.away_team END AS team,
         CASE WHEN tb.team_abbr = 'EKY' THEN 'EKU' ELSE tb.team_abbr END AS canon_abbr
  FROM tb LEFT JOIN pm ON pm.game_id = tb.game_id AND pm.team_id = tb.team_id
  JOIN seg ON seg.game_id = tb.game_id
),
sums AS (
  SELECT r.team_id, r.canon_abbr AS team_abbr, r.season, r.segment,
    count(*) AS gp,
    CAST(sum(CASE WHEN r.pts > r.pts_opp THEN 1 ELSE 0 END) AS BIGINT) AS wins,
    CAST(sum(CASE WHEN r.pts < r.pts_opp THEN 1 ELSE 0 END) AS BIGINT) AS losses,
    max(r.team) AS team,
    CAST(sum(r.team_mp) AS BIGINT) AS mp,
    {_SUMS}
  FROM rows r GROUP BY r.team_id, r.canon_abbr, r.season, r.segment
),
staged AS (
  SELECT *, 0.5 * {_poss('')} + 0.5 * {_poss('_opp')} AS poss
  FROM sums WINDOW w AS (PARTITION BY team_id, season, segment)
),
kept AS (
  SELECT * FROM staged
  WHERE s_fga > 0 AND s_fta > 0 AND s_fg3a > 0 AND s_fga_opp > 0 AND s_fta_opp > 0
    AND s_fg3a_opp > 0 AND s_oreb_opp + s_dreb > 0
)"""


def _d(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def _div(num: str, den: str) -> str:
    return f"({num}) / nullif({den}, 0)"


def _mean(c: str) -> str:
    return _div(_d(f"s_{c}"), _d(f"n_{c}"))


_KEYS = "team_id, team_abbr, season, segment AS game_type"


def _averages(sfx: str) -> str:
    parts = [
        f"{_mean('fgm' + sfx)} AS fgm{sfx}", f"{_mean('fga' + sfx)} AS fga{sfx}",
        f"{_div(_d('s_fgm' + sfx), _d('s_fga' + sfx))} AS fg_pct{sfx}",
        f"{_mean('fg3m' + sfx)} AS fg3m{sfx}", f"{_mean('fg3a' + sfx)} AS fg3a{sfx}",
        f"{_div(_d('s_fg3m' + sfx), _d('s_fg3a' + sfx))} AS fg3_pct{sfx}",
        f"{_mean('ftm' + sfx)} AS ftm{sfx}", f"{_mean('fta' + sfx)} AS fta{sfx}",
        f"{_div(_d('s_ftm' + sfx), _d('s_fta' + sfx))} AS ft_pct{sfx}",
        f"{_mean('pts' + sfx)} AS pts{sfx}",
        f"{_mean('oreb' + sfx)} + {_mean('dreb' + sfx)} AS reb{sfx}",
    ] + [f"{_mean(c + sfx)} AS {c}{sfx}"
         for c in ["oreb", "dreb", "ast", "stl", "blk", "tov", "pf", "tech_fl", "flag_fl"]]
    return ",\n  ".join(parts)


def _factors(own: str, other: str, sfx: str) -> str:
    def s(c: str, side: str) -> str:
        return _d(f"s_{c}{side}")

    return ",\n  ".join([
        f"{_div(s('fg3a', own), s('fga', own))} AS fg3_rate{sfx}",
        f"{_div(s('fta', own), s('fga', own))} AS ft_rate{sfx}",
        f"{_div(s('fgm', own) + ' + 0.5 * ' + s('fg3m', own), s('fga', own))} AS efg_pct{sfx}",
        f"{_div(s('tov', own), s('fga', own) + ' + 0.475 * ' + s('fta', own) + ' + ' + s('tov', own))}"
        f" AS tov_pct{sfx}",
        f"{_div(s('oreb', own), s('oreb', own) + ' + ' + s('dreb', other))} AS oreb_pct{sfx}",
        f"{_div(s('ftm', own), s('fga', own))} AS ff_ft_rate{sfx}",
    ])


TEAM_SEASON_RECORD_SQL = f"""WITH {_TEAM_STAGED}
SELECT {_KEYS}, gp, wins, losses, {_div(_d('wins'), _d('gp'))} AS win_pct FROM kept
"""

TEAM_SEASON_BOX_AVERAGES_SQL = f"""WITH {_TEAM_STAGED}
SELECT {_KEYS},
  {_averages('')},
  {_averages('_opp')}
FROM kept
"""

TEAM_SEASON_EFFICIENCY_SQL = f"""WITH {_TEAM_STAGED}
SELECT {_KEYS}, mp, poss,
  CASE WHEN mp > 0 THEN 40.0 * (2.0 * poss) / (2.0 * (CAST(mp AS DOUBLE) / 5.0)) END AS pace,
  CASE WHEN poss > 0 THEN 100.0 * CAST(s_pts AS DOUBLE) / poss END AS off_rtg,
  CASE WHEN poss > 0 THEN 100.0 * CAST(s_pts_opp AS DOUBLE) / poss END AS def_rtg,
  CASE WHEN poss > 0 THEN 100.0 * CAST(s_pts AS DOUBLE) / poss
                        - 100.0 * CAST(s_pts_opp AS DOUBLE) / poss END AS net_rtg
FROM kept
"""

TEAM_FOUR_FACTORS_SQL = f"""WITH {_TEAM_STAGED}
SELECT {_KEYS},
  {_factors('', '_opp', '')},
  {_factors('_opp', '', '_opp')}
FROM kept
"""

SEGMENT_MEMBERSHIP_SQL = f"""WITH {_SEGMENTS}
SELECT game_id, season, segment FROM seg
"""

TEAM_ALIAS_CANONICALIZATION_SQL = """
SELECT DISTINCT team_id, team_abbr,
       CASE WHEN team_abbr = 'EKY' THEN 'EKU' ELSE team_abbr END AS canonical_abbr
FROM team_boxscores WHERE team_abbr IS NOT NULL
"""

# -- players ------------------------------------------------------------------

_LINE_COUNTS = ["mp", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
                "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]
_CTX = ["fgm", "fga", "fta", "tov", "oreb", "dreb", "fga_opp", "fg3a_opp", "oreb_opp", "dreb_opp"]
_PSUMS = ",\n    ".join(
    f"CAST(sum(l.{c}) AS BIGINT) AS s_{c}, avg(l.{c}) AS m_{c}" for c in _LINE_COUNTS)
_CSUMS = ",\n    ".join(f"sum(s_{c}) AS s_{c}, sum(n_{c}) AS n_{c}" for c in _CTX)
_CMEANS = ",\n    ".join(f"{_mean(c)} AS t_{c}" for c in _CTX)

_PLAYER_STAGED = _TEAM_STAGED + f""",
ctx0 AS (
  SELECT team_id, season, segment, sum(gp) AS t_gp, CAST(sum(mp) AS BIGINT) AS t_mp,
    max(poss) AS t_poss,
    {_CSUMS}
  FROM kept GROUP BY team_id, season, segment
),
ctx AS (
  SELECT team_id, season, segment, t_gp, t_mp, t_poss,
    {_CMEANS}
  FROM ctx0
),
lines AS (
  SELECT pb.*, seg.season, seg.segment
  FROM (SELECT DISTINCT * FROM player_boxscores) pb JOIN seg ON seg.game_id = pb.game_id
  WHERE pb.dnp_reason IS NULL AND pb.player_id IS NOT NULL AND pb.team_id IS NOT NULL
),
names AS (SELECT player_id, max(player) AS player FROM lines GROUP BY player_id),
players AS (
  SELECT l.player_id, l.team_id, l.season, l.segment, count(*) AS gp,
    {_PSUMS}
  FROM lines l GROUP BY l.player_id, l.team_id, l.season, l.segment
),
pj AS (
  SELECT p.*, n.player, c.* EXCLUDE (team_id, season, segment),
    c.t_oreb + c.t_dreb AS t_reb, c.t_oreb_opp + c.t_dreb_opp AS t_reb_opp,
    CAST(p.s_mp AS DOUBLE) / nullif(CAST(c.t_mp AS DOUBLE) / 5.0, 0) AS share
  FROM players p JOIN ctx c
    ON c.team_id = p.team_id AND c.season = p.season AND c.segment = p.segment
  LEFT JOIN names n ON n.player_id = p.player_id
),
pstaged AS (
  SELECT *, share * t_fgm * CAST(t_gp AS DOUBLE) - CAST(s_fgm AS DOUBLE) AS ast_den FROM pj
  WHERE s_fga > 0 AND s_fta > 0 AND s_tov > 0 AND s_mp > 0
    AND share * t_fgm * CAST(t_gp AS DOUBLE) - CAST(s_fgm AS DOUBLE) > 0
)"""

_PKEYS = "player_id, team_id, season, segment AS game_type"
_USED = "CAST(s_fga AS DOUBLE) + 0.475 * CAST(s_fta AS DOUBLE) + CAST(s_tov AS DOUBLE)"

PLAYER_SEASON_TOTALS_SQL = f"""WITH {_PLAYER_STAGED}
SELECT player_id, player, team_id, season, segment AS game_type, gp, s_mp AS mp, m_pts AS ppg,
  m_fgm AS fgm, m_fga AS fga, {_div(_d('s_fgm'), _d('s_fga'))} AS fg_pct,
  m_fg3m AS fg3m, m_fg3a AS fg3a,
  CASE WHEN s_fg3a > 0 THEN {_div(_d('s_fg3m'), _d('s_fg3a'))} END AS fg3_pct,
  m_ftm AS ftm, m_fta AS fta, {_div(_d('s_ftm'), _d('s_fta'))} AS ft_pct,
  m_oreb AS oreb, m_dreb AS dreb, m_reb AS reb, m_ast AS ast, m_stl AS stl, m_blk AS blk,
  m_tov AS tov, m_pf AS pf
FROM pstaged
"""

_PER40 = ["pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
          "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]

PLAYER_PER40_RATES_SQL = f"""WITH {_PLAYER_STAGED}
SELECT {_PKEYS},
  {", ".join(f"{_div(_d('s_' + c) + ' * 40.0', _d('s_mp'))} AS {c}_40" for c in _PER40)}
FROM pstaged
"""

PLAYER_SHOOTING_EFFICIENCY_SQL = f"""WITH {_PLAYER_STAGED}
SELECT {_PKEYS},
  {_div(_d('s_fgm') + ' + 0.5 * ' + _d('s_fg3m'), _d('s_fga'))} AS efg_pct,
  {_div(_d('s_pts'), '2.0 * (' + _d('s_fga') + ' + 0.475 * ' + _d('s_fta') + ')')} AS ts_pct,
  {_div(_d('s_fg3a'), _d('s_fga'))} AS fg3_rate,
  {_div(_d('s_fta'), _d('s_fga'))} AS ft_rate,
  {_div(_d('s_tov'), _USED)} AS tov_pct
FROM pstaged
"""

_ON_COURT = "(CAST(t_mp AS DOUBLE) / 5.0)"
_GP = "CAST(t_gp AS DOUBLE)"

PLAYER_ADVANCED_SHARES_SQL = f"""WITH {_PLAYER_STAGED}
SELECT {_PKEYS},
  {_div(_d('s_oreb') + ' * ' + _ON_COURT, _d('s_mp') + f' * (t_oreb + t_dreb_opp) * {_GP}')} AS oreb_pct,
  {_div(_d('s_dreb') + ' * ' + _ON_COURT, _d('s_mp') + f' * (t_dreb + t_oreb_opp) * {_GP}')} AS dreb_pct,
  {_div(_d('s_reb') + ' * ' + _ON_COURT, _d('s_mp') + f' * (t_reb + t_reb_opp) * {_GP}')} AS reb_pct,
  {_div(_d('s_ast'), 'ast_den')} AS ast_pct,
  {_div(_d('s_stl'), 'share * t_poss')} AS stl_pct,
  {_div(_d('s_blk'), f'share * (t_fga_opp - t_fg3a_opp) * {_GP}')} AS blk_pct,
  {_div(_USED, f'share * (t_fga + 0.475 * t_fta + t_tov) * {_GP}')} AS usg_pct
FROM pstaged
"""

CANONICAL_GAMES_SQL = f"""WITH {_CANONICAL}
SELECT game_id, status, season, date, game_type, conference_game_flg, postseason_tourney,
       home_team_id, away_team_id, home_team_score, away_team_score, load_ts
FROM canon
"""

# Top ten per season and stat by per-game average, all games, ten or more played.
_LEADER_STATS = [("points", "ppg"), ("rebounds", "reb"), ("assists", "ast"), ("steals", "stl"),
                 ("blocks", "blk")]
_BOARD = "\n  UNION ALL\n  ".join(
    f"SELECT season, '{stat}' AS stat, player_id, player, team_id, gp, {col} AS value "
    f"FROM totals WHERE game_type = 'All' AND gp >= 10"
    for stat, col in _LEADER_STATS)

PLAYER_SEASON_LEADERS_SQL = f"""WITH totals AS ({PLAYER_SEASON_TOTALS_SQL}),
board AS (
  {_BOARD}
)
SELECT * FROM (
  SELECT season, stat, rank() OVER (PARTITION BY season, stat ORDER BY value DESC) AS rank,
         player_id, player, team_id, gp, value
  FROM board WHERE value IS NOT NULL)
WHERE rank <= 10
"""

# Top ten teams per season and stat (all games); a lower defensive rating is better.
_TEAM_BOARD = "\n  UNION ALL\n  ".join(
    f"SELECT e.season, '{stat}' AS stat, e.team_id, e.team_abbr, {col} AS value, "
    f"{'' if higher else '-'}{col} AS score "
    f"FROM eff e JOIN ff f ON f.team_id = e.team_id AND f.season = e.season "
    f"AND f.game_type = e.game_type AND f.team_abbr IS NOT DISTINCT FROM e.team_abbr "
    f"WHERE e.game_type = 'All'"
    for stat, col, higher in [("net_rating", "net_rtg", True), ("offensive_rating", "off_rtg", True),
                              ("defensive_rating", "def_rtg", False), ("pace", "pace", True),
                              ("effective_fg", "efg_pct", True)])

TEAM_SEASON_LEADERS_SQL = f"""WITH eff AS ({TEAM_SEASON_EFFICIENCY_SQL}),
ff AS ({TEAM_FOUR_FACTORS_SQL}),
board AS (
  {_TEAM_BOARD}
)
SELECT * FROM (
  SELECT season, stat, rank() OVER (PARTITION BY season, stat ORDER BY score DESC) AS rank,
         team_id, team_abbr, value
  FROM board WHERE value IS NOT NULL)
WHERE rank <= 10
"""
