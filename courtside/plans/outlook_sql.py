"""SQL that states what the previews and the clean player lines return."""

from courtside.plans.game_sql import CANONICAL_GAMES_SQL

UPCOMING_GAME_PREVIEWS_SQL = f"""
WITH canonical AS ({CANONICAL_GAMES_SQL}), past AS (
  SELECT game_id, season, date, home_team_id AS team_id, away_team_id AS opp_id, home_team_score AS own, away_team_score AS other
  FROM canonical WHERE status = 'Final'
  UNION ALL
  SELECT game_id, season, date, away_team_id, home_team_id, away_team_score, home_team_score FROM canonical WHERE status = 'Final'
), upcoming AS (
  SELECT * FROM canonical WHERE status = 'Scheduled' AND date >= DATE '2025-03-22'
), asked AS (
  SELECT game_id, season, date, unnest([home_team_id, away_team_id]) AS team_id, unnest(['home', 'away']) AS side FROM upcoming
), records AS (
  SELECT a.game_id, a.side, count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
         (any_value(a.date) - max(p.date))::INT AS rest_days
  FROM asked a JOIN past p ON p.team_id = a.team_id AND p.season = a.season AND p.date < a.date GROUP BY ALL
), ratings AS (
  SELECT a.game_id, a.side, CASE WHEN sum(b.poss) > 0 THEN 100 * (sum(b.pts) - sum(b.pts_opp)) / sum(b.poss) END AS net_rtg
  FROM asked a JOIN past p ON p.team_id = a.team_id AND p.season = a.season AND p.date < a.date
  JOIN (SELECT DISTINCT * FROM team_boxscores) b ON b.game_id = p.game_id AND b.team_id = p.team_id GROUP BY ALL
), met AS (
  SELECT u.game_id, count(*) AS meetings, count(*) FILTER (own > other) AS home_meeting_wins
  FROM upcoming u JOIN past p ON p.team_id = u.home_team_id AND p.opp_id = u.away_team_id AND p.season = u.season AND p.date < u.date
  GROUP BY ALL
)
SELECT u.game_id, u.date, u.season, u.home_team_id, u.away_team_id,
       coalesce(h.wins, 0) AS home_wins, coalesce(h.losses, 0) AS home_losses, h.rest_days AS home_rest_days, hr.net_rtg AS home_net_rtg,
       coalesce(a.wins, 0) AS away_wins, coalesce(a.losses, 0) AS away_losses, a.rest_days AS away_rest_days, ar.net_rtg AS away_net_rtg,
       coalesce(meetings, 0) AS meetings, coalesce(home_meeting_wins, 0) AS home_meeting_wins
FROM upcoming u
LEFT JOIN records h ON h.game_id = u.game_id AND h.side = 'home' LEFT JOIN records a ON a.game_id = u.game_id AND a.side = 'away'
LEFT JOIN ratings hr ON hr.game_id = u.game_id AND hr.side = 'home' LEFT JOIN ratings ar ON ar.game_id = u.game_id AND ar.side = 'away'
LEFT JOIN met ON met.game_id = u.game_id
"""

FIGURES = ["mp", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]

CANONICAL_PLAYER_LINES_SQL = f"""
WITH lines AS (
  SELECT p.*, lower(trim(player)) AS name, g.season
  FROM player_boxscores p LEFT JOIN ({CANONICAL_GAMES_SQL}) g USING (game_id)
), ids AS (
  SELECT name, team_abbr, season, min(player_id) AS only_id FROM lines
  WHERE name <> '' GROUP BY ALL HAVING count(DISTINCT player_id) = 1
), restored AS (
  SELECT l.* EXCLUDE (player_id), coalesce(l.player_id, only_id) AS player_id
  FROM lines l LEFT JOIN ids i ON l.name = i.name AND l.team_abbr IS NOT DISTINCT FROM i.team_abbr AND l.season IS NOT DISTINCT FROM i.season
)
SELECT game_id, team_abbr, player_id, min(name) AS player_key, max(team_id) AS team_id, bool_or(starter_flg) AS starter_flg,
       {", ".join(f"max({c}) AS {c}" for c in FIGURES)},
       CASE WHEN count(dnp_reason) = count(*) THEN max(dnp_reason) END AS dnp_reason, count(*) AS lines
FROM restored WHERE player_id IS NOT NULL OR name <> ''
GROUP BY game_id, team_abbr, player_id, CASE WHEN player_id IS NULL THEN name END
"""
