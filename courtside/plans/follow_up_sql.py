"""SQL that states what the follow-up reports return."""

from courtside.plans.game_sql import CANONICAL_GAMES_SQL

UNSENT_UPSET_ALERTS_SQL = """
WITH alerts AS (
  SELECT game_id, snapshot_ts, home_team_score >= away_team_score AS home_leads, *
  FROM live_game_log
  WHERE status = 'In Progress' AND period = 2
    AND (home_team_rank_seed - away_team_rank_seed >= 4 AND home_team_win_pct >= 0.8
         OR away_team_rank_seed - home_team_rank_seed >= 4 AND away_team_win_pct >= 0.8)
    AND game_id NOT IN (SELECT game_id FROM sent_alerts)
), texts AS (
  SELECT game_id, snapshot_ts,
         concat(chr(128680), ' #UpsetAlert ', chr(128680), chr(10), chr(10),
                CASE WHEN home_leads THEN home_team_abbr ELSE away_team_abbr END, ' ',
                CASE WHEN home_leads THEN home_team_score ELSE away_team_score END, ', ',
                CASE WHEN home_leads THEN away_team_abbr ELSE home_team_abbr END, ' ',
                CASE WHEN home_leads THEN away_team_score ELSE home_team_score END,
                ' with ', display_clock, ' remaining') AS message
  FROM alerts
)
SELECT game_id, min(snapshot_ts) AS snapshot_ts, arg_min(message, (snapshot_ts, message)) AS message
FROM texts GROUP BY game_id
"""

BOXSCORE_RECONCILIATION_SQL = f"""
WITH canonical AS ({CANONICAL_GAMES_SQL}), sides AS (
  SELECT game_id, 'home' AS side, season, home_team_id AS team_id, home_team_score AS game_pts FROM canonical WHERE status = 'Final'
  UNION ALL
  SELECT game_id, 'away', season, away_team_id, away_team_score FROM canonical WHERE status = 'Final'
), teams AS (
  SELECT game_id, team_id, max(pts) AS team_pts, count(DISTINCT pts) > 1 AS unequal FROM team_boxscores GROUP BY ALL
), players AS (
  SELECT game_id, team_id, sum(pts)::BIGINT AS player_pts FROM (SELECT DISTINCT * FROM player_boxscores) GROUP BY ALL
)
SELECT game_id, side, season, team_id, game_pts, team_pts, player_pts,
       CASE WHEN coalesce(unequal OR game_pts <> team_pts, false) OR coalesce(game_pts <> player_pts, false)
                 OR coalesce(team_pts <> player_pts, false) THEN 'differ'
            WHEN game_pts IS NULL OR team_pts IS NULL OR player_pts IS NULL THEN 'incomplete'
            ELSE 'agree' END AS verdict
FROM sides LEFT JOIN teams USING (game_id, team_id) LEFT JOIN players USING (game_id, team_id)
"""

GAME_STATE_HISTORY_SQL = """
WITH states AS (
  SELECT game_id, load_ts, CASE WHEN bool_or(status = 'Final') THEN 'Final' ELSE max(status) END AS status, max(date) AS date,
         max(home_team_score) AS home_team_score, max(away_team_score) AS away_team_score
  FROM game_summaries GROUP BY ALL
), filled AS (
  SELECT game_id, load_ts, last_value(status IGNORE NULLS) OVER w AS status, last_value(date IGNORE NULLS) OVER w AS date, home_team_score, away_team_score
  FROM states WINDOW w AS (PARTITION BY game_id ORDER BY load_ts ROWS UNBOUNDED PRECEDING)
), marked AS (
  SELECT *, row_number() OVER w = 1 OR (status, date, home_team_score, away_team_score) IS DISTINCT FROM lag((status, date, home_team_score, away_team_score)) OVER w AS fresh
  FROM filled WINDOW w AS (PARTITION BY game_id ORDER BY load_ts)
), numbered AS (SELECT *, sum(fresh::int) OVER (PARTITION BY game_id ORDER BY load_ts) AS stretch FROM marked)
SELECT game_id, min(load_ts) AS valid_from, lead(min(load_ts)) OVER (PARTITION BY game_id ORDER BY min(load_ts)) AS valid_to,
       any_value(status) AS status, any_value(date) AS date, any_value(home_team_score) AS home_team_score, any_value(away_team_score) AS away_team_score,
       count(*) AS loads
FROM numbered GROUP BY game_id, stretch
"""

UPSET_ALERT_BACKTEST_SQL = f"""
WITH won AS (SELECT game_id, home_team_score > away_team_score AS home_won FROM ({CANONICAL_GAMES_SQL}) WHERE status = 'Final' AND home_team_score <> away_team_score),
sides AS (
  SELECT game_id, true AS home, home_team_rank_seed - away_team_rank_seed AS gap, home_team_win_pct AS chance, status, period FROM live_game_log
  UNION ALL SELECT game_id, false, away_team_rank_seed - home_team_rank_seed, away_team_win_pct, status, period FROM live_game_log
), settings AS (SELECT g::int AS min_rank_gap, p::int AS min_win_percent FROM range(1, 11) a(g), range(50, 100, 5) b(p)),
raised AS (
  SELECT min_rank_gap, min_win_percent, count(DISTINCT (game_id, home)) AS alerts, count(DISTINCT (game_id, home)) FILTER (home = home_won) AS right_alerts
  FROM settings JOIN sides ON gap >= min_rank_gap AND chance >= min_win_percent / 100 AND status = 'In Progress' AND period = 2 JOIN won USING (game_id) GROUP BY ALL
), missed AS (SELECT g AS min_rank_gap, count(DISTINCT (game_id, home)) AS upsets FROM range(1, 11) a(g) JOIN sides ON gap >= g JOIN won USING (game_id) WHERE home = home_won GROUP BY g)
SELECT min_rank_gap, min_win_percent, coalesce(alerts, 0) AS alerts, coalesce(right_alerts, 0) AS right_alerts, coalesce(upsets, 0) AS upsets,
       CASE WHEN alerts > 0 THEN right_alerts / alerts END AS precision, CASE WHEN upsets > 0 THEN coalesce(right_alerts, 0) / upsets END AS recall
FROM settings LEFT JOIN raised USING (min_rank_gap, min_win_percent) LEFT JOIN missed USING (min_rank_gap)
"""
