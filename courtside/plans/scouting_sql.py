"""Reference SQL of the reports on outstanding games, misfiled box scores and renamed teams."""

from courtside.plans.game_sql import CANONICAL_GAMES_SQL
from courtside.plans.outlook_sql import CANONICAL_PLAYER_LINES_SQL

_FIGURES = ["pts", "reb", "ast", "stl", "blk", "tov"]

PERFORMANCE_PERCENTILES_SQL = f"""
WITH games AS ({CANONICAL_GAMES_SQL}), lines AS ({CANONICAL_PLAYER_LINES_SQL}),
played AS (SELECT l.*, g.season FROM lines l JOIN games g USING (game_id) WHERE g.status = 'Final' AND l.dnp_reason IS NULL)
SELECT game_id, team_abbr, player_id, player_key, season,
""" + ",\n".join(f"""{c}, CASE WHEN {c} IS NOT NULL THEN 100 * (
    count({c}) OVER (PARTITION BY season ORDER BY {c} NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - count({c}) OVER (PARTITION BY season, {c}) / 2.0) / count({c}) OVER (PARTITION BY season) END AS {c}_pctl""" for c in _FIGURES) + """
FROM played
"""

LEARNED_TEAM_ALIASES_SQL = f"""
WITH games AS ({CANONICAL_GAMES_SQL}),
used AS (SELECT t.team_id, t.team_abbr, g.season, count(DISTINCT game_id) AS games FROM team_boxscores t JOIN games g USING (game_id)
         WHERE t.team_id IS NOT NULL AND t.team_abbr IS NOT NULL GROUP BY ALL),
best AS (SELECT team_id, team_abbr AS current_abbr FROM used
         QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season DESC, games DESC, team_abbr) = 1)
SELECT team_id, team_abbr, any_value(current_abbr) AS current_abbr, CAST(sum(games) AS BIGINT) AS games, min(season) AS first_season,
       max(season) AS last_season, (SELECT count(DISTINCT o.team_id) > 1 FROM used o WHERE o.team_abbr = used.team_abbr) AS shared
FROM used JOIN best USING (team_id) GROUP BY team_id, team_abbr
"""

_LINE = "player_id, mp, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts"

MISFILED_BOXSCORES_SQL = f"""
WITH games AS ({CANONICAL_GAMES_SQL}),
lines AS (SELECT DISTINCT game_id, CAST(({_LINE}) AS VARCHAR) AS line FROM player_boxscores WHERE player_id IS NOT NULL AND dnp_reason IS NULL),
sizes AS (SELECT game_id, count(*) AS n FROM lines GROUP BY game_id),
pairs AS (SELECT a.game_id, b.game_id AS other_game_id, count(*) AS shared_lines FROM lines a JOIN lines b USING (line)
          WHERE a.game_id < b.game_id GROUP BY ALL),
strange AS (SELECT p.game_id, count(DISTINCT p.team_id) AS n FROM player_boxscores p LEFT JOIN games g USING (game_id)
            WHERE p.team_id IS NOT NULL AND coalesce(p.team_id NOT IN (g.home_team_id, g.away_team_id), true) GROUP BY p.game_id)
SELECT p.game_id, p.other_game_id, p.shared_lines, p.shared_lines / (a.n + b.n - p.shared_lines) AS similarity,
       CASE WHEN coalesce(s.n, 0) > coalesce(t.n, 0) THEN p.game_id WHEN coalesce(s.n, 0) < coalesce(t.n, 0) THEN p.other_game_id END AS suspect_game_id
FROM pairs p JOIN sizes a ON a.game_id = p.game_id JOIN sizes b ON b.game_id = p.other_game_id
LEFT JOIN strange s ON s.game_id = p.game_id LEFT JOIN strange t ON t.game_id = p.other_game_id
WHERE p.shared_lines >= 0.8 * (a.n + b.n - p.shared_lines)
"""
