"""Game-table and work-list reports written as plain SQL (DuckDB dialect).

The tests run them over the same tables, registered as views under their
table names, and compare with the Spark reports.
"""

CANONICAL_GAMES_SQL = """
SELECT game_id, status, season, date, game_type, conference_game_flg, postseason_tourney,
       home_team_id, away_team_id, home_team_score, away_team_score, load_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY game_id
    ORDER BY coalesce(status = 'Final', false) DESC, (postseason_tourney IS NOT NULL) DESC,
             load_ts DESC NULLS LAST,
             status DESC NULLS LAST, season DESC NULLS LAST, date DESC NULLS LAST,
             game_type DESC NULLS LAST, conference_game_flg DESC NULLS LAST,
             postseason_tourney DESC NULLS LAST, home_team_id DESC NULLS LAST,
             away_team_id DESC NULLS LAST, home_team_score DESC NULLS LAST,
             away_team_score DESC NULLS LAST) AS rn
  FROM game_summaries)
WHERE rn = 1
"""

PENDING_GAMES_SQL = """
WITH final AS (SELECT DISTINCT season, game_id FROM game_summaries WHERE status = 'Final')
SELECT 'player_boxscores' AS target, season, game_id FROM final f
WHERE NOT EXISTS (SELECT 1 FROM player_boxscores p WHERE p.game_id = f.game_id)
  AND NOT EXISTS (SELECT 1 FROM bad_gameids b
                  WHERE b.game_id = f.game_id AND b.table_name = 'player_boxscores')
UNION ALL
SELECT 'team_boxscores' AS target, season, game_id FROM final f
WHERE NOT EXISTS (SELECT 1 FROM team_boxscores t WHERE t.game_id = f.game_id)
  AND NOT EXISTS (SELECT 1 FROM bad_gameids b
                  WHERE b.game_id = f.game_id AND b.table_name = 'team_boxscores')
ORDER BY season NULLS LAST
"""

DATE_WORK_LIST_SQL = """
WITH span AS (
  SELECT min(date) AS lo, max(date) AS hi FROM game_summaries
  WHERE status = 'Scheduled' AND date IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
              AS DATE) AS page_date
  FROM span WHERE lo IS NOT NULL
)
SELECT page_date, g AS group_num, strftime(page_date, '%Y%m%d') AS page_text
FROM days, unnest([50, 100, 98, 55, 56]) AS t(g)
WHERE (month(page_date) < 7 OR month(page_date) >= 10)
  AND (g = 50 OR month(page_date) IN (3, 4))
"""

STALE_SCHEDULED_CLEANUP_SQL = """
SELECT game_id, status, date, load_ts FROM game_summaries
WHERE NOT coalesce(status = 'Scheduled'
                   AND CAST(date AS TIMESTAMP) < TIMESTAMP '2025-03-22 00:00:00' - INTERVAL 1 DAY,
                   false)
"""

MADE_ATTEMPTED_SPLIT_SQL = r"""
WITH texts AS (
  SELECT DISTINCT v AS pair_text
  FROM (SELECT unnest([fg, fg3, ft]) AS v FROM player_boxscores) WHERE v IS NOT NULL
)
SELECT pair_text,
  CASE WHEN pair_text = '-----' THEN 0
       WHEN regexp_matches(pair_text, '^\s*(\d+)\s*-\s*(\d+)\s*$')
       THEN TRY_CAST(regexp_extract(pair_text, '^\s*(\d+)\s*-\s*(\d+)\s*$', 1) AS INTEGER) END AS made,
  CASE WHEN pair_text = '-----' THEN 0
       WHEN regexp_matches(pair_text, '^\s*(\d+)\s*-\s*(\d+)\s*$')
       THEN TRY_CAST(regexp_extract(pair_text, '^\s*(\d+)\s*-\s*(\d+)\s*$', 2) AS INTEGER) END AS attempted
FROM texts
"""
