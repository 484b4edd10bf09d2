"""Live snapshot reports written as plain SQL (DuckDB dialect, JSON functions).

The live page is cut between the same markers as a scoreboard page and read
with DuckDB's JSON functions; the tests compare these statements with the
Spark reports over the same stored snapshots.
"""

_LIVE_PAGES = """
p AS (
  SELECT snapshot_ts, received_ts, html, strpos(html, '{"leagues"') AS s
  FROM (SELECT DISTINCT * FROM live_snapshots)
),
q AS (SELECT *, CASE WHEN s > 0 THEN strpos(substr(html, s), ';window.') ELSE 0 END AS e FROM p),
j AS (
  SELECT snapshot_ts, received_ts, html,
         CASE WHEN s > 0 AND e > 0 THEN substr(html, s, e - 1) END AS js
  FROM q
),
pages AS (
  SELECT *, coalesce(js IS NOT NULL AND json_valid(js)
                     AND json_type(js, '$.events') = 'ARRAY', false) AS usable
  FROM j
),
events AS (
  SELECT snapshot_ts, received_ts, i AS ev_pos, json_extract(js, '$.events[' || i || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(json_array_length(js, '$.events') AS BIGINT))) AS i
        FROM pages WHERE usable)
),
games AS (
  SELECT snapshot_ts, received_ts, ev_pos,
    TRY_CAST(json_extract_string(ev, '$.id') AS BIGINT) AS game_id,
    json_extract_string(ev, '$.status.type.description') AS status,
    TRY_CAST(json_extract_string(ev, '$.status.period') AS INTEGER) AS period,
    json_extract_string(ev, '$.status.displayClock') AS display_clock,
    json_extract_string(ev, '$.competitions[0].competitors[0].team.abbreviation') AS home_team_abbr,
    json_extract_string(ev, '$.competitions[0].competitors[1].team.abbreviation') AS away_team_abbr,
    TRY_CAST(json_extract_string(ev, '$.competitions[0].competitors[0].score') AS INTEGER) AS home_team_score,
    TRY_CAST(json_extract_string(ev, '$.competitions[0].competitors[1].score') AS INTEGER) AS away_team_score,
    nullif(TRY_CAST(json_extract_string(ev, '$.competitions[0].competitors[0].curatedRank.current') AS INTEGER), 99)
      AS home_team_rank_seed,
    nullif(TRY_CAST(json_extract_string(ev, '$.competitions[0].competitors[1].curatedRank.current') AS INTEGER), 99)
      AS away_team_rank_seed,
    TRY_CAST(json_extract_string(ev, '$.competitions[0].situation.lastPlay.probability.homeWinPercentage') AS DOUBLE)
      AS home_team_win_pct,
    TRY_CAST(json_extract_string(ev, '$.competitions[0].situation.lastPlay.probability.awayWinPercentage') AS DOUBLE)
      AS away_team_win_pct
  FROM events
)"""

# The newest snapshot: greatest snapshot_ts, then received_ts, then page text.
_NEWEST = """
newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM live_snapshots)
  ORDER BY snapshot_ts DESC, received_ts DESC, html DESC LIMIT 1
)"""

UPSET_CANDIDATES_SQL = f"""WITH {_LIVE_PAGES},
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts, game_id
                                 ORDER BY received_ts DESC, ev_pos) AS rn FROM games)
  WHERE rn = 1
),
flags AS (
  SELECT *,
    coalesce(status = 'In Progress' AND period = 2
             AND home_team_rank_seed - away_team_rank_seed >= 4 AND home_team_win_pct >= 0.8,
             false) AS home_upset,
    coalesce(status = 'In Progress' AND period = 2
             AND away_team_rank_seed - home_team_rank_seed >= 4 AND away_team_win_pct >= 0.8,
             false) AS away_upset
  FROM one
)
SELECT snapshot_ts, game_id, CASE WHEN home_upset THEN 'home' ELSE 'away' END AS underdog_side,
       home_team_rank_seed, away_team_rank_seed, home_team_win_pct, away_team_win_pct
FROM flags WHERE home_upset OR away_upset
"""

LIVE_ACTIVITY_PROBE_SQL = f"""WITH {_NEWEST},
np AS (
  SELECT snapshot_ts, html, strpos(html, '{{"leagues"') AS s FROM newest
),
nq AS (SELECT *, CASE WHEN s > 0 THEN strpos(substr(html, s), ';window.') ELSE 0 END AS e FROM np),
nj AS (
  SELECT snapshot_ts, CASE WHEN s > 0 AND e > 0 THEN substr(html, s, e - 1) END AS js FROM nq
),
nu AS (
  SELECT snapshot_ts, js, coalesce(js IS NOT NULL AND json_valid(js)
                                   AND json_type(js, '$.events') = 'ARRAY', false) AS usable
  FROM nj
),
ev AS (
  SELECT snapshot_ts, json_extract(js, '$.events[' || i || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(json_array_length(js, '$.events') AS BIGINT))) AS i
        FROM nu WHERE usable)
)
SELECT nu.snapshot_ts,
  (SELECT max(TRY_CAST(json_extract_string(ev, '$.status.period') AS INTEGER)) FROM ev) AS max_period,
  (SELECT count(*) FROM ev) AS games,
  (SELECT count(*) FROM ev WHERE json_extract_string(ev, '$.status.type.description') = 'In Progress')
    AS in_progress
FROM nu
"""

_COLUMNS = """game_id, snapshot_ts, status, period, display_clock, home_team_abbr, away_team_abbr,
  home_team_score, away_team_score, home_team_rank_seed, away_team_rank_seed,
  home_team_win_pct, away_team_win_pct"""

LIVE_SNAPSHOT_REFRESH_SQL = f"""WITH {_LIVE_PAGES},
top AS (
  SELECT snapshot_ts, received_ts FROM (SELECT DISTINCT * FROM live_snapshots)
  ORDER BY snapshot_ts DESC, received_ts DESC LIMIT 1
),
cur AS (SELECT g.* FROM games g JOIN top USING (snapshot_ts, received_ts)
        WHERE g.game_id IS NOT NULL)
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ev_pos) AS rn FROM cur)
WHERE rn = 1
"""

LIVE_GAME_LATEST_SQL = f"""WITH {_LIVE_PAGES}
SELECT game_id, snapshot_ts, status, period, display_clock, home_team_score, away_team_score,
       home_team_win_pct, away_team_win_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id
                               ORDER BY snapshot_ts DESC, received_ts DESC, ev_pos) AS rn
  FROM games WHERE game_id IS NOT NULL)
WHERE rn = 1
"""

LIVE_GAME_SWINGS_SQL = """
WITH scored AS (
  SELECT game_id, snapshot_ts, home_team_score AS home, away_team_score AS away,
         row_number() OVER (PARTITION BY game_id, snapshot_ts ORDER BY home_team_score DESC, away_team_score DESC) AS place
  FROM live_game_log WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
), states AS (
  SELECT *, home - away AS margin FROM scored WHERE place = 1
), leads AS (
  SELECT game_id, sign(margin) <> lag(sign(margin)) OVER (PARTITION BY game_id ORDER BY snapshot_ts) AS changed
  FROM states WHERE margin <> 0
), changes AS (
  SELECT game_id, count(*) FILTER (WHERE changed) AS lead_changes FROM leads GROUP BY game_id
), games AS (
  SELECT game_id, max(snapshot_ts) AS last_ts, arg_max(home, snapshot_ts) AS home, arg_max(away, snapshot_ts) AS away,
         greatest(max(margin), 0) AS home_lead, greatest(max(-margin), 0) AS away_lead
  FROM states GROUP BY game_id
)
SELECT game_id, last_ts, home AS home_team_score, away AS away_team_score, coalesce(lead_changes, 0)::int AS lead_changes,
       home_lead AS home_largest_lead, away_lead AS away_largest_lead,
       CASE WHEN home > away THEN away_lead WHEN away > home THEN home_lead END AS comeback
FROM games LEFT JOIN changes USING (game_id)
"""
