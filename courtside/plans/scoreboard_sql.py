"""Scoreboard page reports written as plain SQL (DuckDB dialect, JSON functions).

The page JSON is cut between the same two markers and read with DuckDB's JSON
functions; the tests compare these statements with the Spark reports.
"""

_PAGES = """
p AS (
  SELECT page_date AS page_text, group_num AS group_text, fetched_ts, html,
         strpos(html, '{"leagues"') AS s
  FROM scoreboard_pages
),
q AS (SELECT *, CASE WHEN s > 0 THEN strpos(substr(html, s), ';window.') ELSE 0 END AS e FROM p),
j AS (
  SELECT CAST(try_strptime(page_text, '%Y%m%d') AS DATE) AS page_date,
         TRY_CAST(group_text AS INTEGER) AS group_num, fetched_ts,
         CASE WHEN s > 0 AND e > 0 THEN substr(html, s, e - 1) END AS js
  FROM q
),
pages AS (
  SELECT *, coalesce(js IS NOT NULL AND json_valid(js)
                     AND json_type(js, '$.events') = 'ARRAY', false) AS usable
  FROM j
),
events AS (
  SELECT page_date, group_num, fetched_ts, i AS ev_pos,
         json_extract(js, '$.events[' || i || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(json_array_length(js, '$.events') AS BIGINT))) AS i FROM pages WHERE usable)
)"""

_LATEST = _PAGES + """,
latest AS (
  SELECT page_date, group_num, max(fetched_ts) AS fetched_ts FROM pages WHERE usable
  GROUP BY page_date, group_num
),
lev AS (
  SELECT e.*, TRY_CAST(json_extract_string(e.ev, '$.id') AS BIGINT) AS game_id
  FROM events e JOIN latest l
    ON l.page_date = e.page_date AND l.group_num = e.group_num AND l.fetched_ts = e.fetched_ts
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY page_date, group_num, game_id ORDER BY ev_pos) AS rn FROM lev) WHERE rn = 1
)"""


def _c(side: int, path: str) -> str:
    return f"json_extract_string(ev, '$.competitions[0].competitors[{side}].{path}')"


def _rank(side: int) -> str:
    return f"nullif(TRY_CAST({_c(side, 'curatedRank.current')} AS INTEGER), 99)"


SCOREBOARD_EVENT_FLATTEN_SQL = f"""WITH {_PAGES}
SELECT page_date, group_num,
  TRY_CAST(json_extract_string(ev, '$.id') AS BIGINT) AS game_id,
  TRY_CAST(json_extract_string(ev, '$.season.year') AS INTEGER) AS season,
  json_extract_string(ev, '$.status.type.description') AS status,
  TRY_CAST({_c(0, 'team.id')} AS BIGINT) AS home_team_id,
  TRY_CAST({_c(1, 'team.id')} AS BIGINT) AS away_team_id,
  TRY_CAST({_c(0, 'score')} AS INTEGER) AS home_team_score,
  TRY_CAST({_c(1, 'score')} AS INTEGER) AS away_team_score,
  {_rank(0)} AS home_team_rank_seed,
  {_rank(1)} AS away_team_rank_seed,
  TRY_CAST(json_extract_string(ev, '$.competitions[0].neutralSite') AS BOOLEAN) AS neutral_site_flg,
  TRY_CAST(json_extract_string(ev, '$.competitions[0].attendance') AS INTEGER) AS attendance
FROM events
"""

SCOREBOARD_PAGE_REJECTS_SQL = f"""WITH {_PAGES}
SELECT DISTINCT page_date, group_num, 'game_summaries' AS table_name FROM pages WHERE NOT usable
"""


def _records(side: int, prefix: str) -> str:
    n = f"json_array_length(ev, '$.competitions[0].competitors[{side}].records')"

    def s(i: int) -> str:
        return _c(side, f"records[{i}].summary")

    return f"""
  CASE WHEN {n} IN (2, 4) THEN {s(0)} END AS {prefix}_overall_record,
  CASE WHEN {n} = 4 THEN {s(1)} END AS {prefix}_home_record,
  CASE WHEN {n} = 4 THEN {s(2)} END AS {prefix}_away_record,
  CASE WHEN {n} = 4 THEN {s(3)} WHEN {n} = 2 THEN {s(1)} END AS {prefix}_conference_record"""


EVENT_TEAM_RECORDS_SQL = f"""WITH {_LATEST}
SELECT page_date, group_num, game_id,{_records(0, 'home_team')},{_records(1, 'away_team')}
FROM one
"""

EVENT_LABELS_SQL = f"""WITH {_LATEST}
SELECT page_date, group_num, game_id,
  CASE TRY_CAST(json_extract_string(ev, '$.season.type') AS INTEGER)
       WHEN 1 THEN 'Preseason' WHEN 2 THEN 'Regular Season' WHEN 3 THEN 'Postseason' END AS game_type,
  CASE WHEN coalesce(json_type(ev, '$.status'), 'NULL') <> 'NULL'
       THEN coalesce(json_extract_string(ev, '$.status.type.altDetail'), 'Reg') END AS status_detail,
  CASE group_num WHEN 100 THEN 'NCAA' WHEN 98 THEN 'NIT' WHEN 55 THEN 'CIT' WHEN 56 THEN 'CBI' END
    AS postseason_tourney,
  coalesce(group_num = 100, false) AS ncaa_tournament_flg,
  {_rank(0)} AS home_rank,
  {_rank(1)} AS away_rank
FROM one
"""

EVENT_VENUE_LOCATION_SQL = f"""WITH {_LATEST}
SELECT page_date, group_num, game_id,
  json_extract_string(ev, '$.competitions[0].venue.fullName') AS venue,
  TRY_CAST(json_extract_string(ev, '$.competitions[0].venue.id') AS BIGINT) AS venue_id,
  json_extract_string(ev, '$.competitions[0].venue.address.city') || ', '
    || json_extract_string(ev, '$.competitions[0].venue.address.state') AS location
FROM one
"""

EVENT_TEXT_FIELDS_SQL = f"""WITH {_LATEST}
SELECT page_date, group_num, game_id,
  replace(json_extract_string(ev, '$.competitions[0].headlines[0].description'), '&#39;', '''')
    AS headline_long,
  replace(json_extract_string(ev, '$.competitions[0].headlines[0].shortLinkText'), '&#39;', '''')
    AS headline_short,
  json_extract_string(ev, '$.competitions[0].notes[0].headline') AS notes,
  json_extract_string(ev, '$.competitions[0].broadcasts[0].names[0]') AS broadcast
FROM one
"""

# Stored rows and page events as versions of a game: a 'Final' version first,
# then the newest version time, then a page event over a stored row.
INCREMENTAL_GAME_REFRESH_SQL = f"""WITH {_PAGES},
versions AS (
  SELECT game_id, status, season, home_team_id, away_team_id, home_team_score, away_team_score,
         load_ts AS version_ts, false AS from_page
  FROM game_summaries
  UNION ALL
  SELECT TRY_CAST(json_extract_string(ev, '$.id') AS BIGINT),
         json_extract_string(ev, '$.status.type.description'),
         TRY_CAST(json_extract_string(ev, '$.season.year') AS INTEGER),
         TRY_CAST({_c(0, 'team.id')} AS BIGINT), TRY_CAST({_c(1, 'team.id')} AS BIGINT),
         TRY_CAST({_c(0, 'score')} AS INTEGER), TRY_CAST({_c(1, 'score')} AS INTEGER),
         fetched_ts, true
  FROM events
)
SELECT * EXCLUDE (rn, from_page) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY game_id
    ORDER BY coalesce(status = 'Final', false) DESC, version_ts DESC, from_page DESC,
             status DESC NULLS LAST, season DESC NULLS LAST, home_team_id DESC NULLS LAST,
             away_team_id DESC NULLS LAST, home_team_score DESC NULLS LAST,
             away_team_score DESC NULLS LAST) AS rn
  FROM versions)
WHERE rn = 1
"""
