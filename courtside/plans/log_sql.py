"""The game-log and schedule reports written as plain SQL (DuckDB dialect).

A second, independent statement of what the reports return: running figures
are sums over every row of the same key dated on or before the row's date,
written here as a correlated self-join rather than the per-day window the
Spark plan uses.  The tests compare both row by row.
"""


def _canonical(carried: list[str]) -> str:
    """One row per game: 'Final' first, then a tournament row, then the newest
    load; rows still tied are broken by the carried columns in order, largest
    first (NULL lowest), the order a max over (preference, columns...) gives."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in carried)
    return f"""
canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id
      ORDER BY coalesce(status = 'Final', false) DESC, (postseason_tourney IS NOT NULL) DESC,
               load_ts DESC NULLS LAST, {ties}) AS rn
    FROM game_summaries) WHERE rn = 1
)"""


_LOG_GAME_COLUMNS = ["status", "season", "date", "game_type", "conference_game_flg",
                     "postseason_tourney", "load_ts", "home_team_id", "away_team_id"]

_FINAL = _canonical(_LOG_GAME_COLUMNS) + """,
fg AS (
  SELECT game_id, season, date, game_type, conference_game_flg, home_team_id, away_team_id
  FROM canon WHERE status = 'Final'
)"""

_TEAM_LOG = """
log AS (
  SELECT tb.team_id,
         CASE WHEN tb.team_abbr = 'EKY' THEN 'EKU' ELSE tb.team_abbr END AS team_abbr,
         fg.season, fg.date, tb.game_id, fg.game_type, fg.conference_game_flg,
         CASE WHEN tb.team_id = fg.home_team_id THEN fg.away_team_id
              WHEN tb.team_id = fg.away_team_id THEN fg.home_team_id END AS opp_team_id,
         CASE WHEN tb.opp_team_abbr = 'EKY' THEN 'EKU' ELSE tb.opp_team_abbr END AS opp_team_abbr,
         tb.pts, tb.pts_opp,
         CASE WHEN tb.pts > tb.pts_opp THEN 'W' WHEN tb.pts < tb.pts_opp THEN 'L'
              WHEN tb.pts = tb.pts_opp THEN 'T' END AS result,
         tb.poss, tb.ortg, tb.drtg, tb.net_rtg
  FROM (SELECT DISTINCT * FROM team_boxscores WHERE team_id IS NOT NULL) tb
  JOIN fg ON fg.game_id = tb.game_id
)"""

TEAM_GAME_LOG_SQL = f"""WITH {_FINAL},{_TEAM_LOG}
SELECT l.*,
  CASE WHEN l.date IS NOT NULL THEN
    (SELECT count(*) FROM log p WHERE p.team_id = l.team_id AND p.season = l.season
       AND p.date <= l.date) END AS games_to_date,
  CASE WHEN l.date IS NOT NULL THEN
    (SELECT count(*) FROM log p WHERE p.team_id = l.team_id AND p.season = l.season
       AND p.date <= l.date AND p.result = 'W') END AS wins_to_date,
  CASE WHEN l.date IS NOT NULL THEN
    (SELECT count(*) FROM log p WHERE p.team_id = l.team_id AND p.season = l.season
       AND p.date <= l.date AND p.result = 'L') END AS losses_to_date
FROM log l
"""

PLAYER_GAME_LOG_SQL = f"""WITH {_FINAL},
log AS (
  SELECT pb.player_id, pb.player, pb.team_id, fg.season, fg.date, pb.game_id, pb.starter_flg,
         pb.mp, pb.pts, pb.reb, pb.ast, pb.fgm, pb.fga, pb.fg3m, pb.fg3a, pb.ftm, pb.fta
  FROM (SELECT DISTINCT * FROM player_boxscores) pb
  JOIN fg ON fg.game_id = pb.game_id
  WHERE pb.dnp_reason IS NULL AND pb.player_id IS NOT NULL AND pb.team_id IS NOT NULL
),
run AS (
  SELECT l.player_id, l.team_id, l.season, l.date,
         count(*) AS games_to_date, CAST(sum(p.mp) AS BIGINT) AS mp_to_date,
         sum(p.pts) AS c_pts, count(p.pts) AS n_pts, sum(p.reb) AS c_reb, count(p.reb) AS n_reb,
         sum(p.ast) AS c_ast, count(p.ast) AS n_ast, sum(p.fgm) AS c_fgm, sum(p.fga) AS c_fga,
         sum(p.fg3m) AS c_fg3m, sum(p.fg3a) AS c_fg3a, sum(p.ftm) AS c_ftm, sum(p.fta) AS c_fta
  FROM (SELECT DISTINCT player_id, team_id, season, date FROM log WHERE date IS NOT NULL) l
  JOIN log p ON p.player_id = l.player_id AND p.team_id = l.team_id AND p.season = l.season
            AND p.date <= l.date
  GROUP BY l.player_id, l.team_id, l.season, l.date
)
SELECT log.*, run.games_to_date, run.mp_to_date,
  CASE WHEN n_pts <> 0 THEN CAST(c_pts AS DOUBLE) / n_pts END AS ppg_to_date,
  CASE WHEN n_reb <> 0 THEN CAST(c_reb AS DOUBLE) / n_reb END AS rpg_to_date,
  CASE WHEN n_ast <> 0 THEN CAST(c_ast AS DOUBLE) / n_ast END AS apg_to_date,
  CASE WHEN c_fga <> 0 THEN CAST(c_fgm AS DOUBLE) / c_fga END AS fg_pct_to_date,
  CASE WHEN c_fg3a <> 0 THEN CAST(c_fg3m AS DOUBLE) / c_fg3a END AS fg3_pct_to_date,
  CASE WHEN c_fta <> 0 THEN CAST(c_ftm AS DOUBLE) / c_fta END AS ft_pct_to_date
FROM log LEFT JOIN run
  ON run.player_id = log.player_id AND run.team_id = log.team_id AND run.season = log.season
 AND run.date = log.date
"""

_UPSET_GAME_COLUMNS = ["status", "season", "date", "game_type", "postseason_tourney", "load_ts",
                       "home_team", "away_team", "home_team_id", "away_team_id",
                       "home_team_score", "away_team_score",
                       "home_team_rank_seed", "away_team_rank_seed"]

FINAL_UPSETS_SQL = f"""WITH {_canonical(_UPSET_GAME_COLUMNS)},
res AS (
  SELECT game_id, season, date, game_type,
    CASE WHEN home_team_score > away_team_score THEN home_team_id ELSE away_team_id END AS winner_team_id,
    CASE WHEN home_team_score > away_team_score THEN home_team ELSE away_team END AS winner_team,
    CASE WHEN home_team_score > away_team_score THEN home_team_rank_seed ELSE away_team_rank_seed END AS winner_rank,
    CASE WHEN home_team_score > away_team_score THEN home_team_score ELSE away_team_score END AS winner_score,
    CASE WHEN home_team_score > away_team_score THEN away_team_id ELSE home_team_id END AS loser_team_id,
    CASE WHEN home_team_score > away_team_score THEN away_team ELSE home_team END AS loser_team,
    CASE WHEN home_team_score > away_team_score THEN away_team_rank_seed ELSE home_team_rank_seed END AS loser_rank,
    CASE WHEN home_team_score > away_team_score THEN away_team_score ELSE home_team_score END AS loser_score
  FROM canon WHERE status = 'Final' AND home_team_score <> away_team_score
)
SELECT *, winner_rank - loser_rank AS rank_gap,
  CASE WHEN winner_rank - loser_rank >= 4 THEN 'ranked' ELSE 'unranked winner' END AS kind
FROM res
WHERE winner_rank - loser_rank >= 4 OR (winner_rank IS NULL AND loser_rank IS NOT NULL)
"""

TEAM_SCHEDULE_STRENGTH_SQL = f"""WITH {_FINAL},{_TEAM_LOG},
g AS (SELECT team_id, season, opp_team_id, CASE WHEN result = 'W' THEN 1 ELSE 0 END AS win FROM log),
rec AS (SELECT team_id, season, count(*) AS games, sum(win) AS wins FROM g GROUP BY team_id, season),
vs AS (
  SELECT team_id, opp_team_id, season, count(*) AS h_games, sum(win) AS h_wins
  FROM g WHERE opp_team_id IS NOT NULL GROUP BY team_id, opp_team_id, season
),
owp_rows AS (
  SELECT g.team_id, g.season, g.opp_team_id,
    CASE WHEN r.games - coalesce(v.h_games, 0) <> 0
         THEN CAST(r.wins - coalesce(v.h_wins, 0) AS DOUBLE) / (r.games - coalesce(v.h_games, 0))
    END AS opp_wp
  FROM g
  LEFT JOIN rec r ON r.team_id = g.opp_team_id AND r.season = g.season
  LEFT JOIN vs v ON v.team_id = g.opp_team_id AND v.opp_team_id = g.team_id AND v.season = g.season
  WHERE g.opp_team_id IS NOT NULL
),
owp AS (SELECT team_id, season, avg(opp_wp) AS owp FROM owp_rows GROUP BY team_id, season),
oowp AS (
  SELECT o.team_id, o.season, avg(w.owp) AS oowp
  FROM owp_rows o LEFT JOIN owp w ON w.team_id = o.opp_team_id AND w.season = o.season
  GROUP BY o.team_id, o.season
)
SELECT r.team_id, r.season, r.games, r.wins, CAST(r.wins AS DOUBLE) / r.games AS wp,
  owp.owp, oowp.oowp,
  0.25 * (CAST(r.wins AS DOUBLE) / r.games) + 0.5 * owp.owp + 0.25 * oowp.oowp AS rpi
FROM rec r
LEFT JOIN owp ON owp.team_id = r.team_id AND owp.season = r.season
LEFT JOIN oowp ON oowp.team_id = r.team_id AND oowp.season = r.season
"""

_STANDINGS_GAME_COLUMNS = ["status", "season", "conference_game_flg", "postseason_tourney",
                           "load_ts", "home_team_id", "away_team_id",
                           "home_team_conference_id", "away_team_conference_id",
                           "home_team_score", "away_team_score"]

CONFERENCE_STANDINGS_SQL = f"""WITH {_canonical(_STANDINGS_GAME_COLUMNS)},
f AS (SELECT * FROM canon WHERE status = 'Final'),
sides AS (
  SELECT season, coalesce(conference_game_flg, false) AS conf, home_team_id AS team_id,
         home_team_conference_id AS conference_id,
         CAST(home_team_score > away_team_score AS INTEGER) AS win,
         CAST(home_team_score < away_team_score AS INTEGER) AS loss
  FROM f
  UNION ALL
  SELECT season, coalesce(conference_game_flg, false), away_team_id, away_team_conference_id,
         CAST(away_team_score > home_team_score AS INTEGER),
         CAST(away_team_score < home_team_score AS INTEGER)
  FROM f
),
rec AS (
  SELECT season, conference_id, team_id,
         coalesce(sum(CASE WHEN conf THEN win ELSE 0 END), 0) AS conf_wins,
         coalesce(sum(CASE WHEN conf THEN loss ELSE 0 END), 0) AS conf_losses,
         coalesce(sum(win), 0) AS wins, coalesce(sum(loss), 0) AS losses
  FROM sides WHERE team_id IS NOT NULL AND conference_id IS NOT NULL
  GROUP BY season, conference_id, team_id
),
pct AS (
  SELECT *,
    CASE WHEN conf_wins + conf_losses <> 0
         THEN CAST(conf_wins AS DOUBLE) / (conf_wins + conf_losses) END AS conf_win_pct,
    CASE WHEN wins + losses <> 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END AS win_pct
  FROM rec
)
SELECT season, conference_id, team_id, conf_wins, conf_losses, conf_win_pct, wins, losses, win_pct,
  rank() OVER (PARTITION BY season, conference_id
               ORDER BY conf_win_pct DESC NULLS LAST, conf_wins DESC, win_pct DESC NULLS LAST)
    AS conf_rank,
  CAST(max(conf_wins - conf_losses) OVER (PARTITION BY season, conference_id)
       - (conf_wins - conf_losses) AS DOUBLE) / 2 AS games_behind
FROM pct
"""

HEAD_TO_HEAD_SQL = f"""WITH {_FINAL},{_TEAM_LOG}
SELECT season, team_id, opp_team_id, count(*) AS games,
  sum(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS wins,
  sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END) AS losses,
  sum(pts) AS points_for, sum(pts_opp) AS points_against,
  avg(pts - pts_opp) AS avg_margin
FROM log WHERE opp_team_id IS NOT NULL
GROUP BY season, team_id, opp_team_id
"""

_RANK_GAME_COLUMNS = ["status", "season", "date", "postseason_tourney", "load_ts",
                      "home_team_id", "away_team_id", "home_team_rank_seed", "away_team_rank_seed"]

TEAM_RANK_HISTORY_SQL = f"""WITH {_canonical(_RANK_GAME_COLUMNS)},
sides AS (
  SELECT season, date, home_team_id AS team_id, home_team_rank_seed AS rank FROM canon
  UNION ALL
  SELECT season, date, away_team_id, away_team_rank_seed FROM canon
),
ranked AS (
  SELECT team_id, season, date, min(rank) AS rank FROM sides
  WHERE date IS NOT NULL AND team_id IS NOT NULL AND rank IS NOT NULL
  GROUP BY team_id, season, date
)
SELECT team_id, season, date, rank,
  lag(date) OVER w AS prev_date, lag(rank) OVER w AS prev_rank,
  lag(rank) OVER w - rank AS move
FROM ranked
WINDOW w AS (PARTITION BY team_id, season ORDER BY date)
"""
