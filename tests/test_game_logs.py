"""Game logs against their SQL statement, and their running figures against a
plain-Python count over built rows."""

from datetime import date

import pytest

from courtside import schemas
from courtside.operators import game_logs as GL
from courtside.plans import log_reports as R
from courtside.plans import log_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("team_game_log", S.TEAM_GAME_LOG_SQL),
    ("player_game_log", S.PLAYER_GAME_LOG_SQL),
    ("final_upsets", S.FINAL_UPSETS_SQL),
    ("team_schedule_strength", S.TEAM_SCHEDULE_STRENGTH_SQL),
    ("conference_standings", S.CONFERENCE_STANDINGS_SQL),
    ("head_to_head", S.HEAD_TO_HEAD_SQL),
    ("team_rank_history", S.TEAM_RANK_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_log_matches_sql(spark, tables_dir, scale, name, sql):
    folder = tables_dir(scale)
    assert_same(getattr(R, name)(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_log_laws(spark, tables_dir, scale):
    rows = R.team_game_log(spark, tables_dir(scale)).collect()
    assert rows
    for r in rows:
        if r["date"] is None:
            assert r["games_to_date"] is None
            continue
        assert r["wins_to_date"] + r["losses_to_date"] <= r["games_to_date"]
        assert r["games_to_date"] >= 1
        assert r["result"] in ("W", "L", "T")


def _game(gid, status, season, day, load, home=1, away=2, tourney=None):
    names = [c for c, _ in schemas.GAME_SUMMARIES]
    r = dict.fromkeys(names)
    r.update(game_id=gid, status=status, season=season, date=day, home_team="H", away_team="A",
             home_team_id=home, away_team_id=away, home_team_score=0, away_team_score=0,
             home_team_d1_flg=True, away_team_d1_flg=True, neutral_site_flg=False,
             game_type="Regular Season", postseason_tourney=tourney, load_ts=load)
    return tuple(r[c] for c in names)


def _team(gid, team, abbr, pts, pts_opp, opp_abbr="OPP"):
    names = [c for c, _ in schemas.TEAM_BOXSCORES]
    r = dict.fromkeys(names)
    r.update(game_id=gid, team_id=team, team_abbr=abbr, pts=pts, pts_opp=pts_opp,
             opp_team_abbr=opp_abbr)
    return tuple(r[c] for c in names)


def test_team_log_running_record(spark):
    from datetime import datetime
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 1, 2)
    games = [
        _game(1, "Final", 2025, date(2025, 1, 5), t0),
        _game(1, "Scheduled", 2025, date(2025, 1, 5), t1),   # newer, but not final
        _game(2, "Final", 2025, date(2025, 1, 7), t0),
        _game(3, "Final", 2025, date(2025, 1, 7), t0),        # second game on one day
        _game(4, "Final", 2025, None, t0),                     # no date
        _game(5, "Scheduled", 2025, date(2025, 1, 9), t0),    # never final: left out
        _game(6, "Final", 2024, date(2024, 2, 1), t0),        # other season
    ]
    teams = [
        _team(1, 1, "EKY", 70, 60), _team(1, 1, "EKY", 70, 60),   # exact repeat counts once
        _team(1, 2, "OPP", 60, 70, "EKY"),
        _team(2, 1, "EKU", 50, 55), _team(3, 1, "EKU", 66, 66), _team(4, 1, "EKU", 80, 40),
        _team(5, 1, "EKU", 0, 0), _team(6, 1, "EKY", 90, 10),
        _team(2, None, None, 55, 50),                              # no team id: left out
    ]
    g = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    t = spark.createDataFrame(teams, schemas.ddl(schemas.TEAM_BOXSCORES))
    got = {(r["team_id"], r["game_id"]): r for r in GL.team_game_log(t, g, {"EKY": "EKU"}).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 6), (2, 1)]
    one = {gid: (got[(1, gid)]["team_abbr"], got[(1, gid)]["result"], got[(1, gid)]["opp_team_id"],
                 got[(1, gid)]["games_to_date"], got[(1, gid)]["wins_to_date"],
                 got[(1, gid)]["losses_to_date"]) for gid in (1, 2, 3, 4, 6)}
    assert one == {
        1: ("EKU", "W", 2, 1, 1, 0),
        2: ("EKU", "L", 2, 3, 1, 1),
        3: ("EKU", "T", 2, 3, 1, 1),
        4: ("EKU", "W", 2, None, None, None),
        6: ("EKU", "W", 2, 1, 1, 0),
    }
    assert got[(2, 1)]["opp_team_id"] == 1 and got[(2, 1)]["opp_team_abbr"] == "EKU"


def test_schedule_strength_against_plain_python(spark):
    from datetime import datetime

    from courtside.operators import schedule as SC

    t0 = datetime(2025, 1, 1)
    # (game, home, away, home pts, away pts); team 5's box row has no team id
    played = [(1, 1, 2, 70, 60), (2, 1, 3, 50, 55), (3, 2, 3, 80, 70), (4, 1, 2, 65, 64),
              (5, 3, 4, 90, 80), (6, 1, 5, 61, 61), (7, 2, 4, 58, 66)]
    games = [_game(g, "Final", 2025, date(2025, 1, g), t0, h, a) for g, h, a, _, _ in played]
    teams = []
    for g, h, a, hp, ap in played:
        teams.append(_team(g, h, f"T{h}", hp, ap))
        teams.append(_team(g, None if a == 5 else a, f"T{a}", ap, hp))
    gdf = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    tdf = spark.createDataFrame(teams, schemas.ddl(schemas.TEAM_BOXSCORES))
    got = {r["team_id"]: r for r in SC.team_schedule_strength(GL.team_games(tdf, gdf)).collect()}

    rows = []  # (team, opponent, win) per team row with a team id
    for g, h, a, hp, ap in played:
        rows.append((h, a, hp > ap))
        if a != 5:
            rows.append((a, h, ap > hp))
    rec, h2h = {}, {}
    for t, o, w in rows:
        n, k = rec.get(t, (0, 0))
        rec[t] = (n + 1, k + w)
        n, k = h2h.get((t, o), (0, 0))
        h2h[(t, o)] = (n + 1, k + w)

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    def opp_wp(t, o):
        if o not in rec:
            return None
        n, k = h2h.get((o, t), (0, 0))
        return (rec[o][1] - k) / (rec[o][0] - n) if rec[o][0] - n else None

    owp = {t: mean([opp_wp(t, o) for tt, o, _ in rows if tt == t]) for t in rec}
    oowp = {t: mean([owp.get(o) for tt, o, _ in rows if tt == t]) for t in rec}
    assert sorted(got) == sorted(rec) == [1, 2, 3, 4]
    for t in rec:
        r = got[t]
        wp = rec[t][1] / rec[t][0]
        assert (r["games"], r["wins"]) == rec[t]
        assert r["wp"] == pytest.approx(wp)
        assert r["owp"] == pytest.approx(owp[t])
        assert r["oowp"] == pytest.approx(oowp[t])
        assert r["rpi"] == pytest.approx(0.25 * wp + 0.5 * owp[t] + 0.25 * oowp[t])


def test_final_upsets_built_games(spark):
    from datetime import datetime

    from courtside.operators import schedule as SC

    names = [c for c, _ in schemas.GAME_SUMMARIES]

    def ranked(gid, hr, ar, hs, as_, status="Final"):
        r = dict(zip(names, _game(gid, status, 2025, date(2025, 2, 1), datetime(2025, 2, 2), 10, 20)))
        r.update(home_team_rank_seed=hr, away_team_rank_seed=ar, home_team_score=hs,
                 away_team_score=as_)
        return tuple(r[c] for c in names)

    games = [
        ranked(1, 20, 3, 70, 60),          # home ranked 20 beats 3: gap 17
        ranked(2, 5, 2, 70, 60),           # gap 3: not an upset
        ranked(3, None, 1, 50, 60),        # ranked away team won
        ranked(4, 1, None, 50, 60),        # unranked away team beat no. 1
        ranked(5, 25, 1, 66, 66),          # tie: never an upset
        ranked(6, 25, 1, 70, 60, "Scheduled"),
        ranked(7, None, None, 70, 60),     # nobody ranked
    ]
    df = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    got = {r["game_id"]: (r["winner_team_id"], r["winner_rank"], r["loser_rank"], r["rank_gap"], r["kind"])
           for r in SC.final_upsets(df).collect()}
    assert got == {1: (10, 20, 3, 17, "ranked"), 4: (20, None, 1, None, "unranked winner")}


def test_conference_standings_built_games(spark):
    from datetime import datetime

    from courtside.operators import schedule as SC

    names = [c for c, _ in schemas.GAME_SUMMARIES]

    def conf_game(gid, home, away, hc, ac, hs, as_, conf=True):
        r = dict(zip(names, _game(gid, "Final", 2025, date(2025, 2, gid), datetime(2025, 3, 1),
                                  home, away)))
        r.update(home_team_conference_id=hc, away_team_conference_id=ac, home_team_score=hs,
                 away_team_score=as_, conference_game_flg=conf)
        return tuple(r[c] for c in names)

    games = [
        conf_game(1, 1, 2, 7, 7, 70, 60), conf_game(2, 2, 3, 7, 7, 70, 60),
        conf_game(3, 3, 1, 7, 7, 80, 60), conf_game(4, 1, 2, 7, 7, 66, 61),
        conf_game(5, 1, 9, 7, 8, 50, 40, conf=False),      # outside the conference
        conf_game(6, 3, 2, 7, 7, 55, 55),                  # tie: neither
        conf_game(7, 4, 9, 7, 8, 60, 70, conf=None),       # unknown flag: not a conference game
    ]
    df = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    got = {(r["conference_id"], r["team_id"]): (r["conf_wins"], r["conf_losses"], r["wins"],
                                                r["losses"], r["conf_rank"], r["games_behind"])
           for r in SC.conference_standings(df).collect()}
    assert got == {
        (7, 1): (2, 1, 3, 1, 1, 0.0),
        (7, 3): (1, 1, 1, 1, 2, 0.5),
        (7, 2): (1, 2, 1, 2, 3, 1.0),
        (7, 4): (0, 0, 0, 1, 4, 0.5),
        (8, 9): (0, 0, 1, 1, 1, 0.0),
    }


def test_rank_history_built_games(spark):
    from datetime import datetime

    from courtside.operators import schedule as SC

    names = [c for c, _ in schemas.GAME_SUMMARIES]

    def ranked(gid, day, home_rank, status="Final"):
        r = dict(zip(names, _game(gid, status, 2025, day, datetime(2025, 3, 1), 10, 20)))
        r.update(home_team_rank_seed=home_rank, away_team_rank_seed=None)
        return tuple(r[c] for c in names)

    games = [
        ranked(1, date(2025, 1, 1), 5),
        ranked(2, date(2025, 1, 3), 4), ranked(3, date(2025, 1, 3), 3),   # same day: better rank
        ranked(4, date(2025, 1, 5), None),                                 # unranked that day
        ranked(5, date(2025, 1, 7), 8, "Scheduled"),                       # a scheduled game counts
        ranked(6, None, 1),                                                # no date
    ]
    df = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    got = sorted(tuple(r) for r in SC.team_rank_history(df).collect())
    assert got == [
        (10, 2025, date(2025, 1, 1), 5, None, None, None),
        (10, 2025, date(2025, 1, 3), 3, date(2025, 1, 1), 5, 2),
        (10, 2025, date(2025, 1, 7), 8, date(2025, 1, 3), 3, -5),
    ]


def test_player_log_running_figures_against_plain_python(spark):
    from datetime import datetime

    t0 = datetime(2025, 1, 1)
    days = {1: date(2025, 1, 1), 2: date(2025, 1, 3), 3: date(2025, 1, 3), 4: None, 5: date(2025, 1, 9)}
    games = [_game(g, "Final", 2025, d, t0) for g, d in days.items()]
    names = [c for c, _ in schemas.PLAYER_BOXSCORES]

    def line(gid, pid, mp, pts, reb=None, ast=None, fgm=None, fga=None, dnp=None):
        r = dict.fromkeys(names)
        r.update(game_id=gid, player="A", player_id=pid, team_abbr="T", team_id=1, starter_flg=True,
                 mp=mp, pts=pts, reb=reb, ast=ast, fgm=fgm, fga=fga, dnp_reason=dnp)
        return tuple(r[c] for c in names)

    lines = [
        line(1, 7, 30, 10, 5, 2, 4, 9), line(1, 7, 30, 10, 5, 2, 4, 9),   # repeat counts once
        line(2, 7, 20, 6, None, 1, 3, 5),                                   # no rebounds recorded
        line(3, 7, 25, 14, 3, 0, 6, 10),                                    # second game that day
        line(4, 7, 35, 20, 7, 4, 8, 12),                                    # game without a date
        line(5, 7, None, None, dnp="DNP-INJURY"),                           # did not play
        line(5, 7, 10, 2, 1, 1, 1, 4),
        line(5, None, 12, 4),                                               # no player id
    ]
    g = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    p = spark.createDataFrame(lines, schemas.ddl(schemas.PLAYER_BOXSCORES))
    rows = GL.player_game_log(p, g).collect()
    got = {r["game_id"]: r for r in rows}
    assert sorted(r["game_id"] for r in rows) == [1, 2, 3, 4, 5]   # one played line per game

    played = [dict(zip(names, x)) for x in set(lines)
              if dict(zip(names, x))["dnp_reason"] is None and dict(zip(names, x))["player_id"]]
    for gid, r in got.items():
        day = days[gid]
        if day is None:
            assert r["games_to_date"] is None and r["ppg_to_date"] is None
            continue
        upto = [x for x in played if days[x["game_id"]] is not None and days[x["game_id"]] <= day]
        rebs = [x["reb"] for x in upto if x["reb"] is not None]
        assert r["games_to_date"] == len(upto)
        assert r["mp_to_date"] == sum(x["mp"] for x in upto)
        assert r["ppg_to_date"] == pytest.approx(sum(x["pts"] for x in upto) / len(upto))
        assert r["rpg_to_date"] == pytest.approx(sum(rebs) / len(rebs))
        assert r["fg_pct_to_date"] == pytest.approx(sum(x["fgm"] for x in upto)
                                                    / sum(x["fga"] for x in upto))
    assert got[2]["games_to_date"] == got[3]["games_to_date"] == 3


def test_head_to_head_built_games(spark):
    from datetime import datetime

    from courtside.operators import schedule as SC

    t0 = datetime(2025, 1, 1)
    played = [(1, 1, 2, 70, 60), (2, 2, 1, 66, 64), (3, 1, 3, 50, 50), (4, 1, 4, 80, 75)]
    games = [_game(g, "Final", 2025, date(2025, 1, g), t0, h, a) for g, h, a, _, _ in played]
    teams = []
    for g, h, a, hp, ap in played:
        teams.append(_team(g, h, f"T{h}", hp, ap))
        teams.append(_team(g, None if a == 4 else a, f"T{a}", ap, hp))  # team 4 lacks an id
    gdf = spark.createDataFrame(games, schemas.ddl(schemas.GAME_SUMMARIES))
    tdf = spark.createDataFrame(teams, schemas.ddl(schemas.TEAM_BOXSCORES))
    got = {(r["team_id"], r["opp_team_id"]): (r["games"], r["wins"], r["losses"], r["points_for"],
                                              r["points_against"], r["avg_margin"])
           for r in SC.head_to_head(GL.team_games(tdf, gdf)).collect()}
    assert got == {
        (1, 2): (2, 1, 1, 134, 126, 4.0), (2, 1): (2, 1, 1, 126, 134, -4.0),
        (1, 3): (1, 0, 0, 50, 50, 0.0), (3, 1): (1, 0, 0, 50, 50, 0.0),
        (1, 4): (1, 1, 0, 80, 75, 5.0),
    }
