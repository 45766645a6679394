"""Hand-built cases: rates, calendar, flattening defaults, upsert rules,
shot loads, the mart and leaderboard, episodes, stints and snapshots."""

import datetime as dt
import json
import math
import uuid

import pytest
from pyspark.sql import functions as F

from rinkspark import schemas
from rinkspark.functions.rates import assert_no_negative, per_60, per_60_checked
from rinkspark.plans import absences, ingest
from rinkspark.session import new_run_dir
from rinkspark.sources import schedule, shots
from rinkspark.streaming import jobs as streams
from rinkspark.warehouse import Warehouse

D = dt.date
TS = dt.datetime


def _wh(spark):
    return ingest.open_warehouse(spark, new_run_dir(spark, f"test-wh-{uuid.uuid4().hex[:6]}"))


# ------------------------------------------------------------------ rates
def test_rate_cases(spark):
    df = spark.createDataFrame([(2, 1200), (1, 600), (2, 1800), (0, 0), (5, 0), (1, None), (600000, 1)],
                               "goals int, toi int")
    got = [r[0] for r in df.select(per_60("goals", "toi")).collect()]
    assert got[:3] == [6.0, 6.0, 4.0]
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6] == 600000 * 3600.0
    nan = spark.createDataFrame([(1, float("nan"))], "goals int, toi double")
    assert nan.select(per_60("goals", "toi")).first()[0] is None
    assert math.isnan(df.select(per_60("goals", "toi", nan_when_no_exposure=True)).collect()[3][0])


def test_negative_exposure_fails(spark):
    df = spark.createDataFrame([(1, 600), (1, -1)], "goals int, toi int")
    with pytest.raises(Exception):
        df.select(per_60_checked("goals", "toi")).collect()
    with pytest.raises(ValueError):
        assert_no_negative(df, "toi")


# --------------------------------------------------------------- calendar
@pytest.mark.parametrize("year,n,first,last", [(2018, 31, "2018-10-01", "2019-04-29"),
                                               (2023, 31, "2023-10-02", "2024-04-29"),
                                               (2024, 30, "2024-10-07", "2025-04-28")])
def test_calendar(spark, year, n, first, last):
    rows = [r.week_text for r in schedule.season_weeks_for(spark, [year]).orderBy("week_start").collect()]
    assert (len(rows), rows[0], rows[-1]) == (n, first, last)
    assert {dt.date.fromisoformat(b) - dt.date.fromisoformat(a) for a, b in zip(rows, rows[1:])} == {dt.timedelta(days=7)}


# ------------------------------------------------------------ flattening
def _game(gid, state="OFF", date="2024-10-08", start="2024-10-09T00:00:00Z", **extra):
    g = {"id": gid, "season": 20242025, "gameType": 2, "startTimeUTC": start,
         "homeTeam": {"id": 1, "abbrev": "NJD"}, "awayTeam": {"id": 2, "abbrev": "BUF"}}
    if date is not None:
        g["gameDate"] = date
    if state is not None:
        g["gameState"] = state
    g.update(extra)
    return g


def _docs(spark, bodies):
    # Made-up landed documents for the test.
    rows = [(f"L/week=2024-10-07/fetched={i:02d}.json", "L", TS(2024, 10, 1, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, league_code string, landed_at timestamp_ntz, body string")


def test_flatten_defaults_and_quarantine(spark):
    week = {"gameWeek": [
        {"date": "2024-10-08", "games": [_game(2024020001)]},
        {"date": "2024-10-09", "games": []},
        {"date": "2024-10-10"},
        {"date": "2024-10-11", "games": [_game(2024020002, state=None, date=None)]},
        {"date": "2024-10-12", "games": [dict(_game(2024020003), gameState=None)]},
    ]}
    docs = _docs(spark, [json.dumps(week), "{}", '{"gameWeek": [', "[1, 2]"])
    rows, bad = schedule.listings(docs)
    got = {r.game_id: r for r in rows.collect()}
    assert set(got) == {2024020001, 2024020002, 2024020003}
    assert got[2024020001].start_utc == TS(2024, 10, 9, 0, 0)
    assert got[2024020002].game_date == D(2024, 10, 11) and got[2024020002].game_state == ""
    assert got[2024020003].game_state == ""
    assert sorted(r.file_name[-7:] for r in bad.collect()) == ["02.json", "03.json"]


def test_upsert_first_fixes_last_updates(spark):
    first = {"gameWeek": [{"date": "2024-10-08", "games": [_game(7, state="PPD")]}]}
    later = {"gameWeek": [{"date": "2024-11-20", "games": [
        _game(7, state="OFF", date="2024-11-20", start="2024-11-21T01:00:00Z")]}]}
    one_batch = ingest.schedule_rows(_docs(spark, [json.dumps(first), json.dumps(later)])).first()
    assert one_batch.game_date == D(2024, 10, 8)
    assert one_batch.game_state == "OFF" and one_batch.start_utc == TS(2024, 11, 21, 1)
    wh = _wh(spark)
    r1 = ingest.load_schedule(wh, _docs(spark, [json.dumps(first)]))
    r2 = ingest.load_schedule(wh, _docs(spark, [json.dumps(later)]))
    two = wh.read("raw.schedule").collect()
    assert (r1.listings_processed, r2.listings_processed, len(two)) == (1, 1, 1)
    assert two[0].game_date == D(2024, 10, 8) and two[0].game_state == "OFF"
    ingest.load_schedule(wh, _docs(spark, [json.dumps(later)]))
    assert wh.read("raw.schedule").drop("fetched_at").collect() == [r[:-1] for r in two]


def test_small_loads_leave_other_buckets_untouched(spark):
    """Made-up loads that change one game and one player-season."""
    wh = _wh(spark)
    week = lambda *games: _docs(spark, [json.dumps({"gameWeek": [{"date": "2024-10-08", "games": list(games)}]})])
    lines = lambda *rows: spark.createDataFrame(
        [(p, 2024, g, D(2024, 10, 8), 1, 2, 0, 0, s, 900, TS(2024, 10, 9)) for p, g, s in rows], schemas.GAME_LOG)
    loads = {
        "raw.schedule": [lambda: ingest.load_schedule(wh, week(*[_game(g) for g in range(0, 4000, 100)])),
                         lambda: ingest.load_schedule(wh, week(_game(100, state="FINAL")))],
        "raw.game_log": [lambda: ingest.load_game_logs(wh, lines(*[(p, g, 1) for p in range(60) for g in (1, 2)])),
                         lambda: ingest.load_game_logs(wh, lines((7, 1, 5)))],
    }
    for table, (first, second) in loads.items():
        first()
        before, old = wh.bucket_owners(table), wh.read(table).count()
        second()
        after = wh.bucket_owners(table)
        assert len(before) > 10 and sum(before[b] != after[b] for b in after) == 1
        assert wh.read(table).count() == old - (table == "raw.game_log")
    assert wh.read("raw.schedule").where("game_id = 100").first().game_state == "FINAL"
    assert [(r.game_id, r.shots) for r in wh.read("clean.game_log").where("player_id = 7").collect()] == [(1, 5)]
    assert wh.read("clean.game_log").count() == 119


def test_listing_without_a_required_field_fails_every_load(spark):
    good = {"gameWeek": [{"date": "2024-10-08", "games": [_game(1, date=None, state=None), _game(2)]}]}
    undated = {"gameWeek": [{"games": [_game(3, date=None)]}]}
    homeless = {"gameWeek": [{"date": "2024-10-09", "games": [_game(4, homeTeam={"id": 1}), _game("x", season=None)]}]}
    docs = _docs(spark, list(map(json.dumps, (good, undated, homeless, {}))) + ['{"gameWeek": ['])
    report = [tuple(r)[1:] for r in schedule.field_report(docs).orderBy("file_name").collect()]
    assert report == [(True, 2, 1, 1, 0, True), (True, 1, 0, 0, 1, False), (True, 2, 0, 0, 2, False),
                      (True, 0, 0, 0, 0, True), (False, 0, 0, 0, 0, False)]
    loads = {"batch": ingest.load_schedule, "stream": streams.apply_schedule_batch}
    for load in loads.values():
        wh = _wh(spark)
        load(wh, docs.where("file_name like '%00.json'"))
        stored = wh.read("raw.schedule").collect()
        assert len(stored) == 2
        for file, field in (("01", "gameDate"), ("02", "homeTeam.abbrev")):
            with pytest.raises(Exception, match=rf"fetched={file}.json lacks .*{field}"):
                load(wh, docs.where(f"file_name like '%{file}.json'"))
        assert wh.read("raw.schedule").collect() == stored


def test_shot_csv_files_fail_alone(spark, tmp_path):
    """Made-up shot files with columns in different orders, of which some are bad."""
    names = [src for src, _, _ in shots.BOUND_COLUMNS]
    row = dict(zip(names, ["1", "2024", "2024020001", " NJD", "8480002.0", "1.5", "-2", "WRIST", "0.1", "0"]))

    def write(file, rows, order=names, extra="note"):
        path = tmp_path / "L" / file
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join([",".join([*order, extra]), *[",".join([r[c] for c in order] + ['"a, ""b""\nc"']) for r in rows]])
                        + "\n", encoding="utf-8")

    def load():
        return {r.source_file[2:]: (r.rows_loaded, r.fault) for r in ingest.load_shot_csv(wh, str(tmp_path)).collect()}

    wh = _wh(spark)
    write("shots_2024.csv", [row, row])
    write("more_2024.csv", [dict(row, shotType='""', team="Zoë+ "), dict(row, xGoal="", season="2023")], names[::-1])
    assert load() == {"shots_2024.csv": (2, None), "more_2024.csv": (1, None)}
    stored = {r.source_file: r for r in ingest.stored_shots(wh).collect()}
    assert stored["L/shots_2024.csv"].team == " NJD" and stored["L/shots_2024.csv"].shooter_id == 8480002
    assert (stored["L/more_2024.csv"].shot_type, stored["L/more_2024.csv"].team) == ("", "Zoë+ ")
    write("shots_2024.csv", [row, dict(row, goal="one")])
    write("more_2024.csv", [row] * 3, names[1:])
    write("new_2024.csv", [row])
    assert load() == {"shots_2024.csv": (2, "goal"), "more_2024.csv": (1, "shotID"), "new_2024.csv": (1, None)}
    write("shots_2024.csv", [row])
    write("more_2024.csv", [])
    assert load() == {"shots_2024.csv": (1, None), "more_2024.csv": (0, None), "new_2024.csv": (1, None)}


# ------------------------------------------------------------------ shots
def _feed(spark, rows):
    return spark.createDataFrame(rows, "shotID bigint, season int, game_id bigint, team string, "
                                       "shooterPlayerId double, xCordAdjusted double, yCordAdjusted double, "
                                       "shotType string, xGoal double, goal int, source_file string")


def test_shot_load_replace_and_quarantine(spark):
    wh = _wh(spark)
    a = [(1001, 2024, 2024020001, "NJD", 8480002.0, 75.0, 4.0, "WRIST", 0.082, 0, "L/shots_2024.csv"),
         (1002, 2024, 2024020001, "NJD", 8480002.0, 80.0, -2.0, "SLAP", 0.041, 1, "L/shots_2024.csv")]
    m = ingest.load_shots(wh, _feed(spark, a)).collect()
    assert m[0].rows_loaded == 2 and m[0].rows_quarantined == 0
    ingest.load_shots(wh, _feed(spark, a))
    assert ingest.stored_shots(wh).count() == 2
    b = [(r[0], 2023, *r[2:10], "L/shots_2023.csv") for r in a] + \
        [(9, 2024, 2024020001, "NJD", 0.0, 1.0, 1.0, "TIP", 0.1, 0, "L/shots_2023.csv")]
    ingest.load_shots(wh, _feed(spark, b))
    stored = ingest.stored_shots(wh)
    assert stored.count() == 4
    assert sorted(r.season for r in stored.select("season").distinct().collect()) == [2023, 2024]
    assert ingest.stored_shots(wh, "quarantined").count() == 1
    assert stored.filter("shot_id = 1001 and season = 2023").first().shooter_id == 8480002


def test_failed_load_keeps_old_rows(spark):
    wh = _wh(spark)
    good = [(1, 2024, 5, "NJD", 1.0, 1.0, 1.0, "WRIST", 0.1, 0, "L/shots_2024.csv")]
    ingest.load_shots(wh, _feed(spark, good))
    bad = spark.createDataFrame([("x", "2024", "5", "NJD", "1", "1", "1", "W", "0.1", "0", "L/shots_2024.csv")],
                                "shotID string, season string, game_id string, team string, shooterPlayerId string, "
                                "xCordAdjusted string, yCordAdjusted string, shotType string, xGoal string, "
                                "goal string, source_file string")
    with pytest.raises(Exception):
        ingest.load_shots(wh, bad)
    assert [r.shot_id for r in ingest.stored_shots(wh).collect()] == [1]


def test_empty_file_empties_its_rows(spark):
    wh = _wh(spark)
    ingest.load_shots(wh, _feed(spark, [(1, 2024, 5, "NJD", 1.0, 1.0, 1.0, "W", 0.1, 0, "L/shots_2024.csv")]))
    ingest.load_shots(wh, _feed(spark, []), files=["L/shots_2024.csv"])
    assert ingest.stored_shots(wh).count() == 0


def test_mart_and_leaderboard(spark):
    rows = [(1, 2024, 100, "BUF", 1.0, 0.0, 0.0, "W", 0.06, 0, "L/shots_2024.csv"),
            (2, 2024, 100, "NJD", 1.0, 0.0, 0.0, "W", 0.05, 0, "L/shots_2024.csv"),
            (3, 2024, 100, "NJD", 1.0, 0.0, 0.0, "W", 0.04, 1, "L/shots_2024.csv"),
            (4, 2024, 101, "NJD", 1.0, 0.0, 0.0, "W", 0.07, 0, "L/shots_2024.csv"),
            (5, 2024, 102, "NYR", 1.0, 0.0, 0.0, "W", None, 0, "L/shots_2024.csv")]
    wh = _wh(spark)
    ingest.load_shots(wh, _feed(spark, rows))
    ingest.build_mart(wh)
    mart = {(r.game_id, r.team): (r.shots, r.x_goals, r.goals) for r in wh.read("mart.shots_per_game").collect()}
    assert mart[(100, "BUF")] == (1, 0.06, 0)
    assert mart[(100, "NJD")] == (2, 0.09, 1)
    assert mart[(101, "NJD")] == (1, 0.07, 0)
    assert mart[(102, "NYR")] == (1, None, 0)
    m = spark.createDataFrame([(2024, 100, "BUF", 1, 0.06, 0), (2024, 100, "NJD", 2, 0.09, 1),
                               (2024, 101, "NJD", 1, 0.07, 0), (2023, 1, "ZZZ", 9, 0.1, 0)], schemas.SHOTS_PER_GAME)
    assert [tuple(r) for r in ingest.team_shot_leaderboard(m).collect()] == [("NJD", 1.5), ("BUF", 1.0)]
    empty = ingest.leaderboard_report(_wh(spark))
    assert empty.columns == ["team", "shots_per_game"] and empty.count() == 0


def test_audit_requires_layers(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "nowhere"))
    with pytest.raises(RuntimeError):
        wh.require_layers()


# --------------------------------------------------------------- episodes
def _apps(spark, flags, season=2023, team=1, start=0):
    return [(1, season, team, 100 + start + i, D(2023, 10, 1) + dt.timedelta(days=start + i), start + i, f,
             1 if f else None, 0 if f else None, 1 if f else None, 900 if f else None)
            for i, f in enumerate(flags)]


APP_SCHEMA = ("player_id bigint, season int, team_id int, game_id bigint, game_date date, game_no int, played boolean, "
              "goals int, assists int, shots int, toi_seconds int")


def test_episode_lengths(spark):
    df = spark.createDataFrame(_apps(spark, [True, True, False, False, False, True, True]), APP_SCHEMA)
    eps = absences.absence_episodes(df, 3).collect()
    assert len(eps) == 1 and eps[0].n_games_missed == 3 and eps[0].return_game_id == 105
    assert absences.absence_episodes(df, 4).count() == 0
    tail = spark.createDataFrame(_apps(spark, [True, False, False, False]), APP_SCHEMA)
    assert absences.absence_episodes(tail, 3).first().return_game_id is None
    split = spark.createDataFrame(_apps(spark, [True, False, False]) + _apps(spark, [False, False, True], season=2024),
                                  APP_SCHEMA)
    assert absences.absence_episodes(split, 3).count() == 0
    ones = spark.createDataFrame(_apps(spark, [True, False, True, False, False, True, False]), APP_SCHEMA)
    total = absences.absence_episodes(ones, 1).agg(F.sum("n_games_missed")).first()[0]
    assert total == 4


def test_trade_is_no_absence(spark):
    games = [(t, 2023, 1000 * t + i, D(2023, 10, 1) + dt.timedelta(days=i), 99, True, i) for t in (1, 2)
             for i in range(82)]
    sched = spark.createDataFrame(games, "team_id int, season int, game_id bigint, game_date date, opponent_id int, "
                                         "is_home boolean, game_no int")
    log = [(7, 2023, 1000 + i, D(2023, 10, 1) + dt.timedelta(days=i), 1, 99, 0, 0, 1, 900, TS(2024, 1, 1))
           for i in range(41)] + \
          [(7, 2023, 2000 + i, D(2023, 10, 1) + dt.timedelta(days=i), 2, 99, 0, 0, 1, 900, TS(2024, 1, 1))
           for i in range(41, 82)]
    clean = spark.createDataFrame(log, schemas.GAME_LOG)
    skaters = spark.createDataFrame([(7, 2023, 1, "C", None), (7, 2023, 2, "C", None)],
                                    "player_id bigint, season int, team_id int, position string, birth_date date")
    app = absences.player_appearances(absences.roster_stints(skaters, clean), sched, clean)
    assert app.count() == 82 and app.filter(~F.col("played")).count() == 0


def test_constant_totals_give_null_correlation(spark):
    rec = spark.createDataFrame([(1, 2023, 3, 3, 0), (2, 2023, 3, 3, 0), (3, 2023, 3, 5, -2)],
                                "player_id bigint, season int, derived bigint, labelled bigint, delta bigint")
    r = absences.proxy_correlation(rec).first()
    assert r.n_pairs == 3 and r.pearson_r is None and r.verdict is None
