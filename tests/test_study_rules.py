"""Rules of loads and studies on small hand-made tables."""

import datetime as dt
import io
import zipfile

import pytest

from rinkspark import jobs
from rinkspark.plans import ingest, performance, projection, shot_reports, triangulation
from rinkspark.session import new_run_dir
from rinkspark.sources import shots
from rinkspark.warehouse import Warehouse

D = dt.date


def test_report_only_reads_a_named_warehouse(spark, data_root):
    root = new_run_dir(spark, "no-mart")
    report = jobs.shot_leaderboard_report(spark, f"{data_root}/sf0.001", root)
    assert report.columns == ["team", "shots_per_game"] and report.count() == 0
    assert not Warehouse(spark, root).exists("raw.schedule")


def test_only_current_shot_loads_are_read(spark, data_root):
    wh = ingest.open_warehouse(spark, new_run_dir(spark, "reloads"))
    feed = spark.read.parquet(f"{data_root}/sf0.001/shot_rows.parquet")
    for _ in range(3):
        ingest.load_shots(wh, feed)
    files = ingest.stored_shots(wh).inputFiles()
    assert len({part for file in files if "/raw/shots/" in file
                for part in file.split("/") if part.startswith("load_id=")}) == 1


def test_shared_team_code_means_the_team_of_its_league(spark):
    snapshots = spark.createDataFrame([("A", "doe01", D(2024, 1, 5), "Jo Doe", "BOS")],
                                      "league_code string, player_csk string, snapshot_date date, player_name string, team_id string")
    schedule = spark.createDataFrame([(20232024, 1, "BOS", 2, "NYR"), (20232024, 11, "BOS", 12, "NYR")],
                                     "season bigint, home_team_id int, home_abbrev string, away_team_id int, away_abbrev string")
    leagues = spark.createDataFrame([(2023, 1, "A"), (2023, 2, "A"), (2023, 11, "B"), (2023, 12, "B")],
                                    "season int, team_id int, league_code string")
    rosters = spark.createDataFrame([(100, 2023, 1, "Jo", "Doe"), (200, 2023, 11, "Jo", "Doe")],
                                    "player_id bigint, season int, team_id int, first_name string, last_name string")
    found = triangulation.report_player_ids(snapshots, rosters, schedule, leagues).collect()
    assert [r.player_id for r in found] == [100]


def test_translation_keeps_leagues_apart(spark):
    log = spark.createDataFrame([(1, 2022, 1, 1, 0, 3600), (1, 2022, 2, 5, 0, 3600), (1, 2023, 2, 2, 0, 3600)],
                                "player_id bigint, season int, team_id int, goals int, assists int, toi_seconds int")
    leagues = spark.createDataFrame([(2022, 1, "A"), (2022, 2, "B"), (2023, 2, "B")],
                                    "season int, team_id int, league_code string")
    factors = {(r.from_league, r.to_league): r.factor for r in
               projection.league_translation(projection.league_scoring(log, leagues)).collect()}
    assert factors == {("A", "B"): 2.0, ("B", "B"): 0.4}


def test_missing_code_stands_for_the_shooting_team(spark):
    feed = spark.createDataFrame([("L/shots_2024.csv", 1, 2024, 7, "BOS", None, "NYR", 0, 0.1)],
                                 "source_file string, shotID bigint, season int, game_id bigint, team string, "
                                 "homeTeamCode string, awayTeamCode string, goal int, xGoal double")
    against = {r.team: r.shots_against for r in shot_reports.team_season_shot_shares(feed).collect()}
    assert against == {"BOS": 0, "NYR": 1}


def test_window_of_no_games_is_empty(spark):
    games = [(1, 2023, 9, i, D(2023, 10, i), i, i != 3, 1, 0, 600) for i in range(1, 6)]
    appearances = spark.createDataFrame(games, "player_id bigint, season int, team_id int, game_id bigint, game_date date, "
                                               "game_no int, played boolean, goals int, assists int, toi_seconds int")
    episodes = spark.createDataFrame([("e", 1, 2023, 9, D(2023, 10, 3), D(2023, 10, 4))],
                                     "episode_id string, player_id bigint, season int, team_id int, "
                                     "first_missed_date date, return_game_date date")
    row = performance.pre_post_metrics(episodes, appearances, 0, 1).first()
    assert (row.pre_games, row.post_games) == (0, 1)


def _zip(path, header):
    # A made-up shot file.
    row = {"shotID": "1", "season": "2024", "game_id": "5", "team": " BOS", "shooterPlayerId": "7.0", "xCordAdjusted": "1.5",
           "yCordAdjusted": "", "shotType": "WRIST", "xGoal": "0.1", "goal": "0", "extra": "x"}
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("L/shots_2024.csv", ",".join(header) + "\n" + ",".join(row[c] for c in header) + "\n")
    path.write_bytes(data.getvalue())


def test_zip_scan_binds_by_name_and_fails_without_a_column(spark, tmp_path):
    names = [source for source, _, _ in shots.BOUND_COLUMNS]
    _zip(tmp_path / "a.zip", ["extra", *reversed(names)])
    row = shots.loaded_shots(shots.read_zipped_csv(spark, str(tmp_path))).first()
    assert (row.shot_id, row.team, row.shooter_id, row.y_cord_adjusted) == (1, " BOS", 7, None)
    _zip(tmp_path / "b.zip", names[1:])
    with pytest.raises(Exception, match="missing columns"):
        shots.read_zipped_csv(spark, str(tmp_path)).collect()
