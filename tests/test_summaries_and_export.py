"""Stored shooter summaries against exact counts, and the shot export against the clean shots."""

import datetime as dt
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from rinkspark import jobs
from rinkspark.plans import export, ingest, shooter_summaries, shot_reports
from rinkspark.plans.context import StudyInputs
from rinkspark.session import new_run_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shooters_of_every_span(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ctx = StudyInputs(spark, tables)
    keyed = shot_reports.clean_key_conform(ctx.loaded_shots, ctx.schedule, "shooter_id")
    months: dict[int, dict[dt.date, set]] = {}
    for row in keyed.where("team_id IS NOT NULL AND game_date IS NOT NULL").collect():
        shooters = months.setdefault(row.team_id, {}).setdefault(row.game_date.replace(day=1), set())
        shooters.update({row.shooter_id} - {None, 0})
    exact = {(team, first, last): len(set().union(*(s for month, s in by_month.items() if first <= month <= last)))
             for team, by_month in months.items() for first, last in combinations_with_replacement(sorted(by_month), 2)}
    found = {(r.team_id, r.from_month, r.to_month): r.n_shooters
             for r in jobs.approx_shooters_any_period(spark, tables).collect()}
    assert exact and found.keys() == exact.keys()
    assert all(abs(found[span] - n) <= 0.05 * n for span, n in exact.items())


def test_summaries_grow_by_loads(spark):
    wh = ingest.open_warehouse(spark, new_run_dir(spark, "summaries"))
    day = dt.date(2024, 1, 5)
    shots = lambda *rows: spark.createDataFrame(list(rows), "team_id int, game_date date, shooter_id long")
    shooter_summaries.add_shots(wh, shots((1, day, 7), (1, day, 0), (2, day, None), (None, day, 7), (1, None, 7)))
    for _ in range(2):
        shooter_summaries.add_shots(wh, shots((1, day, 8), (1, dt.date(2024, 3, 1), 7)))
    daily = wh.read(shooter_summaries.DAILY_SHOOTERS)
    assert daily.count() == 3
    count = lambda first, last: {r.team_id: r.n_shooters for r in shooter_summaries.shooters_between(daily, first, last).collect()}
    assert count(day, dt.date(2024, 12, 31)) == {1: 2, 2: 0}
    assert count(dt.date(2024, 2, 1), dt.date(2024, 3, 1)) == {1: 1}


def test_export_keeps_shots_and_areas_together(spark, data_root):
    tables, folder = f"{data_root}/sf0.01", new_run_dir(spark, "export")
    catalogue = jobs.shot_archive_export(spark, tables, folder, shots_per_file=100).collect()
    clean = shot_reports.shot_clean(jobs._loaded(spark, tables))
    shared = [c for c in shot_reports.CLEAN_SHOT_COLUMNS]
    exported = spark.read.parquet(folder)
    assert exported.select(shared).exceptAll(clean.select(shared)).isEmpty() and exported.count() == clean.count()
    assert sum(r.n_shots for r in catalogue) == clean.count() and max(r.n_shots for r in catalogue) <= 100
    month, _ = Counter(r.month for r in catalogue if r.month).most_common(1)[0]
    files = [r for r in catalogue if r.month == month]
    # A twenty by twenty foot area in front of the goal.
    wanted = [r for r in files if r.least_x <= 85 and r.greatest_x >= 65 and r.least_y <= 10 and r.greatest_y >= -10]
    assert 0 < len(wanted) <= len(files) / 2


def test_export_without_shots(spark):
    empty = spark.createDataFrame([], "shot_id long, game_date date, x_cord_adjusted double, y_cord_adjusted double")
    assert export.export_shots(empty, new_run_dir(spark, "export")).count() == 0
