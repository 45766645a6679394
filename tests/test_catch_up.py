"""Catching up must end with the tables of a load of everything, and list exactly the rows that differ."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rinkspark import jobs
from rinkspark.operators.changes import changed_rows
from rinkspark.plans import catch_up, ingest
from rinkspark.session import new_run_dir

WHOLE_LOADS = {"raw.schedule": jobs.schedule_ingest, "clean.game_log": jobs.game_log_ingest,
               "mart.shots_per_game": jobs.warehouse_refresh, "mart.absence_episodes": jobs.absence_study,
               "mart.injury_episodes": jobs.snapshot_episodes}


def _by_key(df, name):
    columns = sorted(c for c in df.columns if name != "raw.schedule" or c != "fetched_at")
    keys = catch_up.TABLE_KEYS[name]
    return {"|".join(str(row[k]) for k in keys): {c: row[c] for c in columns if c not in keys} for row in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catch_up_equals_whole_loads(spark, data_root, folder):
    tables, earlier = f"{data_root}/{folder}", new_run_dir(spark, "landed-earlier")
    cut = dt.datetime(2025, 2, 1)
    for name, column in {**catch_up.LANDING_TIMES, "team_rosters": None}.items():
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        (rows.where(F.col(column) < F.lit(cut)) if column else rows).write.parquet(f"{earlier}/{name}.parquet")
    root = new_run_dir(spark, "caught-up")
    listed = {(r.table_name, r.row_key): (r.change, r.changed_columns)
              for r in jobs.warehouse_catch_up(spark, tables, root, cut).collect()}
    wh, expected = ingest.open_warehouse(spark, root), {}
    for name, load in WHOLE_LOADS.items():
        before, after = _by_key(load(spark, earlier), name), _by_key(load(spark, tables), name)
        assert _by_key(wh.read(name), name) == after
        for key in before.keys() | after.keys():
            if key not in before or key not in after:
                expected[name, key] = ("removed" if key in before else "added", None)
            elif before[key] != after[key]:
                expected[name, key] = ("changed", ",".join(c for c in after[key] if after[key][c] != before[key][c]))
    assert expected and listed == expected
    owners = {name: wh.bucket_owners(name) for name in WHOLE_LOADS}
    assert jobs.warehouse_catch_up(spark, tables, root).isEmpty()
    assert {name: wh.bucket_owners(name) for name in WHOLE_LOADS} == owners


def test_publish_leaves_equal_buckets_alone(spark):
    wh = ingest.open_warehouse(spark, new_run_dir(spark, "publish"))
    rows = lambda *values: spark.createDataFrame(list(values), "id int, value string")
    put = lambda df: catch_up.publish(wh, "mart.notes", df, ["id"], F.col("id") % 10)
    put(rows((1, "a"), (2, None), (3, "c"), (13, "d")))
    first = wh.bucket_owners("mart.notes")
    put(rows((1, "a"), (2, None), (3, "e")))
    second = wh.bucket_owners("mart.notes")
    assert {b for b in first if first[b] != second[b]} == {3}
    assert sorted(map(tuple, wh.read("mart.notes").collect())) == [(1, "a"), (2, None), (3, "e")]
    put(rows())
    assert wh.read("mart.notes").columns == ["id", "value"] and wh.read("mart.notes").isEmpty()
    put(rows((4, "f")))
    assert [tuple(r) for r in wh.read("mart.notes").collect()] == [(4, "f")]


def test_changed_rows(spark):
    state = lambda *values: spark.createDataFrame(list(values), "id int, b string, a double, seen int")
    old = state((1, "x", 1.0, 1), (2, None, None, 1), (3, "x", 1.0, 1), (None, "x", 1.0, 1), (5, "x", 1.0, 1))
    new = state((1, "x", 1.0, 2), (2, None, None, 1), (3, None, 2.0, 1), (None, "y", 1.0, 1), (6, None, None, None))
    found = {(r.id, r.change, r.changed_columns) for r in changed_rows(old, new, ["id"], ("seen",)).collect()}
    assert found == {(3, "changed", "a,b"), (None, "changed", "b"), (5, "removed", None), (6, "added", None)}
