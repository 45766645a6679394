"""Streaming jobs fed in several micro-batches, stopped and restarted from
their checkpoint, must end with the batch jobs' tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rinkspark import jobs
from rinkspark.plans import ingest, spells
from rinkspark.session import new_run_dir
from rinkspark.streaming import jobs as sj


def _feed_in_two_runs(spark, tables, name, order, run, wh, ckpt):
    src = new_run_dir(spark, f"stream-src-{name}")
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    ranked = df.withColumn("_b", F.ntile(4).over(Window.orderBy(*order)))
    for part in (1, 2):
        ranked.filter(F.col("_b") == part).drop("_b").write.mode("append").parquet(src)
    run(sj.file_stream(spark, src, max_files_per_trigger=1), wh, ckpt)
    for part in (3, 4):
        ranked.filter(F.col("_b") == part).drop("_b").write.mode("append").parquet(src)
    run(sj.file_stream(spark, src, max_files_per_trigger=1), wh, ckpt)
    # A rerun with nothing new changes nothing.
    run(sj.file_stream(spark, src, max_files_per_trigger=1), wh, ckpt)


def _same(a, b, cols):
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == sorted(map(tuple, b.select(*cols).collect()), key=str)


@pytest.fixture
def wh(spark):
    root = new_run_dir(spark, "stream-wh")
    return ingest.open_warehouse(spark, root)


def test_schedule_stream(spark, data_root, wh):
    tables = f"{data_root}/odd"
    _feed_in_two_runs(spark, tables, "schedule_docs", ["landed_at", "file_name"], sj.run_schedule_stream, wh,
                      f"{wh.root}/_ckpt")
    cols = [c for c in wh.read("raw.schedule").columns if c != "fetched_at"]
    _same(wh.read("raw.schedule"), ingest.schedule_rows(spark.read.parquet(f"{tables}/schedule_docs.parquet")), cols)


def test_shot_stream(spark, data_root, wh):
    tables = f"{data_root}/sf0.001"
    _feed_in_two_runs(spark, tables, "shot_rows", ["shotID", "source_file"], sj.run_shot_stream, wh, f"{wh.root}/_ckpt")
    batch = ingest.shots_per_game(jobs._loaded(spark, tables))
    _same(wh.read("mart.shots_per_game"), batch, batch.columns)


def test_game_log_stream_out_of_order(spark, data_root, wh):
    tables = f"{data_root}/odd"
    # Newest fetches first, so older lines arrive after newer ones.
    _feed_in_two_runs(spark, tables, "game_logs", [F.col("fetched_at").desc(), "player_id", "game_id"],
                      sj.run_game_log_stream, wh, f"{wh.root}/_ckpt")
    batch = jobs.game_log_ingest(spark, tables)
    _same(wh.read("clean.game_log"), batch, batch.columns)


def test_injury_page_stream(spark, data_root, wh):
    tables = f"{data_root}/sf0.001"
    _feed_in_two_runs(spark, tables, "injury_pages", ["captured_at"], sj.run_page_stream, wh, f"{wh.root}/_ckpt")
    batch = jobs.snapshot_episodes(spark, tables)
    _same(wh.read("mart.injury_episodes"), batch, batch.columns)


def test_late_shots_join_spells(spark, wh):
    """Made-up shots of one period: the second load fills the gap between two spells, and comes twice."""
    shot = lambda number, time: (number, 2024, 2024020001, "NJD", 1, time, 0, 0.1, "L/shots_2024.csv")
    feed = lambda *rows: spark.createDataFrame(
        [shot(*r) for r in rows], "shotID long, season int, game_id long, team string, period int, time int, goal int, xGoal double, source_file string")
    found = lambda: sorted((r.start_time, r.end_time, r.n_shots) for r in wh.read(spells.SPELLS).collect())
    spells.add_shots(wh, feed((1, 100), (2, 150), (3, 400)), 0)
    assert found() == [(100, 100, 1), (150, 150, 1), (400, 400, 1)]
    for _ in range(2):
        spells.add_shots(wh, feed((4, 125), (5, 600), (1, 100)), 1)
        assert found() == [(100, 150, 3), (400, 400, 1), (600, 600, 1)]
        assert [r.shotID for r in wh.read(spells.LATE_SHOTS).collect()] == [4]


def test_spell_stream_in_reverse_order(spark, data_root, wh):
    tables = f"{data_root}/sf0.001"
    _feed_in_two_runs(spark, tables, "shot_rows", [F.col("time").desc(), "shotID", "source_file"], sj.run_spell_stream, wh,
                      f"{wh.root}/_ckpt")
    batch = spells.spells(spells.with_spell(spells.timed_shots(spark.read.parquet(f"{tables}/shot_rows.parquet"))))
    _same(wh.read(spells.SPELLS), batch, batch.columns)
    assert wh.read(spells.LATE_SHOTS).count() > 0
