"""Physical-plan checks: filters reach the scan, no Cartesian products,
no row-at-a-time Python in the core jobs."""

import pytest

from rinkspark import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["warehouse_refresh", "shot_type_mix", "team_schedule", "player_appearances",
                                  "absence_study", "matched_controls", "performance_metrics", "rate_per_60",
                                  "team_season_shot_shares", "schedule_week_coverage", "snapshot_episodes"])
def test_no_cartesian_or_python_rows(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_season_filter_is_pushed_to_the_scan(spark, data_root):
    df = jobs._loaded(spark, f"{data_root}/sf0.001").filter("season = 2024").select("game_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2024)]" in plan
    assert "ReadSchema: struct<season:int,game_id:bigint,source_file:string>" in plan
