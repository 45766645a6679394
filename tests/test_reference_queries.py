"""Every deterministic job against its DuckDB reference query, on the
smallest tables and on the small copy with nulls, repeats and repeated keys."""

import pytest

import oracle
from rinkspark import jobs, streaming
from rinkspark.plans import (absences_sql, full_build_sql, ingest_sql, injuries_sql, performance_sql,
                             schedule_audit_sql, shot_reports_sql)

CASES = {
    "warehouse_full_build": full_build_sql.WAREHOUSE_FULL_BUILD_SQL,
    "warehouse_refresh": ingest_sql.SHOTS_PER_GAME_SQL,
    "shot_leaderboard_report": ingest_sql.LEADERBOARD_SQL,
    "load_counts": ingest_sql.LOAD_COUNTS_SQL,
    "shot_season_load": ingest_sql.LOADED_SHOTS_SQL,
    "schedule_ingest": ingest_sql.SCHEDULE_SQL,
    "warehouse_audit": ingest_sql.WAREHOUSE_AUDIT_SQL,
    "season_week_calendar": ingest_sql.SEASON_WEEK_CALENDAR_SQL,
    "label_csv_ingest": ingest_sql.LABEL_CSV_INGEST_SQL,
    "game_log_ingest": absences_sql.CLEAN_LOG_SQL,
    "roster_skaters": absences_sql.ROSTER_SKATERS_SQL,
    "team_schedule": absences_sql.TEAM_SCHEDULE_SQL,
    "roster_stints": absences_sql.ROSTER_STINTS_SQL,
    "player_appearances": absences_sql.PLAYER_APPEARANCES_SQL,
    "absence_study": absences_sql.ABSENCE_EPISODES_SQL,
    "absence_reconcile": absences_sql.ABSENCE_RECONCILE_SQL,
    "proxy_correlation": absences_sql.PROXY_CORRELATION_SQL,
    "threshold_sweep": absences_sql.THRESHOLD_SWEEP_SQL,
    "absence_validation": absences_sql.THRESHOLD_SWEEP_SQL,
    "coverage_checks": absences_sql.COVERAGE_CHECKS_SQL,
    "player_availability": absences_sql.PLAYER_AVAILABILITY_SQL,
    "rate_per_60": performance_sql.RATE_PER_60_SQL,
    "performance_metrics": performance_sql.PERFORMANCE_METRICS_SQL,
    "scoring_leaders": performance_sql.SCORING_LEADERS_SQL,
    "player_season_totals": performance_sql.PLAYER_SEASON_TOTALS_SQL,
    "season_scoring_rollup": performance_sql.SEASON_SCORING_ROLLUP_SQL,
    "rolling_rates": performance_sql.ROLLING_RATES_SQL,
    "pre_post_metrics": performance_sql.PRE_POST_METRICS_SQL,
    "recovery_curve": performance_sql.RECOVERY_CURVE_SQL,
    "with_without_player": performance_sql.WITH_WITHOUT_PLAYER_SQL,
    "age_curves": performance_sql.AGE_CURVES_SQL,
    "shot_type_mix": shot_reports_sql.SHOT_TYPE_MIX_SQL,
    "shot_location_grid": shot_reports_sql.SHOT_LOCATION_GRID_SQL,
    "top_shooters": shot_reports_sql.TOP_SHOOTERS_SQL,
    "team_game_xg_share": shot_reports_sql.TEAM_GAME_XG_SHARE_SQL,
    "goalie_shot_summary": shot_reports_sql.GOALIE_SHOT_SUMMARY_SQL,
    "duplicate_shot_report": shot_reports_sql.DUPLICATE_SHOT_REPORT_SQL,
    "shot_features": shot_reports_sql.SHOT_FEATURES_SQL,
    "team_season_shot_shares": shot_reports_sql.TEAM_SEASON_SHOT_SHARES_SQL,
    "clean_key_conform": shot_reports_sql.CLEAN_KEY_CONFORM_SQL,
    "shot_clean": shot_reports_sql.SHOT_CLEAN_SQL,
    "vendor_xg_calibration": shot_reports_sql.VENDOR_XG_CALIBRATION_SQL,
    "vendor_xg_evaluation": shot_reports_sql.VENDOR_XG_EVALUATION_SQL,
    "schedule_state_changes": schedule_audit_sql.SCHEDULE_STATE_CHANGES_SQL,
    "schedule_field_rules": schedule_audit_sql.SCHEDULE_FIELD_RULES_SQL,
    "schedule_week_coverage": schedule_audit_sql.SCHEDULE_WEEK_COVERAGE_SQL,
    "schedule_shot_coverage": schedule_audit_sql.SCHEDULE_SHOT_COVERAGE_SQL,
    "game_results": schedule_audit_sql.GAME_RESULTS_SQL,
    "goal_source_check": schedule_audit_sql.GOAL_SOURCE_CHECK_SQL,
    "game_log_corrections": schedule_audit_sql.GAME_LOG_CORRECTIONS_SQL,
    "injury_snapshots": injuries_sql.INJURY_SNAPSHOTS_SQL,
    "snapshot_episodes": injuries_sql.SNAPSHOT_EPISODES_SQL,
    "injury_report_ingest": injuries_sql.SNAPSHOT_EPISODES_SQL,
    "label_player_match": injuries_sql.LABEL_PLAYER_MATCH_SQL,
    "matched_controls": injuries_sql.MATCHED_CONTROLS_SQL,
    "matched_controls_summary": injuries_sql.MATCHED_CONTROLS_SUMMARY_SQL,
    "shot_stream_mart": ingest_sql.SHOTS_PER_GAME_SQL,
    "pressure_spells_stream": shot_reports_sql.PRESSURE_SPELLS_SQL,
    "game_log_stream_clean": absences_sql.CLEAN_LOG_SQL,
    "injury_page_stream_episodes": injuries_sql.SNAPSHOT_EPISODES_SQL,
    "schedule_stream_upsert": ingest_sql.SCHEDULE_SQL,
}

#: Jobs stamping their own load clock; that column is not compared.
CLOCKED = {"shot_season_load", "schedule_ingest", "schedule_stream_upsert"}


def _job(name):
    return getattr(streaming, name) if name in streaming.__all__ else getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = _job(name)(spark, tables)
    cols = [c for c in df.columns if not (name in CLOCKED and c == "fetched_at")]
    oracle.compare(df, oracle.duck(tables), CASES[name], cols)
