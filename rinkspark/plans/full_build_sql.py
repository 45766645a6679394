"""Reference SQL (DuckDB) for the full build, used by the tests."""

from rinkspark.plans import absences_sql, ingest_sql, injuries_sql, shot_reports_sql

_TABLES = {
    "raw.schedule": ingest_sql.SCHEDULE_SQL,
    "raw.shots": ingest_sql.LOADED_SHOTS_SQL,
    "raw.missed_games": ingest_sql.LABEL_CSV_INGEST_SQL,
    "raw.injury_snapshots": injuries_sql.INJURY_SNAPSHOTS_SQL,
    "clean.shots": shot_reports_sql.SHOT_CLEAN_SQL,
    "clean.game_log": absences_sql.CLEAN_LOG_SQL,
    "clean.appearances": absences_sql.PLAYER_APPEARANCES_SQL,
    "mart.shots_per_game": ingest_sql.SHOTS_PER_GAME_SQL,
    "mart.absence_episodes": absences_sql.ABSENCE_EPISODES_SQL,
    "mart.injury_episodes": injuries_sql.SNAPSHOT_EPISODES_SQL,
    "mart.absence_vs_labels": absences_sql.ABSENCE_RECONCILE_SQL,
}

#: Rows of every table after a full build.
WAREHOUSE_FULL_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in _TABLES.items())
