"""Reference SQL (DuckDB) for the warehouse jobs, used by the tests."""

from rinkspark.plans.sql_common import LOADED_SHOTS, SCHEDULE, with_

#: Team-game shot mart after a full refresh.
SHOTS_PER_GAME_SQL = with_(LOADED_SHOTS) + """
SELECT season, game_id, team, count(*) AS shots,
       CAST(round(sum(CAST(x_goal AS DECIMAL(20, 10))), 4) AS DOUBLE) AS x_goals,
       CAST(sum(goal) AS BIGINT) AS goals
FROM loaded GROUP BY season, game_id, team
"""

#: Leaderboard of mean shots per team-game in the latest season.
LEADERBOARD_SQL = with_(LOADED_SHOTS) + """,
mart AS (SELECT season, game_id, team, count(*) AS shots FROM loaded GROUP BY 1, 2, 3)
SELECT team, avg(shots) AS shots_per_game FROM mart
WHERE season = (SELECT max(season) FROM mart)
GROUP BY team ORDER BY shots_per_game DESC, team
"""

#: Rows loaded and quarantined per shot file.
LOAD_COUNTS_SQL = r"""
SELECT source_file, CAST(regexp_extract(source_file, '(\d{4})[^/\d]*$', 1) AS INTEGER) AS season,
       CAST(count(*) FILTER (WHERE season = CAST(regexp_extract(source_file, '(\d{4})[^/\d]*$', 1) AS INTEGER)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE season IS DISTINCT FROM CAST(regexp_extract(source_file, '(\d{4})[^/\d]*$', 1) AS INTEGER)) AS BIGINT) AS rows_quarantined
FROM shot_rows GROUP BY source_file
"""

#: Loaded shot table (without the load clock).
LOADED_SHOTS_SQL = with_(LOADED_SHOTS) + "SELECT * FROM loaded"

#: Raw schedule after upserting every document (without the load clock).
SCHEDULE_SQL = with_(SCHEDULE) + """
SELECT game_id, season, game_type, game_date, start_utc, home_team_id, home_abbrev, away_team_id,
       away_abbrev, game_state FROM sched
"""

#: Row totals per table and season of a refreshed warehouse.
WAREHOUSE_AUDIT_SQL = with_(SCHEDULE, LOADED_SHOTS) + """
SELECT 'raw.schedule' AS table_name, season, count(*) AS n_rows FROM sched GROUP BY season
UNION ALL SELECT 'raw.shots', CAST(season AS BIGINT), count(*) FROM loaded GROUP BY season
UNION ALL SELECT 'mart.shots_per_game', CAST(season AS BIGINT), count(*)
          FROM (SELECT DISTINCT season, game_id, team FROM loaded) GROUP BY season
"""

#: Requested week starts for every season of the shot feed.
SEASON_WEEK_CALENDAR_SQL = """
WITH s AS (SELECT DISTINCT season FROM shot_rows WHERE season IS NOT NULL),
b AS (SELECT season, make_date(season, 10, 1) AS d0, make_date(season + 1, 4, 30) AS d1 FROM s),
f AS (SELECT season, d0 + CAST((8 - isodow(d0)) % 7 AS INTEGER) AS first_monday, d1 FROM b)
SELECT season, CAST(w AS DATE) AS week_start, strftime(w, '%Y-%m-%d') AS week_text
FROM f, LATERAL (SELECT unnest(generate_series(CAST(first_monday AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 7 DAY)) AS w)
"""

#: Labels as published, snake_case.
LABEL_CSV_INGEST_SQL = """
SELECT PlayerId AS player_id, PlayerName AS player_name, Season AS season, TeamAbbrev AS team_abbrev,
       GamesMissed AS games_missed, InjuryType AS injury_type, Source AS source
FROM missed_game_labels
"""
