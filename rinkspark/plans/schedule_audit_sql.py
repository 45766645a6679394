"""Reference SQL (DuckDB) for the schedule audits, used by the tests."""

from rinkspark.plans.sql_common import CLEAN_LOG, KEYED_SHOTS, LISTINGS, LOADED_SHOTS, SCHEDULE, with_

#: Listing history per game.
SCHEDULE_STATE_CHANGES_SQL = with_(LISTINGS) + """,
o AS (SELECT *, lag(start_text) OVER (PARTITION BY game_id ORDER BY landed_at, file_name, day_pos, game_pos) AS prev_start,
             row_number() OVER (PARTITION BY game_id ORDER BY landed_at, file_name, day_pos, game_pos) AS k
      FROM listings)
SELECT game_id, count(*) AS n_listings, count(DISTINCT game_date) AS n_dates,
       first(game_state ORDER BY landed_at, file_name, day_pos, game_pos) AS first_state,
       last(game_state ORDER BY landed_at, file_name, day_pos, game_pos) AS last_state,
       bool_or(game_state = 'PPD') AS ever_postponed,
       count(*) FILTER (WHERE k > 1 AND start_text IS DISTINCT FROM prev_start) AS start_changes
FROM o GROUP BY game_id
"""

#: Documents per league and calendar week of 2023 and 2024.
SCHEDULE_WEEK_COVERAGE_SQL = """
WITH s AS (SELECT unnest([2023, 2024]) AS season),
f AS (SELECT season, make_date(season, 10, 1) + CAST((8 - isodow(make_date(season, 10, 1))) % 7 AS INTEGER) AS m0,
             make_date(season + 1, 4, 30) AS m1 FROM s),
w AS (SELECT DISTINCT CAST(unnest(generate_series(CAST(m0 AS TIMESTAMP), CAST(m1 AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start FROM f),
l AS (SELECT DISTINCT league_code FROM schedule_docs),
d AS (SELECT league_code, CAST(regexp_extract(file_name, 'week=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS week_start,
             json_valid(body) AND json_type(body) = 'OBJECT' AS ok, landed_at FROM schedule_docs)
SELECT l.league_code, w.week_start, count(d.league_code) AS n_docs, count(*) FILTER (WHERE d.ok) AS n_parsable,
       max(d.landed_at) AS last_landed_at
FROM l CROSS JOIN w LEFT JOIN d ON d.league_code = l.league_code AND d.week_start = w.week_start
GROUP BY 1, 2
"""

#: Finished games without shots and shot games missing from the schedule.
SCHEDULE_SHOT_COVERAGE_SQL = with_(SCHEDULE, LOADED_SHOTS) + """,
g AS (SELECT DISTINCT game_id FROM sched WHERE game_type IN (2, 3) AND game_state IN ('OFF', 'FINAL')),
n AS (SELECT game_id, count(*) AS c FROM loaded GROUP BY 1),
k AS (SELECT game_id FROM g UNION SELECT game_id FROM n)
SELECT k.game_id, g.game_id IS NOT NULL AS in_schedule, coalesce(n.c, 0) AS n_shot_rows
FROM k LEFT JOIN g USING (game_id) LEFT JOIN n USING (game_id)
WHERE g.game_id IS NULL OR coalesce(n.c, 0) = 0
"""

#: Final scores from the last finished listing.
GAME_RESULTS_SQL = with_(LISTINGS) + """,
f AS (SELECT * FROM listings WHERE raw_state IN ('OFF', 'FINAL') AND home_score IS NOT NULL AND away_score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, file_name DESC, day_pos DESC, game_pos DESC) = 1)
SELECT game_id, season, game_type, home_team_id, away_team_id, home_score, away_score,
       CASE WHEN home_score > away_score THEN home_team_id WHEN away_score > home_score THEN away_team_id END AS winner_team_id
FROM f
"""

#: Goals per team and finished game by final score, shots and game logs.
GOAL_SOURCE_CHECK_SQL = with_(SCHEDULE, LOADED_SHOTS, KEYED_SHOTS, CLEAN_LOG) + """,
f AS (SELECT * FROM listings WHERE raw_state IN ('OFF', 'FINAL') AND home_score IS NOT NULL AND away_score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, file_name DESC, day_pos DESC, game_pos DESC) = 1),
t AS (SELECT game_id, home_team_id AS team_id, away_team_id AS other_id, home_score AS score_goals FROM f
      UNION ALL SELECT game_id, away_team_id, home_team_id, away_score FROM f),
k AS (SELECT DISTINCT source_file, shot_id, game_id, team_id, goal FROM keyed),
s AS (SELECT game_id, team_id, CAST(sum(goal) AS BIGINT) AS goals FROM k GROUP BY 1, 2),
l AS (SELECT game_id, team_id, CAST(sum(goals) AS BIGINT) AS goals FROM clean GROUP BY 1, 2),
r AS (SELECT t.game_id, t.team_id, t.score_goals, CASE WHEN a.goals IS NOT NULL THEN a.goals WHEN b.goals IS NOT NULL THEN 0 END AS shot_goals,
             l.goals AS log_goals
      FROM t LEFT JOIN s a ON a.game_id = t.game_id AND a.team_id = t.team_id
             LEFT JOIN s b ON b.game_id = t.game_id AND b.team_id = t.other_id
             LEFT JOIN l ON l.game_id = t.game_id AND l.team_id = t.team_id)
SELECT *, CASE WHEN shot_goals IS NULL AND log_goals IS NULL THEN NULL
               ELSE coalesce(shot_goals, score_goals) = score_goals AND coalesce(log_goals, score_goals) = score_goals END AS agree
FROM r
"""

#: Player-games whose statistics changed between first and latest fetch.
GAME_LOG_CORRECTIONS_SQL = """
WITH f AS (SELECT * FROM game_logs QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY fetched_at) = 1),
l AS (SELECT * FROM game_logs QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY fetched_at DESC) = 1)
SELECT f.player_id, f.game_id, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       f.goals AS first_goals, l.goals AS last_goals, f.toi_seconds AS first_toi, l.toi_seconds AS last_toi
FROM f JOIN l USING (player_id, game_id)
WHERE f.goals IS DISTINCT FROM l.goals OR f.assists IS DISTINCT FROM l.assists OR f.shots IS DISTINCT FROM l.shots
   OR f.toi_seconds IS DISTINCT FROM l.toi_seconds
"""

#: Defaults needed and required fields missing per landed document.
SCHEDULE_FIELD_RULES_SQL = with_(LISTINGS) + """,
r AS (SELECT l.file_name, json_extract_string(g.g, '$.gameDate') IS NULL AS no_date, l.* EXCLUDE (file_name),
             l.game_id IS NULL OR l.season IS NULL OR l.game_type IS NULL OR l.game_date IS NULL OR l.start_text IS NULL
             OR l.home_team_id IS NULL OR l.home_abbrev IS NULL OR l.away_team_id IS NULL OR l.away_abbrev IS NULL AS lacking
      FROM listings l JOIN games g USING (file_name, day_pos, game_pos)),
c AS (SELECT file_name, count(*) AS n_games, count(*) FILTER (WHERE no_date AND game_date IS NOT NULL) AS dates_defaulted,
             count(*) FILTER (WHERE raw_state IS NULL) AS states_defaulted, count(*) FILTER (WHERE lacking) AS n_missing
      FROM r GROUP BY file_name),
d AS (SELECT file_name, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsable FROM schedule_docs)
SELECT file_name, parsable, coalesce(n_games, 0) AS n_games, coalesce(dates_defaulted, 0) AS dates_defaulted,
       coalesce(states_defaulted, 0) AS states_defaulted, coalesce(n_missing, 0) AS n_missing,
       parsable AND coalesce(n_missing, 0) = 0 AS accepted
FROM d LEFT JOIN c USING (file_name)
"""
