"""Reference SQL (DuckDB) for the shot reports, used by the tests."""

from rinkspark.plans.sql_common import FEED_IN_SEASON, LOADED_SHOTS, SCHEDULE, with_

#: Volume, goals and xG per season and normalised shot type.
SHOT_TYPE_MIX_SQL = with_(LOADED_SHOTS) + """
SELECT season, upper(trim(shot_type)) AS shot_type, count(*) AS n_shots, sum(goal) AS goals,
       sum(goal) * 1.0 / count(*) AS goal_pct, avg(x_goal) AS mean_x_goal
FROM loaded GROUP BY 1, 2
"""

#: Ten-foot location grid per season.
SHOT_LOCATION_GRID_SQL = with_(LOADED_SHOTS) + """
SELECT season, CAST(floor(x_cord_adjusted / 10) AS INTEGER) AS x_bin, CAST(floor(y_cord_adjusted / 10) AS INTEGER) AS y_bin,
       count(*) AS n_shots, sum(goal) AS goals, avg(x_goal) AS mean_x_goal
FROM loaded GROUP BY 1, 2, 3
"""

#: Twenty attributed shooters with most attempts per season.
TOP_SHOOTERS_SQL = with_(LOADED_SHOTS) + """
SELECT season, rank, shooter_id, attempts, goals FROM (
  SELECT season, shooter_id, count(*) AS attempts, sum(goal) AS goals,
         CAST(row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, shooter_id) AS INTEGER) AS rank
  FROM loaded WHERE shooter_id IS NOT NULL AND shooter_id <> 0 GROUP BY season, shooter_id) WHERE rank <= 20
"""

#: xGF% per team-game.
TEAM_GAME_XG_SHARE_SQL = with_(LOADED_SHOTS) + """,
mart AS (SELECT season, game_id, team, CAST(round(sum(CAST(x_goal AS DECIMAL(20, 10))), 4) AS DOUBLE) AS x_goals
         FROM loaded GROUP BY 1, 2, 3)
SELECT a.season, a.game_id, a.team, a.x_goals AS xg_for,
       coalesce((SELECT sum(b.x_goals) FROM mart b WHERE b.season = a.season AND b.game_id = a.game_id
                 AND b.team <> a.team), 0.0) AS xg_against,
       CASE WHEN a.x_goals IS NOT NULL AND a.x_goals + coalesce((SELECT sum(b.x_goals) FROM mart b
                 WHERE b.season = a.season AND b.game_id = a.game_id AND b.team <> a.team), 0.0) <> 0
            THEN a.x_goals / (a.x_goals + coalesce((SELECT sum(b.x_goals) FROM mart b WHERE b.season = a.season
                 AND b.game_id = a.game_id AND b.team <> a.team), 0.0)) END AS xg_share
FROM mart a
"""

#: Per goalie and season: shots faced, goals and xG against.
GOALIE_SHOT_SUMMARY_SQL = with_(FEED_IN_SEASON) + """
SELECT season, CAST(goalieIdForShot AS BIGINT) AS goalie_id, count(*) AS attempts,
       count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) AS on_goal, sum(goal) AS goals_against,
       sum(xGoal) AS xg_against, sum(xGoal) - sum(goal) AS saved_above_expected
FROM feed WHERE goalieIdForShot IS NOT NULL GROUP BY 1, 2
"""

#: Exact repeats per shot file.
DUPLICATE_SHOT_REPORT_SQL = """
SELECT source_file, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shot_rows s WHERE s.source_file = r.source_file)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shot_rows s WHERE s.source_file = r.source_file)) AS n_repeated
FROM shot_rows r GROUP BY source_file
"""

#: Per-shot features.
SHOT_FEATURES_SQL = with_(FEED_IN_SEASON) + """,
d AS (SELECT DISTINCT * FROM feed)
SELECT source_file, shotID, sqrt((89 - xCordAdjusted) ^ 2 + yCordAdjusted ^ 2) AS distance,
       degrees(atan2(abs(yCordAdjusted), 89 - xCordAdjusted)) AS angle_deg,
       CAST(time - lag(time) OVER w AS INTEGER) AS gap_seconds,
       coalesce(time - lag(time) OVER w <= 3, FALSE) AS is_rebound,
       CAST(CASE WHEN team = homeTeamCode THEN homeTeamGoals - awayTeamGoals ELSE awayTeamGoals - homeTeamGoals END AS INTEGER) AS score_diff
FROM d WINDOW w AS (PARTITION BY source_file, game_id, team ORDER BY time, shotID)
"""

#: Team totals for and against per league and season.
TEAM_SEASON_SHOT_SHARES_SQL = with_(FEED_IN_SEASON) + """,
d AS (SELECT DISTINCT * FROM feed),
b AS (SELECT split_part(source_file, '/', 1) AS league_code, season, game_id, team,
             CASE WHEN team IS NOT DISTINCT FROM homeTeamCode THEN awayTeamCode
                  WHEN team IS NOT DISTINCT FROM awayTeamCode THEN homeTeamCode
                  WHEN homeTeamCode IS NULL THEN awayTeamCode WHEN awayTeamCode IS NULL THEN homeTeamCode END AS opp,
             homeTeamCode, awayTeamCode, goal, xGoal FROM d),
teams AS (SELECT DISTINCT league_code, season, t AS team FROM b, LATERAL (SELECT unnest([team, homeTeamCode, awayTeamCode]) AS t)
          WHERE t IS NOT NULL),
f AS (SELECT league_code, season, team, count(*) AS n, sum(goal) AS g, sum(xGoal) AS x FROM b GROUP BY 1, 2, 3),
a AS (SELECT league_code, season, opp AS team, count(*) AS n, sum(goal) AS g, sum(xGoal) AS x FROM b
      WHERE opp IS NOT NULL GROUP BY 1, 2, 3),
gm AS (SELECT league_code, season, t AS team, count(DISTINCT game_id) AS games
       FROM b, LATERAL (SELECT unnest([homeTeamCode, awayTeamCode]) AS t) WHERE t IS NOT NULL GROUP BY 1, 2, 3)
SELECT t.league_code, t.season, t.team, coalesce(gm.games, 0) AS games, coalesce(f.n, 0) AS shots_for,
       coalesce(a.n, 0) AS shots_against, coalesce(f.g, 0) AS goals_for, coalesce(a.g, 0) AS goals_against,
       coalesce(f.x, 0.0) AS xg_for, coalesce(a.x, 0.0) AS xg_against,
       CASE WHEN coalesce(f.x, 0.0) + coalesce(a.x, 0.0) <> 0 THEN coalesce(f.x, 0.0) / (coalesce(f.x, 0.0) + coalesce(a.x, 0.0)) END AS xg_share,
       CASE WHEN coalesce(f.n, 0) + coalesce(a.n, 0) <> 0 THEN coalesce(f.n, 0) * 1.0 / (coalesce(f.n, 0) + coalesce(a.n, 0)) END AS shot_share
FROM teams t LEFT JOIN f USING (league_code, season, team) LEFT JOIN a USING (league_code, season, team)
LEFT JOIN gm USING (league_code, season, team)
"""

#: Shots with their game's date, type and numeric team id.
CLEAN_KEY_CONFORM_SQL = with_(SCHEDULE, LOADED_SHOTS) + """
SELECT l.shot_id, l.season, l.game_id, l.team, l.source_file, s.game_date, s.game_type,
       CASE WHEN l.team = s.home_abbrev THEN s.home_team_id WHEN l.team = s.away_abbrev THEN s.away_team_id END AS team_id
FROM loaded l LEFT JOIN sched s ON s.game_id = l.game_id AND s.season // 10000 = l.season
"""

#: Clean shot table.
SHOT_CLEAN_SQL = with_(LOADED_SHOTS) + """
SELECT DISTINCT source_file, shot_id, season, game_id, team, shooter_id, x_cord_adjusted, y_cord_adjusted,
       upper(trim(shot_type)) AS shot_type, x_goal, goal
FROM loaded
"""

#: Calibration of the feed's xG in ten bins.
VENDOR_XG_CALIBRATION_SQL = with_(LOADED_SHOTS) + """
SELECT season, CAST(least(floor(x_goal * 10), 9) AS INTEGER) AS bin, count(*) AS n_shots,
       avg(x_goal) AS mean_x_goal, avg(goal) AS goal_rate
FROM loaded WHERE x_goal IS NOT NULL GROUP BY 1, 2
"""

#: Log loss, goal rate and ROC area (ties half) of the feed's xG per season.
VENDOR_XG_EVALUATION_SQL = with_(LOADED_SHOTS) + """,
r AS (SELECT * FROM loaded WHERE x_goal IS NOT NULL AND x_goal > 0 AND x_goal < 1),
ranked AS (SELECT season, goal, rank() OVER (PARTITION BY season ORDER BY x_goal) AS lo,
                  count(*) OVER (PARTITION BY season, x_goal) AS ties FROM r),
auc AS (SELECT season, sum(CASE WHEN goal = 1 THEN lo + (ties - 1) / 2.0 END) AS rs,
               count(*) FILTER (WHERE goal = 1) AS p, count(*) FILTER (WHERE goal = 0) AS n FROM ranked GROUP BY season)
SELECT r.season, count(*) AS n_shots, avg(goal) AS goal_rate,
       avg(-(goal * ln(x_goal) + (1 - goal) * ln(1 - x_goal))) AS log_loss,
       any_value(CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rs - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END) AS auc
FROM r JOIN auc a USING (season) GROUP BY r.season
"""

#: Spells of a team's shots with at most 30 seconds from each to the next.
PRESSURE_SPELLS_SQL = with_(FEED_IN_SEASON) + """,
s AS (SELECT DISTINCT ON (source_file, shotID) * FROM feed WHERE period IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, time - lag(time) OVER w > 30 AS apart, row_number() OVER w AS k FROM s
      WINDOW w AS (PARTITION BY game_id, team, period ORDER BY time, source_file, shotID)),
n AS (SELECT *, count(*) FILTER (WHERE apart OR k = 1) OVER (PARTITION BY game_id, team, period ORDER BY k) AS spell FROM g)
SELECT game_id, team, period, min(time) AS start_time, max(time) AS end_time, count(*) AS n_shots,
       CAST(sum(goal) AS BIGINT) AS goals, coalesce(sum(xGoal), 0) AS x_goals
FROM n GROUP BY game_id, team, period, spell
"""
