"""Reference SQL (DuckDB) for the scoring-rate jobs, used by the tests."""

from rinkspark.plans.sql_common import APPEARANCES, CLEAN_LOG, KEYED_SHOTS, LOADED_SHOTS, with_

#: Rates per 60 per player-game.
RATE_PER_60_SQL = with_(CLEAN_LOG) + """
SELECT player_id, game_id, toi_seconds,
       CASE WHEN toi_seconds > 0 THEN goals * 3600.0 / toi_seconds END AS goals_per_60,
       CASE WHEN toi_seconds > 0 THEN (goals + assists) * 3600.0 / toi_seconds END AS points_per_60,
       CASE WHEN toi_seconds > 0 THEN shots * 3600.0 / toi_seconds END AS shots_per_60
FROM clean
"""

_METRICS = CLEAN_LOG + "," + LOADED_SHOTS + """,
ixg AS (
  SELECT c.player_id, c.season, sum(s.x_goal) AS ixg
  FROM clean c JOIN loaded s ON s.shooter_id = c.player_id AND s.game_id = c.game_id
  WHERE s.shooter_id <> 0 GROUP BY 1, 2
),
metrics AS (
  SELECT c.player_id, c.season, count(*) AS games, CAST(sum(goals + assists) AS BIGINT) AS points,
         CAST(sum(toi_seconds) AS BIGINT) AS toi_total, coalesce(any_value(i.ixg), 0.0) AS ixg,
         CASE WHEN sum(toi_seconds) > 0 THEN sum(goals + assists) * 3600.0 / sum(toi_seconds) END AS points_per_60,
         CASE WHEN sum(toi_seconds) > 0 THEN coalesce(any_value(i.ixg), 0.0) * 3600.0 / sum(toi_seconds) END AS ixg_per_60
  FROM clean c LEFT JOIN ixg i USING (player_id, season) GROUP BY c.player_id, c.season
)"""

#: Points and individual xG per 60 per player-season.
PERFORMANCE_METRICS_SQL = with_(_METRICS) + "SELECT * FROM metrics"

#: Top ten by points per 60 per season among players with 20 or more games.
SCORING_LEADERS_SQL = with_(_METRICS) + """
SELECT season, rank, player_id, games, points_per_60 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY points_per_60 DESC, player_id) AS INTEGER) AS rank
  FROM metrics WHERE games >= 20 AND points_per_60 IS NOT NULL) WHERE rank <= 10
"""

#: Season totals per player.
PLAYER_SEASON_TOTALS_SQL = with_(CLEAN_LOG) + """
SELECT player_id, season, count(*) AS games, count(DISTINCT team_id) AS n_teams, sum(goals) AS goals,
       sum(assists) AS assists, sum(goals) + sum(assists) AS points, sum(shots) AS shots,
       sum(toi_seconds) AS toi_total, count(toi_seconds) AS toi_games,
       CASE WHEN count(toi_seconds) > 0 THEN sum(toi_seconds) * 1.0 / count(toi_seconds) END AS toi_per_game,
       CASE WHEN sum(shots) > 0 THEN sum(goals) * 1.0 / sum(shots) END AS shooting_pct
FROM clean GROUP BY player_id, season
"""

#: Scoring with team, season and grand totals.
SEASON_SCORING_ROLLUP_SQL = with_(CLEAN_LOG) + """,
pos AS (SELECT player_id, season, team_id, min(upper(trim(position))) AS position FROM team_rosters GROUP BY 1, 2, 3),
rows AS (SELECT c.*, coalesce(p.position, 'UNKNOWN') AS position FROM clean c LEFT JOIN pos p USING (player_id, season, team_id))
SELECT CASE grouping(season, team_id, position) WHEN 0 THEN 'team_position' WHEN 1 THEN 'team'
            WHEN 3 THEN 'season' ELSE 'all' END AS level,
       season, team_id, position, count(*) AS player_games, sum(goals) AS goals, sum(assists) AS assists,
       sum(goals) + sum(assists) AS points, sum(toi_seconds) AS toi_total
FROM rows GROUP BY GROUPING SETS ((season, team_id, position), (season, team_id), (season), ())
"""

#: Rolling ten-game points per 60.
ROLLING_RATES_SQL = with_(APPEARANCES) + """
SELECT player_id, season, game_id, CAST(count(*) OVER w AS INTEGER) AS window_games,
       CAST(sum(goals + assists) OVER w AS BIGINT) AS points_sum, CAST(sum(toi_seconds) OVER w AS BIGINT) AS toi_sum,
       CASE WHEN sum(toi_seconds) OVER w > 0 THEN sum(goals + assists) OVER w * 3600.0 / sum(toi_seconds) OVER w END
         AS points_per_60
FROM appearances WHERE played
WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

_WINDOWS = APPEARANCES + """,
played AS (SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS played_no
           FROM appearances WHERE played),
pre AS (
  SELECT e.episode_id, p.* FROM episodes e JOIN played p ON p.player_id = e.player_id AND p.season = e.season
  WHERE p.game_date < e.first_missed_date
  QUALIFY row_number() OVER (PARTITION BY e.episode_id ORDER BY p.game_date DESC, p.game_id DESC) <= 10
),
post AS (
  SELECT e.episode_id, e.team_id AS episode_team_id, p.*,
         row_number() OVER (PARTITION BY e.episode_id ORDER BY p.game_date, p.game_id) AS k
  FROM episodes e JOIN played p ON p.player_id = e.player_id AND p.season = e.season
  WHERE e.return_game_date IS NOT NULL AND p.game_date >= e.return_game_date
  QUALIFY row_number() OVER (PARTITION BY e.episode_id ORDER BY p.game_date, p.game_id) <= 10
)"""

#: Points per 60 before and after each episode.
PRE_POST_METRICS_SQL = with_(_WINDOWS) + """,
a AS (SELECT episode_id, count(*) AS n, sum(goals + assists) AS pts, sum(toi_seconds) AS toi FROM pre GROUP BY 1),
b AS (SELECT episode_id, count(*) AS n, sum(goals + assists) AS pts, sum(toi_seconds) AS toi FROM post GROUP BY 1)
SELECT e.episode_id, CAST(coalesce(a.n, 0) AS INTEGER) AS pre_games,
       CASE WHEN a.toi > 0 THEN a.pts * 3600.0 / a.toi END AS pre_points_per_60,
       CAST(coalesce(b.n, 0) AS INTEGER) AS post_games,
       CASE WHEN b.toi > 0 THEN b.pts * 3600.0 / b.toi END AS post_points_per_60,
       CASE WHEN b.toi > 0 THEN b.pts * 3600.0 / b.toi END - CASE WHEN a.toi > 0 THEN a.pts * 3600.0 / a.toi END AS delta
FROM episodes e LEFT JOIN a USING (episode_id) LEFT JOIN b USING (episode_id)
"""

#: Recovery curve per team and league-wide.
RECOVERY_CURVE_SQL = with_(_WINDOWS) + """
SELECT episode_team_id AS team_id, CAST(k AS INTEGER) AS "offset", count(*) AS n_games,
       CASE WHEN sum(toi_seconds) > 0 THEN sum(goals + assists) * 3600.0 / sum(toi_seconds) END AS points_per_60
FROM post GROUP BY GROUPING SETS ((episode_team_id, k), (k))
"""

#: Change in points per 60 from 2023 to 2024 by age.
AGE_CURVES_SQL = with_(_METRICS) + """,
b AS (SELECT player_id, min(birth_date) AS birth_date FROM team_rosters
      WHERE upper(trim(position)) <> 'G' AND birth_date IS NOT NULL GROUP BY 1),
j AS (SELECT x.player_id, y.points_per_60 - x.points_per_60 AS d, least(x.toi_total, y.toi_total) AS w,
             2023 - year(b.birth_date) - CASE WHEN month(b.birth_date) > 10 OR (month(b.birth_date) = 10 AND day(b.birth_date) > 1)
                                              THEN 1 ELSE 0 END AS age
      FROM metrics x JOIN metrics y ON x.player_id = y.player_id AND x.season = 2023 AND y.season = 2024
      JOIN b ON b.player_id = x.player_id
      WHERE x.points_per_60 IS NOT NULL AND y.points_per_60 IS NOT NULL)
SELECT CAST(age AS INTEGER) AS age, count(*) AS n_players,
       CASE WHEN sum(w) <> 0 THEN sum(d * w) / sum(w) END AS mean_delta
FROM j GROUP BY age
"""

#: Share of expected goals in games played against games missed.
WITH_WITHOUT_PLAYER_SQL = with_(APPEARANCES, LOADED_SHOTS, KEYED_SHOTS) + """,
x AS (SELECT game_id, team_id, sum(x_goal) AS xg FROM keyed GROUP BY 1, 2),
g AS (SELECT a.player_id, a.season, a.team_id, a.played, coalesce(f.xg, 0) AS own, coalesce(o.xg, 0) AS against
      FROM appearances a JOIN team_sched t ON t.game_id = a.game_id AND t.team_id = a.team_id
      LEFT JOIN x f ON f.game_id = a.game_id AND f.team_id = a.team_id
      LEFT JOIN x o ON o.game_id = a.game_id AND o.team_id = t.opponent_id),
s AS (SELECT player_id, season, team_id, count(*) FILTER (WHERE played) AS games_with,
             count(*) FILTER (WHERE NOT played) AS games_without,
             sum(own) FILTER (WHERE played) / sum(own + against) FILTER (WHERE played) AS xg_share_with,
             sum(own) FILTER (WHERE NOT played) / sum(own + against) FILTER (WHERE NOT played) AS xg_share_without
      FROM g WHERE own <> 0 OR against <> 0 GROUP BY 1, 2, 3)
SELECT *, xg_share_with - xg_share_without AS delta FROM s WHERE games_with > 0 AND games_without > 0
"""
