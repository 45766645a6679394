"""Reference SQL (DuckDB) for the absence jobs, used by the tests."""

from rinkspark.plans.sql_common import APPEARANCES, CLEAN_LOG, LABEL_TOTALS, SCHEDULE, SKATERS, with_

#: Clean game log.
CLEAN_LOG_SQL = with_(CLEAN_LOG) + "SELECT * FROM clean"

#: Skaters of the rosters.
ROSTER_SKATERS_SQL = with_(SKATERS) + "SELECT * FROM skaters"

#: Team schedule of completed regular-season games.
TEAM_SCHEDULE_SQL = with_(APPEARANCES) + "SELECT * FROM team_sched"

#: Roster stints.
ROSTER_STINTS_SQL = with_(APPEARANCES) + "SELECT * FROM stints"

#: Player appearances.
PLAYER_APPEARANCES_SQL = with_(APPEARANCES) + "SELECT * FROM appearances"

#: Absence episodes of three or more games.
ABSENCE_EPISODES_SQL = with_(APPEARANCES) + """
SELECT episode_id, player_id, season, team_id, first_missed_game_id, last_missed_game_id, first_missed_date,
       last_missed_date, n_games_missed, return_game_id, return_game_date FROM episodes
"""

_RECONCILE = APPEARANCES + "," + LABEL_TOTALS + """,
derived AS (SELECT player_id, season, CAST(sum(n_games_missed) AS BIGINT) AS derived FROM episodes GROUP BY 1, 2),
keys AS (SELECT player_id, season FROM appearances UNION SELECT player_id, season FROM labelled),
reconcile AS (
  SELECT k.player_id, k.season, coalesce(d.derived, 0) AS derived, l.labelled,
         coalesce(d.derived, 0) - l.labelled AS delta
  FROM keys k LEFT JOIN derived d USING (player_id, season) LEFT JOIN labelled l USING (player_id, season)
)"""

#: Derived against labelled missed games per player-season.
ABSENCE_RECONCILE_SQL = with_(_RECONCILE) + "SELECT * FROM reconcile"

#: Correlation of derived and labelled totals.
PROXY_CORRELATION_SQL = with_(_RECONCILE) + """,
s AS (SELECT count(*) AS n_pairs,
             CASE WHEN count(*) >= 2 AND stddev_samp(CAST(derived AS DOUBLE)) > 0
                   AND stddev_samp(CAST(labelled AS DOUBLE)) > 0
                  THEN corr(CAST(derived AS DOUBLE), CAST(labelled AS DOUBLE)) END AS pearson_r
      FROM reconcile WHERE labelled IS NOT NULL)
SELECT n_pairs, pearson_r,
       CASE WHEN pearson_r IS NULL THEN NULL WHEN pearson_r >= 0.7 THEN 'good'
            WHEN pearson_r < 0.5 THEN 'noisy' ELSE 'fair' END AS verdict
FROM s
"""

#: Threshold sweep over minimum lengths 3, 5 and 10.
THRESHOLD_SWEEP_SQL = with_(APPEARANCES.replace("WHERE n_games_missed >= 3", "WHERE n_games_missed >= 1"),
                            LABEL_TOTALS) + """,
t AS (SELECT unnest([3, 5, 10]) AS min_length),
d AS (SELECT t.min_length, r.player_id, r.season, sum(r.n_games_missed) AS derived
      FROM t JOIN runs r ON r.n_games_missed >= t.min_length GROUP BY 1, 2, 3),
pairs AS (SELECT t.min_length, CAST(coalesce(d.derived, 0) AS DOUBLE) AS x, CAST(l.labelled AS DOUBLE) AS y
          FROM t CROSS JOIN labelled l
          LEFT JOIN d ON d.min_length = t.min_length AND d.player_id = l.player_id AND d.season = l.season
          WHERE l.labelled IS NOT NULL),
s AS (SELECT t.min_length, count(p.y) AS n_pairs,
             CASE WHEN count(p.y) >= 2 AND stddev_samp(p.x) > 0 AND stddev_samp(p.y) > 0 THEN corr(p.x, p.y) END
               AS pearson_r
      FROM t LEFT JOIN pairs p USING (min_length) GROUP BY t.min_length)
SELECT min_length, n_pairs, pearson_r,
       CAST(row_number() OVER (ORDER BY pearson_r DESC NULLS LAST, min_length) AS INTEGER) AS rank
FROM s
"""

#: Players and long episodes per season.
COVERAGE_CHECKS_SQL = with_(APPEARANCES) + """
SELECT c.season, count(DISTINCT c.player_id) AS n_players,
       coalesce((SELECT count(*) FROM episodes e WHERE e.season = c.season AND e.n_games_missed >= 5), 0)
         AS n_episodes_5plus
FROM clean c GROUP BY c.season
"""

#: Availability per player-season.
PLAYER_AVAILABILITY_SQL = with_(APPEARANCES) + """,
e AS (SELECT player_id, season, count(*) AS episodes, max(n_games_missed) AS longest FROM episodes GROUP BY 1, 2)
SELECT a.player_id, a.season, count(*) AS team_games, count(*) FILTER (WHERE played) AS played,
       count(*) FILTER (WHERE NOT played) AS missed, coalesce(any_value(e.episodes), 0) AS episodes,
       any_value(e.longest) AS longest
FROM appearances a LEFT JOIN e USING (player_id, season) GROUP BY a.player_id, a.season
"""
