"""Common table expressions for the DuckDB reference queries.

The reference queries state each result independently of the Spark code,
in plain SQL over the landed tables registered as views under their own
names.  Tests compare every Spark job with its reference query."""

#: Loaded shots: conformed feed rows of their file's season.
LOADED_SHOTS = r"""
loaded AS (
  SELECT CAST(shotID AS BIGINT) AS shot_id, season, game_id, team,
         CAST(shooterPlayerId AS BIGINT) AS shooter_id, xCordAdjusted AS x_cord_adjusted,
         yCordAdjusted AS y_cord_adjusted, shotType AS shot_type, xGoal AS x_goal, goal, source_file
  FROM shot_rows
  WHERE season = CAST(regexp_extract(source_file, '(\d{4})[^/\d]*$', 1) AS INTEGER)
)"""

#: Feed rows of their file's season, all columns.
FEED_IN_SEASON = r"""
feed AS (
  SELECT * FROM shot_rows
  WHERE season = CAST(regexp_extract(source_file, '(\d{4})[^/\d]*$', 1) AS INTEGER)
)"""

#: Game listings of parsable documents in arrival order, with defaults.
LISTINGS = r"""
docs_ok AS (
  SELECT file_name, league_code, landed_at, body FROM schedule_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
days AS (
  SELECT file_name, landed_at, day_pos, json_extract(body, '$.gameWeek[' || day_pos || ']') AS day
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.gameWeek'), 0) AS BIGINT))) AS day_pos
        FROM docs_ok)
),
games AS (
  SELECT file_name, landed_at, day_pos, game_pos, json_extract_string(day, '$.date') AS day_date,
         json_extract(day, '$.games[' || game_pos || ']') AS g
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(day, '$.games'), 0) AS BIGINT))) AS game_pos
        FROM days)
),
listings AS (
  SELECT landed_at, file_name, day_pos, game_pos,
         CAST(json_extract(g, '$.id') AS BIGINT) AS game_id,
         CAST(json_extract(g, '$.season') AS BIGINT) AS season,
         CAST(json_extract(g, '$.gameType') AS INTEGER) AS game_type,
         CAST(coalesce(json_extract_string(g, '$.gameDate'), day_date) AS DATE) AS game_date,
         strptime(json_extract_string(g, '$.startTimeUTC'), '%Y-%m-%dT%H:%M:%SZ') AS start_utc,
         json_extract_string(g, '$.startTimeUTC') AS start_text,
         CAST(json_extract(g, '$.homeTeam.id') AS INTEGER) AS home_team_id,
         json_extract_string(g, '$.homeTeam.abbrev') AS home_abbrev,
         CAST(json_extract(g, '$.awayTeam.id') AS INTEGER) AS away_team_id,
         json_extract_string(g, '$.awayTeam.abbrev') AS away_abbrev,
         coalesce(json_extract_string(g, '$.gameState'), '') AS game_state,
         json_extract_string(g, '$.gameState') AS raw_state,
         CAST(json_extract(g, '$.homeTeam.score') AS INTEGER) AS home_score,
         CAST(json_extract(g, '$.awayTeam.score') AS INTEGER) AS away_score
  FROM games
)"""

#: The upserted schedule: first listing fixes, last listing updates.
SCHEDULE = LISTINGS + r""",
sched AS (
  SELECT game_id,
         first(season ORDER BY landed_at, file_name, day_pos, game_pos) AS season,
         first(game_type ORDER BY landed_at, file_name, day_pos, game_pos) AS game_type,
         first(game_date ORDER BY landed_at, file_name, day_pos, game_pos) AS game_date,
         last(start_utc ORDER BY landed_at, file_name, day_pos, game_pos) AS start_utc,
         first(home_team_id ORDER BY landed_at, file_name, day_pos, game_pos) AS home_team_id,
         first(home_abbrev ORDER BY landed_at, file_name, day_pos, game_pos) AS home_abbrev,
         first(away_team_id ORDER BY landed_at, file_name, day_pos, game_pos) AS away_team_id,
         first(away_abbrev ORDER BY landed_at, file_name, day_pos, game_pos) AS away_abbrev,
         last(game_state ORDER BY landed_at, file_name, day_pos, game_pos) AS game_state
  FROM listings GROUP BY game_id
)"""

#: Loaded shots with their game's date and numeric team id; needs SCHEDULE and LOADED_SHOTS.
KEYED_SHOTS = r"""
keyed AS (
  SELECT l.*, s.game_date, CASE WHEN l.team = s.home_abbrev THEN s.home_team_id
                                WHEN l.team = s.away_abbrev THEN s.away_team_id END AS team_id
  FROM loaded l LEFT JOIN sched s ON s.game_id = l.game_id AND s.season // 10000 = l.season
)"""

#: Clean game log: the latest fetch per player and game.
CLEAN_LOG = r"""
clean AS (
  SELECT DISTINCT player_id, season, game_id, game_date, team_id, opponent_id, goals, assists, shots,
         toi_seconds, fetched_at
  FROM game_logs g
  WHERE fetched_at = (SELECT max(fetched_at) FROM game_logs h
                      WHERE h.player_id = g.player_id AND h.game_id = g.game_id)
)"""

#: Skaters of the rosters.
SKATERS = r"""
skaters AS (
  SELECT player_id, season, team_id, min(upper(trim(position))) AS position,
         min(birth_date) AS birth_date
  FROM team_rosters WHERE upper(trim(position)) <> 'G'
  GROUP BY player_id, season, team_id
)"""

#: Team schedule, stints, appearances and all runs of missed games.
APPEARANCES = SCHEDULE + "," + CLEAN_LOG + "," + SKATERS + r""",
team_sched AS (
  SELECT team_id, season, game_id, game_date, opponent_id, is_home,
         CAST(row_number() OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) - 1 AS INTEGER) AS game_no
  FROM (
    SELECT home_team_id AS team_id, CAST(season // 10000 AS INTEGER) AS season, game_id, game_date,
           away_team_id AS opponent_id, TRUE AS is_home
    FROM sched WHERE game_type = 2 AND game_state IN ('OFF', 'FINAL')
    UNION ALL
    SELECT away_team_id, CAST(season // 10000 AS INTEGER), game_id, game_date, home_team_id, FALSE
    FROM sched WHERE game_type = 2 AND game_state IN ('OFF', 'FINAL'))
),
firsts AS (
  SELECT s.player_id, s.season, s.team_id,
         (SELECT min(c.game_date) FROM clean c WHERE c.player_id = s.player_id AND c.season = s.season
            AND c.team_id = s.team_id) AS first_game
  FROM skaters s
),
stints AS (
  SELECT player_id, season, team_id,
         CASE WHEN row_number() OVER w > 1 THEN first_game END AS stint_start,
         lead(first_game) OVER w AS stint_end
  FROM firsts WHERE first_game IS NOT NULL
  WINDOW w AS (PARTITION BY player_id, season ORDER BY first_game, team_id)
  UNION ALL
  SELECT player_id, season, team_id, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM firsts g WHERE g.player_id = f.player_id AND g.season = f.season
                    AND g.first_game IS NOT NULL)
),
appearances AS (
  SELECT st.player_id, st.season, st.team_id, ts.game_id, ts.game_date, ts.game_no,
         c.player_id IS NOT NULL AS played, c.goals, c.assists, c.shots, c.toi_seconds
  FROM stints st JOIN team_sched ts ON ts.team_id = st.team_id AND ts.season = st.season
   AND (st.stint_start IS NULL OR ts.game_date >= st.stint_start)
   AND (st.stint_end IS NULL OR ts.game_date < st.stint_end)
  LEFT JOIN clean c ON c.player_id = st.player_id AND c.game_id = ts.game_id
),
ordered AS (
  SELECT *, sum(CAST(played AS INTEGER)) OVER (PARTITION BY player_id, season, team_id ORDER BY game_date, game_id
                                               ROWS UNBOUNDED PRECEDING) AS run_id,
         lead(game_id) OVER (PARTITION BY player_id, season, team_id ORDER BY game_date, game_id) AS next_id,
         lead(game_date) OVER (PARTITION BY player_id, season, team_id ORDER BY game_date, game_id) AS next_date
  FROM appearances
),
runs AS (
  SELECT player_id, season, team_id,
         first(game_id ORDER BY game_date, game_id) AS first_missed_game_id,
         last(game_id ORDER BY game_date, game_id) AS last_missed_game_id,
         min(game_date) AS first_missed_date, max(game_date) AS last_missed_date,
         CAST(count(*) AS INTEGER) AS n_games_missed,
         last(next_id ORDER BY game_date, game_id) AS return_game_id,
         last(next_date ORDER BY game_date, game_id) AS return_game_date,
         min(game_no) AS first_game_no, max(game_no) AS last_game_no
  FROM ordered WHERE NOT played GROUP BY player_id, season, team_id, run_id
),
episodes AS (
  SELECT CAST(player_id AS VARCHAR) || '-' || CAST(season AS VARCHAR) || '-' || CAST(team_id AS VARCHAR) || '-'
         || CAST(first_missed_game_id AS VARCHAR) AS episode_id, *
  FROM runs WHERE n_games_missed >= 3
)"""

#: Label rows with snake_case names, distinct, known ids; totals per player-season.
LABEL_TOTALS = r"""
label_rows AS (SELECT DISTINCT * FROM missed_game_labels WHERE PlayerId IS NOT NULL),
labelled AS (
  SELECT PlayerId AS player_id, CAST(substr(Season, 1, 4) AS INTEGER) AS season,
         CAST(sum(GamesMissed) AS BIGINT) AS labelled
  FROM label_rows GROUP BY 1, 2
)"""


def with_(*ctes: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"
