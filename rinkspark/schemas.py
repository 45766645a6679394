"""Explicit schemas of stored tables and of the parsed schedule payload.

Every stored table has one fixed ``StructType``; nothing is inferred."""

from pyspark.sql import types as T

_team = "struct<id:int,abbrev:string,score:int>"
_game = (
    "struct<id:bigint,season:bigint,gameType:int,gameDate:string,startTimeUTC:string,"
    f"gameState:string,homeTeam:{_team},awayTeam:{_team}>"
)
#: The part of a weekly schedule document the jobs read: days, then games.
SCHEDULE_WEEK_DDL = f"array<struct<date:string,games:array<{_game}>>>"

SCHEDULE = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("season", T.LongType()),
    T.StructField("game_type", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("start_utc", T.TimestampNTZType()),
    T.StructField("home_team_id", T.IntegerType()),
    T.StructField("home_abbrev", T.StringType()),
    T.StructField("away_team_id", T.IntegerType()),
    T.StructField("away_abbrev", T.StringType()),
    T.StructField("game_state", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

SCHEDULE_QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("league_code", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

SHOTS = T.StructType([
    T.StructField("shot_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("shooter_id", T.LongType()),
    T.StructField("x_cord_adjusted", T.DoubleType()),
    T.StructField("y_cord_adjusted", T.DoubleType()),
    T.StructField("shot_type", T.StringType()),
    T.StructField("x_goal", T.DoubleType()),
    T.StructField("goal", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

SHOTS_MANIFEST = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])

SHOTS_PER_GAME = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("shots", T.LongType()),
    T.StructField("x_goals", T.DoubleType()),
    T.StructField("goals", T.LongType()),
])

LEADERBOARD = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("shots_per_game", T.DoubleType()),
])

GAME_LOG = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("opponent_id", T.IntegerType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("shots", T.IntegerType()),
    T.StructField("toi_seconds", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LABELS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("team_abbrev", T.StringType()),
    T.StructField("games_missed", T.IntegerType()),
    T.StructField("injury_type", T.StringType()),
    T.StructField("source", T.StringType()),
])

INJURY_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("player_csk", T.StringType()),
    T.StructField("league_code", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("date_of_injury", T.DateType()),
    T.StructField("injury_type", T.StringType()),
    T.StructField("injury_note", T.StringType()),
])

#: Typed raw tables that the warehouse bootstrap creates when absent.
RAW_TABLES = {
    "raw.schedule": SCHEDULE,
    "raw.schedule_quarantine": SCHEDULE_QUARANTINE,
}
