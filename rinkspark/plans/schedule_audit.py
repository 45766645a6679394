"""Audits of the landed schedule documents: listing history per game,
weekly document coverage, finished games without shots, and results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.plans.absences import FINISHED_STATES
from rinkspark.sources import schedule


def schedule_state_changes(listings: DataFrame) -> DataFrame:
    """Per game: listings, distinct dates, first and last state, whether it
    was ever postponed and how often its start changed."""
    w = Window.partitionBy("game_id").orderBy("arrival")
    changed = ~F.lag("start_text").over(w).eqNullSafe(F.col("start_text"))
    marked = listings.withColumn("_changed", F.when(F.lag("arrival").over(w).isNotNull(), changed))
    agg = marked.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("game_date").alias("n_dates"),
        F.min_by("game_state", "arrival").alias("first_state"), F.max_by("game_state", "arrival").alias("last_state"),
        F.max((F.col("game_state") == "PPD").cast("int")).alias("_ppd"),
        F.count_if(F.coalesce(F.col("_changed"), F.lit(False))).alias("start_changes"))
    return agg.select("game_id", F.col("n_listings").cast("bigint"), F.col("n_dates").cast("bigint"),
                      "first_state", "last_state", (F.col("_ppd") == 1).alias("ever_postponed"),
                      F.col("start_changes").cast("bigint"))


def schedule_week_coverage(docs: DataFrame, seasons=(2023, 2024)) -> DataFrame:
    """Documents and parsable documents per league and calendar week of the
    given seasons, including weeks with none.

    The grid of leagues and weeks is built by exploding each league's
    calendar, so no join of unrelated tables is needed."""
    d = docs.select("league_code", schedule.week_of_file("file_name").alias("week_start"),
                    schedule.is_json_object(F.col("body")).alias("ok"),
                    F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    agg = d.groupBy("league_code", "week_start").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("ok").alias("n_parsable"),
        F.max("landed_at").alias("last_landed_at"))
    leagues = docs.select("league_code").distinct().withColumn(
        "season", F.explode(F.array(*[F.lit(int(y)) for y in seasons])))
    grid = schedule.season_weeks(leagues.select("league_code", "season"))
    grid = grid.select("league_code", "week_start").distinct()
    out = grid.join(agg, ["league_code", "week_start"], "left")
    return out.select("league_code", "week_start", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
                      F.coalesce("n_parsable", F.lit(0)).cast("bigint").alias("n_parsable"), "last_landed_at")


def schedule_shot_coverage(schedule_rows: DataFrame, loaded_shots: DataFrame) -> DataFrame:
    """Finished games without shot rows and shot games not in the schedule."""
    sched = (schedule_rows.filter(F.col("game_type").isin(2, 3) & F.col("game_state").isin(*FINISHED_STATES))
             .select("game_id").distinct().withColumn("in_schedule", F.lit(True)))
    shots = loaded_shots.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_shot_rows"))
    out = sched.join(shots, "game_id", "full").select(
        "game_id", F.coalesce("in_schedule", F.lit(False)).alias("in_schedule"),
        F.coalesce("n_shot_rows", F.lit(0)).cast("bigint").alias("n_shot_rows"))
    return out.filter(~F.col("in_schedule") | (F.col("n_shot_rows") == 0))


def game_results(listings: DataFrame) -> DataFrame:
    """Score and winner of each game from its last finished listing."""
    fin = listings.filter(F.col("raw_state").isin(*FINISHED_STATES) & F.col("home_score").isNotNull()
                          & F.col("away_score").isNotNull())
    last = fin.groupBy("game_id").agg(F.max_by(F.struct("season", "game_type", "home_team_id", "away_team_id",
                                                        "home_score", "away_score"), "arrival").alias("_l"))
    r = last.select("game_id", "_l.*")
    winner = (F.when(F.col("home_score") > F.col("away_score"), F.col("home_team_id"))
              .when(F.col("away_score") > F.col("home_score"), F.col("away_team_id")))
    return r.select("game_id", "season", "game_type", "home_team_id", "away_team_id",
                    F.col("home_score").cast("int"), F.col("away_score").cast("int"),
                    winner.cast("int").alias("winner_team_id"))


def goal_source_check(results: DataFrame, keyed_shots: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Goals per team of each finished game by the final score, the shots and the game logs.

    ``keyed_shots`` has each shot once, with its goal and team_id.  A team
    without shots has 0 goals by that source if the other team has shots."""
    shot_goals = (keyed_shots.where("team_id IS NOT NULL").groupBy("game_id", "team_id").agg(F.sum("goal").alias("goals"))
                  .groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("team_id", "goals"))).alias("by_team")))
    log_goals = clean_log.groupBy("game_id", "team_id").agg(F.sum("goals").cast("bigint").alias("log_goals"))

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("other_id"),
                        F.col(f"{own}_score").alias("score_goals"))

    teams = results.select("game_id", F.inline(F.array(side("home", "away"), side("away", "home"))))
    own, other = F.col("by_team")[F.col("team_id")], F.col("by_team")[F.col("other_id")]
    found = teams.join(shot_goals, "game_id", "left").join(log_goals, ["game_id", "team_id"], "left").withColumn(
        "shot_goals", F.when(own.isNotNull(), own).when(other.isNotNull(), 0).cast("bigint"))
    same = lambda source: F.coalesce(F.col(source) == F.col("score_goals"), F.lit(True))
    return found.select(
        "game_id", "team_id", "score_goals", "shot_goals", "log_goals",
        F.when(F.coalesce("shot_goals", "log_goals").isNotNull(), same("shot_goals") & same("log_goals")).alias("agree"))
