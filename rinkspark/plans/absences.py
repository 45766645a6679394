"""Team schedules, roster stints, player appearances and absence episodes,
and the checks of derived absences against an outside injury list.

An absence is a team game inside a skater's stint with that team for which
the clean game log has no line.  Runs of such games are episodes; they
never cross a season or a stint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.functions.seasons import season_from_label, start_year
from rinkspark.operators.islands import runs_of_false

FINISHED_STATES = ("OFF", "FINAL")
REGULAR_SEASON = 2
EPISODE_COLUMNS = ["episode_id", "player_id", "season", "team_id", "first_missed_game_id",
                   "last_missed_game_id", "first_missed_date", "last_missed_date", "n_games_missed",
                   "return_game_id", "return_game_date"]


def team_schedule(schedule: DataFrame) -> DataFrame:
    """Completed regular-season games, one row per team and game, numbered
    from 0 in (game_date, game_id) order within each team-season."""
    games = schedule.filter((F.col("game_type") == REGULAR_SEASON) & F.col("game_state").isin(*FINISHED_STATES))
    sides = games.select(
        start_year("season").alias("season"), "game_id", "game_date",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
                     F.lit(True).alias("is_home")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                     F.lit(False).alias("is_home")))))
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    return sides.select("team_id", "season", "game_id", "game_date", "opponent_id", "is_home",
                        (F.row_number().over(w) - 1).cast("int").alias("game_no"))


def roster_stints(skaters: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Date span of each skater with each roster team in a season.

    Teams the player has games for are ordered by the first game for each;
    a stint starts at that first game (the first stint at NULL, the season
    start) and ends, exclusive, at the next stint's start (the last at
    NULL).  Teams without games are dropped when others have games; with
    no game at all every roster team gets a NULL-NULL stint.
    """
    firsts = clean_log.groupBy("player_id", "season", "team_id").agg(F.min("game_date").alias("first_game"))
    teams = skaters.select("player_id", "season", "team_id").distinct().join(
        firsts, ["player_id", "season", "team_id"], "left")
    pw = Window.partitionBy("player_id", "season")
    teams = teams.withColumn("_any", F.max(F.col("first_game").isNotNull().cast("int")).over(pw))
    with_games = teams.filter(F.col("first_game").isNotNull())
    ow = pw.orderBy("first_game", "team_id")
    stints = with_games.select(
        "player_id", "season", "team_id",
        F.when(F.row_number().over(ow) > 1, F.col("first_game")).alias("stint_start"),
        F.lead("first_game").over(ow).alias("stint_end"))
    none = teams.filter(F.col("_any") == 0).select(
        "player_id", "season", "team_id", F.lit(None).cast("date").alias("stint_start"),
        F.lit(None).cast("date").alias("stint_end"))
    return stints.unionByName(none)


def player_appearances(stints: DataFrame, team_sched: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Every team game inside each stint, with ``played`` and the game's
    statistics when played (NULL otherwise)."""
    sched = team_sched.select("team_id", "season", "game_id", "game_date", "game_no")
    inside = stints.join(sched, ["team_id", "season"]).filter(
        (F.col("stint_start").isNull() | (F.col("game_date") >= F.col("stint_start")))
        & (F.col("stint_end").isNull() | (F.col("game_date") < F.col("stint_end"))))
    log = clean_log.select("player_id", "game_id", "goals", "assists", "shots", "toi_seconds",
                           F.lit(True).alias("_played"))
    out = inside.join(log, ["player_id", "game_id"], "left")
    return out.select("player_id", "season", "team_id", "game_id", "game_date", "game_no",
                      F.coalesce(F.col("_played"), F.lit(False)).alias("played"),
                      "goals", "assists", "shots", "toi_seconds")


def absence_runs(appearances: DataFrame) -> DataFrame:
    """All runs of missed games (any length) with game numbers, before the
    minimum-length filter."""
    runs = runs_of_false(appearances, ["player_id", "season", "team_id"], ["game_date", "game_id", "game_no"],
                         "played", ["game_id", "game_date"])
    return runs.select(
        F.concat_ws("-", F.col("player_id").cast("string"), F.col("season").cast("string"),
                    F.col("team_id").cast("string"), F.col("first_game_id").cast("string")).alias("episode_id"),
        "player_id", "season", "team_id",
        F.col("first_game_id").alias("first_missed_game_id"), F.col("last_game_id").alias("last_missed_game_id"),
        F.col("first_game_date").alias("first_missed_date"), F.col("last_game_date").alias("last_missed_date"),
        F.col("run_length").alias("n_games_missed"),
        F.col("next_game_id").alias("return_game_id"), F.col("next_game_date").alias("return_game_date"),
        F.col("first_game_no").alias("first_game_no"), F.col("last_game_no").alias("last_game_no"))


def absence_episodes(appearances: DataFrame, min_length: int = 3, with_game_no: bool = False) -> DataFrame:
    """Runs of at least ``min_length`` missed games."""
    eps = absence_runs(appearances).filter(F.col("n_games_missed") >= min_length)
    return eps if with_game_no else eps.select(*EPISODE_COLUMNS)


def label_totals(labels_raw: DataFrame) -> DataFrame:
    """Labelled missed games per (player_id, season) from the outside list
    (snake_case columns): distinct rows, known ids, nulls ignored."""
    rows = labels_raw.distinct().filter(F.col("player_id").isNotNull())
    return rows.groupBy("player_id", season_from_label("season").alias("season")).agg(
        F.sum("games_missed").cast("bigint").alias("labelled"))


def absence_reconcile(appearances: DataFrame, episodes: DataFrame, labels_raw: DataFrame) -> DataFrame:
    """Derived against labelled missed games per player-season."""
    derived = episodes.groupBy("player_id", "season").agg(F.sum("n_games_missed").cast("bigint").alias("derived"))
    labelled = label_totals(labels_raw)
    keys = appearances.select("player_id", "season").union(labelled.select("player_id", "season")).distinct()
    out = keys.join(derived, ["player_id", "season"], "left").join(labelled, ["player_id", "season"], "left")
    return out.select("player_id", "season", F.coalesce("derived", F.lit(0)).cast("bigint").alias("derived"),
                      "labelled", (F.coalesce("derived", F.lit(0)) - F.col("labelled")).cast("bigint").alias("delta"))


def pearson(x: str, y: str):
    """Sample Pearson correlation; NULL for fewer than two pairs or a
    constant column, never an error."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(F.count(F.lit(1)) >= 2, F.when(~F.isnan(r), r))


def verdict(r):
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r >= 0.7, F.lit("good")).when(r < 0.5, F.lit("noisy")).otherwise(F.lit("fair")))


def proxy_correlation(reconcile: DataFrame) -> DataFrame:
    """n_pairs, pearson_r and verdict over player-seasons with a label."""
    pairs = reconcile.filter(F.col("labelled").isNotNull()).select(
        F.col("derived").cast("double").alias("x"), F.col("labelled").cast("double").alias("y"))
    agg = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), pearson("x", "y").alias("pearson_r"))
    return agg.select(F.col("n_pairs").cast("bigint"), "pearson_r", verdict(F.col("pearson_r")).alias("verdict"))


def threshold_sweep(appearances: DataFrame, labels_raw: DataFrame, thresholds=(3, 5, 10)) -> DataFrame:
    """Reconciliation and correlation for each minimum length, ranked by
    correlation (NULL last, then the smaller length).  Runs are found once
    and each threshold filters them."""
    runs = absence_runs(appearances).select("player_id", "season", "n_games_missed")
    ths = F.array(*[F.lit(int(t)) for t in thresholds])
    derived = (runs.withColumn("min_length", F.explode(ths)).filter(F.col("n_games_missed") >= F.col("min_length"))
               .groupBy("min_length", "player_id", "season").agg(F.sum("n_games_missed").alias("derived")))
    labelled = label_totals(labels_raw)
    # Only labelled player-seasons enter the correlation, so they are the keys.
    keys = labelled.withColumn("min_length", F.explode(ths))
    pairs = keys.join(derived, ["min_length", "player_id", "season"], "left").filter(F.col("labelled").isNotNull())
    pairs = pairs.select("min_length", F.coalesce("derived", F.lit(0)).cast("double").alias("x"),
                         F.col("labelled").cast("double").alias("y"))
    stats = pairs.groupBy("min_length").agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
                                            pearson("x", "y").alias("pearson_r"))
    all_t = appearances.sparkSession.createDataFrame([(int(t),) for t in thresholds], "min_length int")
    stats = all_t.join(stats, "min_length", "left").select(
        "min_length", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "pearson_r")
    w = Window.orderBy(F.col("pearson_r").desc_nulls_last(), F.col("min_length").asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def coverage_checks(clean_log: DataFrame, episodes: DataFrame) -> DataFrame:
    """Distinct players per season in the clean log and episodes of five
    or more games."""
    players = clean_log.groupBy("season").agg(F.countDistinct("player_id").alias("n_players"))
    eps = episodes.filter(F.col("n_games_missed") >= 5).groupBy("season").agg(
        F.count(F.lit(1)).alias("n_episodes_5plus"))
    return players.join(eps, "season", "left").select(
        "season", F.col("n_players").cast("bigint"),
        F.coalesce("n_episodes_5plus", F.lit(0)).cast("bigint").alias("n_episodes_5plus"))


def player_availability(appearances: DataFrame, episodes: DataFrame) -> DataFrame:
    """Team games, played, missed, episodes and the longest per player-season."""
    base = appearances.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("team_games"),
        F.count_if(F.col("played")).alias("played"),
        F.count_if(~F.col("played")).alias("missed"))
    eps = episodes.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("episodes"), F.max("n_games_missed").alias("longest"))
    return base.join(eps, ["player_id", "season"], "left").select(
        "player_id", "season", F.col("team_games").cast("bigint"), F.col("played").cast("bigint"),
        F.col("missed").cast("bigint"), F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
        F.col("longest").cast("int"))
