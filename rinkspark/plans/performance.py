"""Player scoring and shooting rates: season totals, rolling windows,
before-and-after windows around absences and the recovery curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.functions.rates import per_60, ratio_or_null
from rinkspark.functions.seasons import age_on_oct1
from rinkspark.functions.text import normalise_code
from rinkspark.operators.ordering import top_n_per_group


def player_season_totals(clean_log: DataFrame) -> DataFrame:
    """Games, teams, scoring, shots and ice time per player-season."""
    agg = clean_log.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.countDistinct("team_id").alias("n_teams"),
        F.sum("goals").alias("goals"), F.sum("assists").alias("assists"), F.sum("shots").alias("shots"),
        F.sum("toi_seconds").alias("toi_total"), F.count("toi_seconds").alias("toi_games"))
    return agg.select(
        "player_id", "season", *[F.col(c).cast("bigint") for c in ("games", "n_teams", "goals", "assists")],
        (F.col("goals") + F.col("assists")).cast("bigint").alias("points"),
        F.col("shots").cast("bigint"), F.col("toi_total").cast("bigint"), F.col("toi_games").cast("bigint"),
        ratio_or_null("toi_total", "toi_games").alias("toi_per_game"),
        ratio_or_null("goals", "shots").alias("shooting_pct"))


def individual_xg(loaded_shots: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Sum of x_goal per (player_id, season) over the player's shots in his
    clean-log games.  Shots are summed per shooter and game before the join,
    and unattributed shots (shooter 0, the largest key) are dropped first."""
    per_game = (loaded_shots.filter(F.col("shooter_id").isNotNull() & (F.col("shooter_id") != 0))
                .groupBy(F.col("shooter_id").alias("player_id"), "game_id")
                .agg(F.sum("x_goal").alias("xg")))
    games = clean_log.select("player_id", "game_id", "season")
    return games.join(per_game, ["player_id", "game_id"]).groupBy("player_id", "season").agg(
        F.sum("xg").alias("ixg"))


def performance_metrics(clean_log: DataFrame, loaded_shots: DataFrame) -> DataFrame:
    """Points and individual xG per 60 per player-season."""
    base = clean_log.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("goals") + F.col("assists")).alias("points"),
        F.sum("toi_seconds").alias("toi_total"))
    out = base.join(individual_xg(loaded_shots, clean_log), ["player_id", "season"], "left")
    ixg = F.coalesce(F.col("ixg"), F.lit(0.0))
    return out.select(
        "player_id", "season", F.col("games").cast("bigint"), F.col("points").cast("bigint"),
        F.col("toi_total").cast("bigint"), ixg.alias("ixg"),
        per_60("points", "toi_total").alias("points_per_60"), per_60(ixg, F.col("toi_total")).alias("ixg_per_60"))


def rolling_rates(appearances: DataFrame, window: int = 10) -> DataFrame:
    """Points per 60 over each played game and up to ``window - 1`` played
    games before it, within the player-season across teams."""
    played = appearances.filter("played")
    w = Window.partitionBy("player_id", "season").orderBy("game_date", "game_id").rowsBetween(-(window - 1), 0)
    out = played.select(
        "player_id", "season", "game_id",
        F.count(F.lit(1)).over(w).cast("int").alias("window_games"),
        F.sum(F.col("goals") + F.col("assists")).over(w).cast("bigint").alias("points_sum"),
        F.sum("toi_seconds").over(w).cast("bigint").alias("toi_sum"))
    return out.withColumn("points_per_60", per_60("points_sum", "toi_sum"))


def played_numbering(appearances: DataFrame) -> DataFrame:
    """Played appearances numbered 1.. per player-season across teams."""
    played = appearances.filter("played")
    w = Window.partitionBy("player_id", "season").orderBy("game_date", "game_id")
    return played.withColumn("played_no", F.row_number().over(w))


def _played_before(appearances: DataFrame, probes: DataFrame, date_col: str) -> DataFrame:
    """For each probe row (player_id, season, probe_id, <date_col>), the
    number of played games of the player-season dated strictly before it.

    Probes and games share one window per player-season, probes sorting
    before games of the same date; no range join is needed.
    """
    games = appearances.filter("played").select(
        "player_id", "season", F.col("game_date").alias("_d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("probe_id"))
    marks = probes.select("player_id", "season", F.col(date_col).alias("_d"), F.lit(0).alias("_kind"), "probe_id")
    w = (Window.partitionBy("player_id", "season").orderBy("_d", "_kind", "probe_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = games.unionByName(marks).withColumn("_n", F.sum("_kind").over(w))
    return both.filter(F.col("_kind") == 0).select("probe_id", F.col("_n").cast("int").alias("n_before"))


def episode_windows(episodes: DataFrame, appearances: DataFrame, pre_window: int = 10,
                    post_window: int = 10) -> DataFrame:
    """Played games in the pre and post windows of each episode:
    episode_id, side ('pre' or 'post'), offset (post: 1 = return game;
    pre: -1 = last game before), and the game's statistics."""
    pre_probe = episodes.select("player_id", "season", "episode_id", "first_missed_date") \
        .withColumn("probe_id", F.concat(F.lit("pre|"), "episode_id"))
    post_probe = (episodes.filter(F.col("return_game_date").isNotNull())
                  .select("player_id", "season", "episode_id", F.col("return_game_date").alias("first_missed_date"))
                  .withColumn("probe_id", F.concat(F.lit("post|"), "episode_id")))
    probes = pre_probe.unionByName(post_probe)
    counts = _played_before(appearances, probes, "first_missed_date")
    marks = probes.join(counts, "probe_id").select(
        "player_id", "season", "episode_id", F.split_part("probe_id", F.lit("|"), F.lit(1)).alias("side"),
        "n_before")
    # Target played numbers: pre = n-(k-1) .. n ; post = n+1 .. n+post_window.
    first = lambda games: F.slice(F.sequence(F.lit(1), F.lit(max(games, 1))), 1, games)
    targets = marks.select(
        "player_id", "season", "episode_id", "side",
        F.explode(F.when(F.col("side") == "pre", first(pre_window)).otherwise(first(post_window)))
        .alias("k"), "n_before")
    targets = targets.select(
        "player_id", "season", "episode_id", "side",
        F.when(F.col("side") == "pre", -F.col("k")).otherwise(F.col("k")).alias("offset"),
        F.when(F.col("side") == "pre", F.col("n_before") - F.col("k") + 1)
        .otherwise(F.col("n_before") + F.col("k")).alias("played_no"))
    targets = targets.filter(F.col("played_no") >= 1)
    numbered = played_numbering(appearances).select(
        "player_id", "season", "played_no", "game_id", "team_id", "goals", "assists", "toi_seconds")
    return targets.join(numbered, ["player_id", "season", "played_no"])


def pre_post_metrics(episodes: DataFrame, appearances: DataFrame, pre_window: int = 10,
                     post_window: int = 10) -> DataFrame:
    """Points per 60 in the windows before and after each episode."""
    rows = episode_windows(episodes, appearances, pre_window, post_window)
    pts = F.col("goals") + F.col("assists")
    agg = rows.groupBy("episode_id").agg(
        F.count_if(F.col("side") == "pre").alias("pre_games"),
        F.sum(F.when(F.col("side") == "pre", pts)).alias("pre_pts"),
        F.sum(F.when(F.col("side") == "pre", F.col("toi_seconds"))).alias("pre_toi"),
        F.count_if(F.col("side") == "post").alias("post_games"),
        F.sum(F.when(F.col("side") == "post", pts)).alias("post_pts"),
        F.sum(F.when(F.col("side") == "post", F.col("toi_seconds"))).alias("post_toi"))
    out = episodes.select("episode_id").join(agg, "episode_id", "left")
    pre_rate = per_60("pre_pts", "pre_toi")
    post_rate = per_60("post_pts", "post_toi")
    return out.select(
        "episode_id", F.coalesce("pre_games", F.lit(0)).cast("int").alias("pre_games"),
        pre_rate.alias("pre_points_per_60"),
        F.coalesce("post_games", F.lit(0)).cast("int").alias("post_games"),
        post_rate.alias("post_points_per_60"), (post_rate - pre_rate).alias("delta"))


def post_games(episodes: DataFrame, appearances: DataFrame, post_window: int = 10) -> DataFrame:
    """Post-window games of every episode, with the episode's team."""
    rows = episode_windows(episodes, appearances, 0, post_window).filter(F.col("side") == "post")
    ep = episodes.select("episode_id", F.col("team_id").alias("episode_team_id"))
    return rows.drop("team_id").join(ep, "episode_id")


def recovery_curve(episodes: DataFrame, appearances: DataFrame, post_window: int = 10) -> DataFrame:
    """Points per 60 by games since return, per episode team and league-wide."""
    rows = post_games(episodes, appearances, post_window).select(
        F.col("episode_team_id").alias("team_id"), "offset", (F.col("goals") + F.col("assists")).alias("pts"),
        "toi_seconds")
    agg = rows.groupingSets([["team_id", "offset"], ["offset"]], "team_id", "offset").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("pts").alias("pts"), F.sum("toi_seconds").alias("toi"))
    return agg.select(F.col("team_id").cast("int"), F.col("offset").cast("int"),
                      F.col("n_games").cast("bigint"), per_60("pts", "toi").alias("points_per_60"))


def scoring_leaders(metrics: DataFrame, min_games: int = 20, top: int = 10) -> DataFrame:
    """Top players by points per 60 per season among regulars."""
    eligible = metrics.filter((F.col("games") >= min_games) & F.col("points_per_60").isNotNull())
    out = top_n_per_group(eligible, ["season"], [F.col("points_per_60").desc(), F.col("player_id").asc()], top)
    return out.select("season", F.col("rank").cast("int"), "player_id", "games", "points_per_60")


def season_scoring_rollup(clean_log: DataFrame, rosters: DataFrame) -> DataFrame:
    """Scoring by season, team and position with team, season and grand
    totals, one grouping-sets aggregate."""
    pos = (rosters.select("player_id", "season", "team_id", normalise_code("position").alias("position"))
           .groupBy("player_id", "season", "team_id").agg(F.min("position").alias("position")))
    rows = clean_log.join(pos, ["player_id", "season", "team_id"], "left").withColumn(
        "position", F.coalesce("position", F.lit("UNKNOWN")))
    sets = [["season", "team_id", "position"], ["season", "team_id"], ["season"], []]
    agg = rows.groupingSets(sets, "season", "team_id", "position").agg(
        F.grouping_id("season", "team_id", "position").alias("_g"),
        F.count(F.lit(1)).alias("player_games"), F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"), F.sum("toi_seconds").alias("toi_total"))
    level = (F.when(F.col("_g") == 0, "team_position").when(F.col("_g") == 1, "team")
             .when(F.col("_g") == 3, "season").otherwise("all"))
    return agg.select(
        level.alias("level"), F.col("season").cast("int"), F.col("team_id").cast("int"), "position",
        F.col("player_games").cast("bigint"), F.col("goals").cast("bigint"), F.col("assists").cast("bigint"),
        (F.col("goals") + F.col("assists")).cast("bigint").alias("points"), F.col("toi_total").cast("bigint"))


def age_curves(metrics: DataFrame, skaters: DataFrame, first: int | None = 2023) -> DataFrame:
    """Weighted mean change in points per 60 from one season to the next, by age in the earlier one.

    ``first`` is the earlier season; None takes all pairs of consecutive seasons."""
    m = metrics.filter(F.col("points_per_60").isNotNull())
    a = (m if first is None else m.filter(F.col("season") == first)).select("player_id", "season", F.col("points_per_60").alias("r1"),
                                                  F.col("toi_total").alias("t1"))
    b = m.select("player_id", (F.col("season") - 1).alias("season"), F.col("points_per_60").alias("r2"),
                                                   F.col("toi_total").alias("t2"))
    births = skaters.filter(F.col("birth_date").isNotNull()).groupBy("player_id").agg(
        F.min("birth_date").alias("birth_date"))
    both = a.join(b, ["player_id", "season"]).join(births, "player_id").select(
        age_on_oct1("birth_date", F.col("season")).alias("age"),
        (F.col("r2") - F.col("r1")).alias("d"), F.least("t1", "t2").cast("double").alias("w"))
    agg = both.groupBy("age").agg(F.count(F.lit(1)).alias("n_players"), F.sum(F.col("d") * F.col("w")).alias("dw"),
                                  F.sum("w").alias("w"))
    return agg.select("age", F.col("n_players").cast("bigint"), ratio_or_null("dw", "w").alias("mean_delta"))


def approx_rate_percentiles(metrics: DataFrame, rosters: DataFrame, min_games: int = 20,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of points per 60 per
    season and forward/defence group (relative rank error 1/accuracy)."""
    pos = rosters.select("player_id", "season", normalise_code("position").alias("p")).groupBy(
        "player_id", "season").agg(F.max((F.col("p") == "D").cast("int")).alias("d"),
                                   F.max(F.col("p").isin("C", "L", "R").cast("int")).alias("f"))
    grp = F.when(F.col("d") == 1, "D").when(F.col("f") == 1, "F")
    rows = (metrics.filter((F.col("games") >= min_games) & F.col("points_per_60").isNotNull())
            .join(pos, ["player_id", "season"]).withColumn("position_group", grp)
            .filter(F.col("position_group").isNotNull()))
    q = F.percentile_approx("points_per_60", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("season", "position_group").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("season", "position_group", F.col("n").cast("bigint"),
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def with_without_player(appearances: DataFrame, team_schedule: DataFrame, keyed_shots: DataFrame) -> DataFrame:
    """A team's share of expected goals in the games a skater played against those they missed.

    ``keyed_shots`` have team_id and x_goal.  Expected goals are first summed
    per team and game, so appearances meet one small row per game."""
    per_game = (keyed_shots.where("team_id IS NOT NULL").groupBy("game_id", "team_id").agg(F.sum("x_goal").alias("xg"))
                .groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("team_id", "xg"))).alias("by_team")))
    amount = lambda team: F.coalesce(F.col("by_team")[F.col(team)], F.lit(0.0))
    games = (team_schedule.join(per_game, "game_id")
             .select("team_id", "season", "game_id", amount("team_id").alias("xg_for"), amount("opponent_id").alias("xg_against"))
             .where("xg_for <> 0 OR xg_against <> 0"))
    rows = appearances.select("player_id", "season", "team_id", "game_id", "played").join(games, ["team_id", "season", "game_id"])

    def share(when: Column) -> Column:
        own, against = F.sum(F.when(when, F.col("xg_for"))), F.sum(F.when(when, F.col("xg_against")))
        return own / (own + against)

    played = F.col("played")
    return (rows.groupBy("player_id", "season", "team_id")
            .agg(F.count_if(played).alias("games_with"), F.count_if(~played).alias("games_without"),
                 share(played).alias("xg_share_with"), share(~played).alias("xg_share_without"))
            .where("games_with > 0 AND games_without > 0")
            .withColumn("delta", F.col("xg_share_with") - F.col("xg_share_without")))
