"""Shot-level reports: distributions, leaders, goalies, grids, shares,
features, duplicates and the clean shot table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.functions.rates import ratio_or_null
from rinkspark.functions.seasons import start_year
from rinkspark.functions.text import normalise_code
from rinkspark.operators.ordering import top_n_per_group
from rinkspark.sources.shots import feed_in_season

CLEAN_SHOT_COLUMNS = ["source_file", "shot_id", "season", "game_id", "team", "shooter_id", "x_cord_adjusted",
                      "y_cord_adjusted", "shot_type", "x_goal", "goal"]


def shot_clean(loaded: DataFrame) -> DataFrame:
    """One row per (source_file, shot_id), shot type normalised.  Rows
    sharing the key are exact copies; the aggregate collapses them map-side."""
    rows = loaded.select(*[normalise_code("shot_type").alias("shot_type") if c == "shot_type" else F.col(c)
                           for c in CLEAN_SHOT_COLUMNS])
    rest = [c for c in CLEAN_SHOT_COLUMNS if c not in ("source_file", "shot_id")]
    agg = rows.groupBy("source_file", "shot_id").agg(F.min(F.struct(*rest)).alias("_r"))
    return agg.select("source_file", "shot_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def repeats_removed(loaded: DataFrame) -> DataFrame:
    """Per file: loaded rows, distinct shots and repeats removed by cleaning."""
    return loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("shot_id").alias("n_shots")) \
        .withColumn("n_removed", F.col("n_rows") - F.col("n_shots"))


def shot_type_mix(loaded: DataFrame) -> DataFrame:
    """Volume, goals, shooting percentage and mean xG per season and type."""
    agg = loaded.groupBy("season", normalise_code("shot_type").alias("shot_type")).agg(
        F.count(F.lit(1)).alias("n_shots"), F.sum("goal").alias("goals"), F.avg("x_goal").alias("mean_x_goal"))
    return agg.select("season", "shot_type", F.col("n_shots").cast("bigint"), F.col("goals").cast("bigint"),
                      ratio_or_null("goals", "n_shots").alias("goal_pct"), "mean_x_goal")


def shot_location_grid(loaded: DataFrame) -> DataFrame:
    """Volume, goals and mean xG per ten-foot cell and season."""
    agg = loaded.groupBy("season", F.floor(F.col("x_cord_adjusted") / 10).cast("int").alias("x_bin"),
                         F.floor(F.col("y_cord_adjusted") / 10).cast("int").alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n_shots"), F.sum("goal").alias("goals"), F.avg("x_goal").alias("mean_x_goal"))
    return agg.select("season", "x_bin", "y_bin", F.col("n_shots").cast("bigint"), F.col("goals").cast("bigint"),
                      "mean_x_goal")


def top_shooters(loaded: DataFrame, top: int = 20) -> DataFrame:
    """Attributed shooters with the most attempts per season."""
    per = (loaded.filter(F.col("shooter_id").isNotNull() & (F.col("shooter_id") != 0))
           .groupBy("season", "shooter_id").agg(F.count(F.lit(1)).alias("attempts"), F.sum("goal").alias("goals")))
    out = top_n_per_group(per, ["season"], [F.col("attempts").desc(), F.col("shooter_id").asc()], top)
    return out.select("season", F.col("rank").cast("int"), "shooter_id", F.col("attempts").cast("bigint"),
                      F.col("goals").cast("bigint"))


def approx_distinct_shooters(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct attributed shooters per team-season."""
    sid = F.when(F.col("shooter_id") != 0, F.col("shooter_id"))
    agg = loaded.groupBy("season", "team").agg(F.approx_count_distinct(sid, rsd).alias("n_shooters"))
    return agg.select("season", "team", F.col("n_shooters").cast("bigint"))


def approx_xg_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of xG per season and type."""
    rows = loaded.filter(F.col("x_goal").isNotNull())
    agg = rows.groupBy("season", normalise_code("shot_type").alias("shot_type")).agg(
        F.count(F.lit(1)).alias("n_shots"), F.percentile_approx("x_goal", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("season", "shot_type", F.col("n_shots").cast("bigint"), F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def team_game_xg_share(mart: DataFrame) -> DataFrame:
    """xGF% per team-game from the team-game mart."""
    # Mart values have four decimals, so the sum of the other teams is
    # formed exactly in decimal as the game total minus the team's own.
    w = Window.partitionBy("season", "game_id")
    own = F.coalesce(F.col("x_goals").cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))
    against = (F.sum(own).over(w) - own).cast("double")
    out = mart.select("season", "game_id", "team", F.col("x_goals").alias("xg_for"), against.alias("xg_against"))
    share = F.when(F.col("xg_for").isNotNull(), ratio_or_null("xg_for", F.col("xg_for") + F.col("xg_against")))
    return out.withColumn("xg_share", share)


def goalie_shot_summary(feed: DataFrame) -> DataFrame:
    """Shots faced, goals and xG against per goalie and season."""
    rows = feed_in_season(feed).filter(F.col("goalieIdForShot").isNotNull())
    agg = rows.groupBy("season", F.col("goalieIdForShot").cast("decimal(38,6)").cast("bigint").alias("goalie_id")) \
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("event").isin("SHOT", "GOAL")).alias("on_goal"),
             F.sum("goal").alias("goals_against"), F.sum("xGoal").alias("xg_against"))
    return agg.select("season", "goalie_id", F.col("attempts").cast("bigint"), F.col("on_goal").cast("bigint"),
                      F.col("goals_against").cast("bigint"), "xg_against",
                      (F.col("xg_against") - F.col("goals_against")).alias("saved_above_expected"))


def duplicate_shot_report(feed: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per shot file.

    Distinct rows are counted by a two-level aggregate: group on every
    column first (a partial aggregate that collapses copies map-side), then
    count groups per file."""
    cols = feed.columns
    distinct_rows = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = distinct_rows.groupBy("source_file").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return agg.select("source_file", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeated"))


def shot_features(feed: DataFrame) -> DataFrame:
    """Distance, angle, gap to the team's previous attempt, rebound flag and
    score state for each distinct in-season shot."""
    rows = feed_in_season(feed).dropDuplicates(["source_file", "shotID"])
    dx = F.lit(89.0) - F.col("xCordAdjusted")
    w = Window.partitionBy("source_file", "game_id", "team").orderBy("time", "shotID")
    gap = (F.col("time") - F.lag("time").over(w)).cast("int")
    diff = F.col("homeTeamGoals") - F.col("awayTeamGoals")
    return rows.select(
        "source_file", "shotID",
        F.sqrt(dx * dx + F.col("yCordAdjusted") * F.col("yCordAdjusted")).alias("distance"),
        F.degrees(F.atan2(F.abs(F.col("yCordAdjusted")), dx)).alias("angle_deg"),
        gap.alias("gap_seconds"),
        F.coalesce(gap <= 3, F.lit(False)).alias("is_rebound"),
        F.when(F.col("team") == F.col("homeTeamCode"), diff).otherwise(-diff).cast("int").alias("score_diff"))


def team_season_shot_shares(feed: DataFrame) -> DataFrame:
    """Shot, goal and xG totals for and against per league, season and team.

    Each shot is exploded once into role rows: a 'for' row of its team, an
    'against' row of the opponent, and a 'side' row for each of the home and
    away teams.  One aggregate then gives both sides' totals and the games a
    team played (distinct games where it is home or away); every team named
    by a shot gets a row, so the feed is read and shuffled once."""
    rows = feed_in_season(feed).dropDuplicates(["source_file", "shotID"])
    league = F.split_part(F.col("source_file"), F.lit("/"), F.lit(1))
    # A missing code stands for the shooting team where the other code is not its own.
    home, away = F.col("homeTeamCode"), F.col("awayTeamCode")
    opp = (F.when(home.eqNullSafe(F.col("team")), away).when(away.eqNullSafe(F.col("team")), home)
           .when(home.isNull(), away).when(away.isNull(), home))

    def role(team: Column, name: str) -> Column:
        return F.struct(team.alias("t"), F.lit(name).alias("role"))

    sides = rows.select(
        league.alias("league_code"), "season", "game_id", "goal", "xGoal",
        F.inline(F.array(role(F.col("team"), "for"), role(opp, "against"),
                         role(F.col("homeTeamCode"), "side"), role(F.col("awayTeamCode"), "side"))))
    sides = sides.filter(F.col("t").isNotNull())
    is_for, is_against = F.col("role") == "for", F.col("role") == "against"
    out = sides.groupBy("league_code", "season", F.col("t").alias("team")).agg(
        F.count_distinct(F.when(F.col("role") == "side", F.col("game_id"))).alias("games"),
        F.count_if(is_for).alias("shots_for"), F.count_if(is_against).alias("shots_against"),
        F.sum(F.when(is_for, F.col("goal"))).alias("goals_for"),
        F.sum(F.when(is_against, F.col("goal"))).alias("goals_against"),
        F.sum(F.when(is_for, F.col("xGoal"))).alias("xg_for"),
        F.sum(F.when(is_against, F.col("xGoal"))).alias("xg_against"))
    z = lambda c, t="bigint": F.coalesce(F.col(c), F.lit(0)).cast(t)
    xf, xa = z("xg_for", "double"), z("xg_against", "double")
    sf, sa = z("shots_for"), z("shots_against")
    return out.select(
        "league_code", "season", "team", z("games").alias("games"), sf.alias("shots_for"), sa.alias("shots_against"),
        z("goals_for").alias("goals_for"), z("goals_against").alias("goals_against"), xf.alias("xg_for"),
        xa.alias("xg_against"), ratio_or_null(xf, xf + xa).alias("xg_share"), ratio_or_null(sf, sf + sa).alias("shot_share"))


def clean_key_conform(loaded: DataFrame, schedule: DataFrame, *extra: str) -> DataFrame:
    """Each loaded shot with its game's date, type and numeric team id, and the shot's ``extra`` columns."""
    games = schedule.select("game_id", start_year("season").alias("season"), "game_date", "game_type",
                            "home_team_id", "home_abbrev", "away_team_id", "away_abbrev")
    j = loaded.join(games, ["game_id", "season"], "left")
    team_id = (F.when(F.col("team") == F.col("home_abbrev"), F.col("home_team_id"))
               .when(F.col("team") == F.col("away_abbrev"), F.col("away_team_id")))
    return j.select("shot_id", "season", "game_id", "team", "source_file", "game_date", "game_type",
                    team_id.cast("int").alias("team_id"), *extra)
