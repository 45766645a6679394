"""Season-to-season projection of scoring and translation between leagues.

A player's league in a season is the league of his team's schedule
documents.  Translation factors compare the same players' points per 60 in
consecutive seasons, grouped by the pair of leagues, weighted by the
smaller ice time; a projection regresses a player's past rates toward the
league mean and applies the age change of the age curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.functions.rates import per_60, ratio_or_null
from rinkspark.functions.seasons import age_on_oct1, start_year

#: Ice time, in seconds, of league-average scoring added to every projection.
PRIOR_TOI_SECONDS = 60_000


def team_leagues(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """(season, team_id, league_code) from the games listed in each league's documents."""
    from rinkspark.sources.schedule import listings
    rows, _ = listings(docs)
    per = rows.select("league_code", start_year("season").alias("season"), F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id")), F.struct(F.col("away_team_id").alias("team_id")))))
    return per.groupBy("season", "team_id").agg(F.min("league_code").alias("league_code"))


def league_scoring(clean_log: DataFrame, leagues: DataFrame) -> DataFrame:
    """Games, points and ice time of each player-season, apart for each league he played in."""
    j = clean_log.join(leagues, ["season", "team_id"], "left").withColumn(
        "league_code", F.coalesce("league_code", F.lit("unknown")))
    per = j.groupBy("player_id", "season", "league_code").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("goals") + F.col("assists")).alias("points"),
        F.sum("toi_seconds").alias("toi"))
    return per.withColumn("points_per_60", per_60("points", "toi"))


def player_league_seasons(clean_log: DataFrame, leagues: DataFrame) -> DataFrame:
    """Points, ice time and league per player-season (main league by games)."""
    per = league_scoring(clean_log, leagues)
    main = per.groupBy("player_id", "season").agg(
        F.max(F.struct("games", "league_code")).alias("_m"), F.sum("points").alias("points"),
        F.sum("toi").alias("toi"), F.sum("games").alias("games"))
    return main.select("player_id", "season", F.col("_m.league_code").alias("league_code"), "games", "points", "toi",
                       per_60("points", "toi").alias("points_per_60"))


def league_translation(seasons: DataFrame) -> DataFrame:
    """Factor by which points per 60 change from one league-season to the
    next for players seen in both, per (from_league, to_league)."""
    a = seasons.filter(F.col("points_per_60").isNotNull()).alias("a")
    b = seasons.filter(F.col("points_per_60").isNotNull()).alias("b")
    pairs = a.join(b, (F.col("a.player_id") == F.col("b.player_id")) & (F.col("b.season") == F.col("a.season") + 1))
    w = F.least(F.col("a.toi"), F.col("b.toi")).cast("double")
    agg = pairs.groupBy(F.col("a.league_code").alias("from_league"), F.col("b.league_code").alias("to_league")).agg(
        F.count(F.lit(1)).alias("n_players"), F.sum(w * F.col("a.points_per_60")).alias("_from"),
        F.sum(w * F.col("b.points_per_60")).alias("_to"), F.sum(w).alias("weight"))
    return agg.select("from_league", "to_league", F.col("n_players").cast("bigint"),
                      ratio_or_null("_from", "weight").alias("from_points_per_60"),
                      ratio_or_null("_to", "weight").alias("to_points_per_60"),
                      ratio_or_null("_to", "_from").alias("factor"))


def season_projection(seasons: DataFrame, skaters: DataFrame, age_curve: DataFrame) -> DataFrame:
    """Next-season points per 60 for every player of the latest season:
    all seasons' points and ice time, each season weighing four fifths of the
    one after it, plus PRIOR_TOI_SECONDS at the league's mean rate, then the
    age curve's change from the player's age in the latest season."""
    latest = seasons.agg(F.max("season")).scalar()
    s = seasons.withColumn("w", 5 * F.pow(F.lit(0.8), latest - F.col("season")))
    league_mean = seasons.filter(F.col("season") == latest).groupBy("league_code").agg(
        ratio_or_null(F.sum("points"), F.sum("toi")).alias("league_rate"))
    cur = seasons.filter(F.col("season") == latest).select("player_id", "league_code", "season")
    hist = s.groupBy("player_id").agg(F.sum(F.col("w") * F.col("points")).alias("wp"),
                                      F.sum(F.col("w") * F.col("toi")).alias("wt"))
    births = skaters.filter(F.col("birth_date").isNotNull()).groupBy("player_id").agg(F.min("birth_date").alias("b"))
    j = cur.join(hist, "player_id").join(league_mean, "league_code", "left").join(births, "player_id", "left")
    j = j.withColumn("age", age_on_oct1("b", F.col("season")))
    j = j.join(age_curve.select("age", F.col("mean_delta").alias("age_delta")), "age", "left")
    base = ratio_or_null(F.col("wp") + F.coalesce("league_rate", F.lit(0.0)) * PRIOR_TOI_SECONDS,
                         F.col("wt") + PRIOR_TOI_SECONDS) * 3600
    return j.select("player_id", (F.col("season") + 1).alias("projected_season"), "league_code", "age",
                    base.alias("base_points_per_60"), F.coalesce("age_delta", F.lit(0.0)).alias("age_adjustment"),
                    (base + F.coalesce("age_delta", F.lit(0.0))).alias("projected_points_per_60"))
