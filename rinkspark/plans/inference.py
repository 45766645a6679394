"""Recovery models: bootstrap bands for the league recovery curve, a
random-intercept mixed model and the cluster-robust least-squares fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkspark.functions.rates import per_60
from rinkspark.functions.seasons import age_on_oct1
from rinkspark.operators.linear import ols_cluster_robust, random_intercept_reml
from rinkspark.operators.resample import bootstrap_ratio
from rinkspark.plans.performance import post_games

TERMS = ["intercept", "offset", "age", "is_defence", "is_2024"]
_FIT = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                     T.StructField("std_error", T.DoubleType())])


def bootstrap_ci(episodes: DataFrame, appearances: DataFrame, replicates: int = 1000, seed: int = 7,
                 post_window: int = 10) -> DataFrame:
    """95% percentile bands of league points per 60 by games since return,
    resampling players with replacement."""
    rows = post_games(episodes, appearances, post_window)
    cells = rows.groupBy("player_id", "offset").agg(
        F.sum(F.col("goals") + F.col("assists")).cast("double").alias("pts"),
        F.sum("toi_seconds").cast("double").alias("toi"))
    cells = cells.fillna(0.0, ["pts", "toi"])
    est = rows.groupBy("offset").agg(F.sum(F.col("goals") + F.col("assists")).alias("p"),
                                     F.sum("toi_seconds").alias("t")).select(
        "offset", per_60("p", "t").alias("estimate"))
    band = bootstrap_ratio(cells, "player_id", "offset", "pts", "toi", replicates, seed)
    band = band.select("offset", (F.col("lo") * 3600).alias("lo"), (F.col("hi") * 3600).alias("hi"), "replicates")
    return est.join(band, "offset", "left").select(F.col("offset").cast("int"), "estimate", "lo", "hi",
                                                   F.coalesce("replicates", F.lit(0)).cast("int").alias("replicates"))


def model_rows(episodes: DataFrame, appearances: DataFrame, skaters: DataFrame, post_window: int = 10) -> DataFrame:
    """Post-return games with positive ice time and the model's columns."""
    rows = post_games(episodes, appearances, post_window).filter(F.col("toi_seconds") > 0)
    info = skaters.select("player_id", "season", F.col("team_id").alias("episode_team_id"), "position", "birth_date")
    rows = rows.join(info, ["player_id", "season", "episode_team_id"])
    out = rows.select(
        "player_id",
        ((F.col("goals") + F.col("assists")).cast("double") * 3600 / F.col("toi_seconds")).alias("y"),
        F.lit(1.0).alias("intercept"), F.col("offset").cast("double").alias("offset"),
        age_on_oct1("birth_date", "season").cast("double").alias("age"),
        (F.col("position") == "D").cast("double").alias("is_defence"),
        (F.col("season") == 2024).cast("double").alias("is_2024"))
    return out.filter(F.col("age").isNotNull())


def _fit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _FIT)


def mixed_effects_fit(rows: DataFrame) -> DataFrame:
    """REML random-intercept fit: fixed effects and the two variances."""
    fit = random_intercept_reml(rows, TERMS, "y", "player_id")
    out = [(t, float(b), float(s)) for t, b, s in zip(TERMS, fit["beta"], fit["se"])]
    out += [("player_variance", fit["tau2"], None), ("residual_variance", fit["sigma2"], None)]
    return _fit_frame(rows.sparkSession, out)


def cluster_robust_ols(rows: DataFrame) -> DataFrame:
    """Least squares with standard errors clustered by player."""
    fit = ols_cluster_robust(rows, TERMS, "y", "player_id")
    return _fit_frame(rows.sparkSession, [(t, float(b), float(s)) for t, b, s in zip(TERMS, fit["beta"], fit["se"])])
