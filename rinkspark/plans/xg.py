"""Expected-goal models and evaluation of the feed's own values.

Models learn P(goal) from pre-shot features only: location, distance,
angle, shot type, period, game time, time and distance since the previous
event and its kind, and score state.  Outcome columns (goal, event, shot
on goal) and the vendor's probabilities are never features.  Training uses
one season and scoring the next, with Spark ML pipelines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.functions.text import normalise_code
from rinkspark.operators.stats import exact_auc, log_loss_term
from rinkspark.session import stored
from rinkspark.sources.shots import feed_in_season

NUMERIC_FEATURES = ["x_adj", "y_abs", "distance", "angle", "period", "game_time", "since_last",
                    "dist_last", "speed_last", "score_diff", "since_last_missing", "dist_last_missing"]
CATEGORICAL_FEATURES = ["shot_type_n", "last_event"]


def model_shots(feed: DataFrame) -> DataFrame:
    """Distinct in-season shots with label and pre-shot features."""
    rows = feed_in_season(feed).dropDuplicates(["source_file", "shotID"])
    dx = F.lit(89.0) - F.col("xCordAdjusted")
    diff = (F.col("homeTeamGoals") - F.col("awayTeamGoals")).cast("double")
    return rows.select(
        "source_file", F.col("shotID").cast("bigint").alias("shot_id"), "season",
        F.col("goal").cast("double").alias("label"), F.col("xGoal").alias("x_goal"),
        F.coalesce(F.col("xCordAdjusted"), F.lit(0.0)).alias("x_adj"),
        F.coalesce(F.abs(F.col("yCordAdjusted")), F.lit(0.0)).alias("y_abs"),
        F.coalesce(F.sqrt(dx * dx + F.col("yCordAdjusted") ** 2), F.lit(0.0)).alias("distance"),
        F.coalesce(F.degrees(F.atan2(F.abs(F.col("yCordAdjusted")), dx)), F.lit(0.0)).alias("angle"),
        F.coalesce(F.col("period").cast("double"), F.lit(0.0)).alias("period"),
        F.coalesce(F.col("time").cast("double"), F.lit(0.0)).alias("game_time"),
        F.coalesce(F.col("timeSinceLastEvent").cast("double"), F.lit(0.0)).alias("since_last"),
        F.coalesce(F.col("distanceFromLastEvent"), F.lit(0.0)).alias("dist_last"),
        F.coalesce(F.col("speedFromLastEvent"), F.lit(0.0)).alias("speed_last"),
        F.coalesce(F.when(F.col("team") == F.col("homeTeamCode"), diff).otherwise(-diff), F.lit(0.0)).alias("score_diff"),
        F.col("timeSinceLastEvent").isNull().cast("double").alias("since_last_missing"),
        F.col("distanceFromLastEvent").isNull().cast("double").alias("dist_last_missing"),
        F.coalesce(normalise_code("shotType"), F.lit("<null>")).alias("shot_type_n"),
        F.coalesce(normalise_code("lastEventCategory"), F.lit("<null>")).alias("last_event"))


def _stages(model: str):
    idx = [StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                         handleInvalid="keep")]
    if model == "logistic":
        ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
        num = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="num_raw")
        scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
        feats = VectorAssembler(inputCols=["num"] + [f"{c}_v" for c in CATEGORICAL_FEATURES], outputCol="features")
        clf = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4)
        return idx + [ohe, num, scale, feats, clf]
    feats = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_i" for c in CATEGORICAL_FEATURES], outputCol="features")
    clf = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1,
                        subsamplingRate=0.8, seed=11, maxBins=64)
    return idx + [feats, clf]


def fit_and_score(shots: DataFrame, model: str = "logistic", train_season: int = 2023,
                  test_season: int = 2024) -> DataFrame:
    """Train on one season and score every shot of the next:
    source_file, shot_id, label, x_goal, p_goal."""
    train = shots.filter(F.col("season") == train_season)
    test = shots.filter(F.col("season") == test_season)
    fitted = Pipeline(stages=_stages(model)).fit(train)
    scored = fitted.transform(test)
    return scored.select("source_file", "shot_id", "label", "x_goal",
                         vector_to_array("probability")[1].alias("p_goal"))


def xg_model(feed: DataFrame, model: str = "logistic") -> DataFrame:
    """Goal probability for every shot of the test season."""
    return fit_and_score(stored(model_shots(feed), "model-shots"), model).select("source_file", "shot_id", "p_goal")


def _score_table(scored: DataFrame, name: str, p: str) -> DataFrame:
    base = scored.withColumn("model", F.lit(name))
    metrics = base.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                                        F.avg(log_loss_term(F.col(p), F.col("label"))).alias("log_loss"))
    auc = exact_auc(base, ["model"], p, "label", bounds=(0.0, 1.0))
    return metrics.join(auc, "model")


def xg_model_comparison(feed: DataFrame) -> DataFrame:
    """Log loss and ROC area of a logistic model, a boosted-tree model and
    the feed's own values on the test season."""
    shots = stored(model_shots(feed), "model-shots")
    out = None
    for name in ("logistic", "gbt"):
        t = _score_table(fit_and_score(shots, name), name, "p_goal")
        out = t if out is None else out.unionByName(t)
    vendor_rows = shots.filter((F.col("season") == 2024) & F.col("x_goal").isNotNull()
                               & (F.col("x_goal") > 0) & (F.col("x_goal") < 1))
    return out.unionByName(_score_table(vendor_rows, "vendor", "x_goal"))


def xg_divergences(scored: DataFrame, feed: DataFrame, features: DataFrame) -> DataFrame:
    """Where a model and the feed's own values diverge, by shot type and ten-foot distance band.

    ``scored`` has p_goal per shot, ``features`` the distance.  ``nearer``
    tells whose mean lies closer to the goal rate; shots without a value of
    the feed are left out, and a missing type or distance is a group of its own."""
    own = scored.select("source_file", F.col("shot_id").alias("shotID"), "p_goal")
    values = feed.where("xGoal IS NOT NULL").groupBy("source_file", "shotID").agg(
        F.min(F.struct(normalise_code("shotType").alias("shot_type"), "goal", "xGoal")).alias("v"))
    shots = (own.join(values, ["source_file", "shotID"]).join(features.select("source_file", "shotID", "distance"), ["source_file", "shotID"])
             .select("v.*", "p_goal", F.floor(F.col("distance") / 10).cast("int").alias("distance_band")))
    means = shots.groupBy("shot_type", "distance_band").agg(
        F.count(F.lit(1)).alias("n_shots"), F.avg("goal").alias("goal_rate"), F.avg("xGoal").alias("vendor_mean"),
        F.avg("p_goal").alias("own_mean"))
    own_off, vendor_off = (F.abs(F.col(c) - F.col("goal_rate")) for c in ("own_mean", "vendor_mean"))
    return means.withColumn("gap", F.col("own_mean") - F.col("vendor_mean")).withColumn(
        "nearer", F.when(own_off < vendor_off, "own").when(vendor_off < own_off, "vendor").otherwise("equal"))


def baseline_log_loss(shots: DataFrame, train_season: int = 2023, test_season: int = 2024) -> DataFrame:
    """Log loss on the test season of the training season's goal rate."""
    rate = shots.filter(F.col("season") == train_season).agg(F.avg("label")).scalar()
    test = shots.filter(F.col("season") == test_season).withColumn("r", rate)
    return test.agg(F.avg(log_loss_term(F.col("r"), F.col("label"))).alias("log_loss"))


def vendor_xg_evaluation(loaded: DataFrame) -> DataFrame:
    """Per season: shots, goal rate, log loss and ROC area of the feed's xG."""
    rows = loaded.filter(F.col("x_goal").isNotNull() & (F.col("x_goal") > 0) & (F.col("x_goal") < 1))
    y = F.col("goal").cast("double")
    p = F.col("x_goal")
    base = rows.groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_shots"), F.avg(y).alias("goal_rate"),
        F.avg(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("log_loss"))
    return base.join(exact_auc(rows, ["season"], "x_goal", "goal", bounds=(0.0, 1.0)), "season").select(
        "season", "n_shots", "goal_rate", "log_loss", "auc")


def vendor_xg_calibration(loaded: DataFrame) -> DataFrame:
    """Observed goal rate against mean xG in ten equal-width bins."""
    rows = loaded.filter(F.col("x_goal").isNotNull())
    b = F.least(F.floor(F.col("x_goal") * 10), F.lit(9)).cast("int")
    agg = rows.groupBy("season", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_shots"), F.avg("x_goal").alias("mean_x_goal"),
        F.avg(F.col("goal").cast("double")).alias("goal_rate"))
    return agg
