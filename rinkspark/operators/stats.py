"""Distributed scoring statistics for probability forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15


def log_loss_term(p: Column, y: Column) -> Column:
    """Per-row log loss of probability ``p`` for 0/1 outcome ``y``,
    with p clipped into [1e-15, 1 - 1e-15]."""
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.ln(q) + (1 - y) * F.ln(1 - q))


def exact_auc(df: DataFrame, group: list[str], score: str, label: str, buckets: int = 100_000,
              bounds: tuple[float, float] | None = None) -> DataFrame:
    """Area under the ROC curve per group: the probability that a random
    positive scores above a random negative, ties counting one half.

    Exact and distributed: scores are cut into fixed-width buckets over
    [min, max] of the group; negatives below a bucket come from a prefix
    sum over bucket totals, negatives below a score inside its bucket from
    a window per (group, bucket).  No task sees more than one bucket's
    distinct scores.  NULL when a group lacks positives or negatives.

    ``bounds`` may give a known score range (such as 0 and 1 for
    probabilities); the bucket range then needs no pass of its own.  Scores
    outside it fall into the end buckets, so the result stays exact."""
    if bounds is None:
        rng = df.groupBy(*group).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
        # One row per group: small by construction.
        df = df.join(F.broadcast(rng), group)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
    width = (hi - lo) / buckets
    b = F.when(width > 0, F.least(F.greatest(F.floor((F.col(score) - lo) / width), F.lit(0)), F.lit(buckets - 1))) \
        .otherwise(F.lit(0)).cast("long")
    rows = df.select(*group, F.col(score).alias("_s"), b.alias("_b"), F.col(label).cast("int").alias("_y"))
    per_score = rows.groupBy(*group, "_b", "_s").agg(F.sum("_y").alias("_pos"),
                                                     F.sum(1 - F.col("_y")).alias("_neg"))
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_neg_before", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    ws = Window.partitionBy(*group, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_within", F.coalesce(F.sum("_neg").over(ws), F.lit(0)))
    j = per_score.join(per_bucket.select(*group, "_b", "_neg_before"), [*group, "_b"])
    wins = F.col("_pos") * (F.col("_neg_before") + F.col("_neg_within") + 0.5 * F.col("_neg"))
    agg = j.groupBy(*group).agg(F.sum(wins.cast("double")).alias("_w"), F.sum("_pos").alias("_p"),
                                F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n")))
    return agg.select(*group, auc.alias("auc"))
