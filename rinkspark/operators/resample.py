"""Cluster bootstrap by exact resampling of groups, on Spark.

A replicate draws as many groups as there are, uniformly with replacement.
Groups are dealt into buckets of about a thousand.  A replicate's draws are
first divided among the buckets and then, in each bucket's task, among its
groups, which gives the same distribution as drawing from all groups at once.
So draws never leave the task that holds their groups; only each bucket's sums
per replicate do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.session import stored

#: Groups per bucket, about.
BUCKET_GROUPS = 1000


def bootstrap_ratio(cells: DataFrame, key: str, cell: str, num: str, den: str, replicates: int, seed: int,
                    probabilities=(0.025, 0.975)) -> DataFrame:
    """Percentile interval of ``sum(num) / sum(den)`` per ``cell`` under a
    bootstrap of ``key`` groups.

    ``cells`` holds one row per (key, cell) with the two sums.  Returns per
    cell the lower and upper percentiles and the number of replicates used
    (replicates whose denominator is 0 are left out)."""
    cells = stored(cells.select(key, cell, num, den), "bootstrap-cells")
    total = cells.select(key).distinct().count()
    buckets = total // BUCKET_GROUPS + 1
    cells = cells.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = np.zeros(buckets)
    for row in cells.groupBy("bucket").agg(F.count_distinct(key).alias("groups")).collect():
        sizes[row.bucket] = row.groups

    def draw(table: pd.DataFrame) -> pd.DataFrame:
        bucket = int(table["bucket"].iloc[0])
        here = np.random.default_rng(seed).multinomial(total, sizes / total, size=replicates)[:, bucket]
        groups, group = np.unique(table[key], return_inverse=True)
        values, value = np.unique(table[cell], return_inverse=True)
        draws = np.random.default_rng([seed, bucket]).multinomial(here, np.full(len(groups), 1 / len(groups)))
        sums = []
        for column in (num, den):
            per_group = np.zeros((len(groups), len(values)))
            np.add.at(per_group, (group, value), table[column])
            sums.append((draws @ per_group).ravel())
        return pd.DataFrame({"replicate": np.repeat(np.arange(replicates), len(values)),
                             cell: np.tile(values, replicates), "_num": sums[0], "_den": sums[1]})

    schema = f"replicate int, {cell} {dict(cells.dtypes)[cell]}, _num double, _den double"
    rep = cells.groupBy("bucket").applyInPandas(draw, schema).groupBy("replicate", cell).agg(
        F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
    rep = rep.filter(F.col("_den") != 0).withColumn("_r", F.col("_num") / F.col("_den"))
    q = F.percentile(F.col("_r"), list(probabilities))
    return rep.groupBy(cell).agg(q.alias("_q"), F.count(F.lit(1)).cast("int").alias("replicates")).select(
        cell, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"), "replicates")
