"""Gaps and islands: maximal runs of consecutive rows that share a flag.

Runs are found with window functions partitioned by the caller's group
keys, so each group is one sorted partition slice; groups are small
(a player's games in a season, a player's capture days), and no group is
ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def runs_of_false(df: DataFrame, group: list[str], order: list[str], flag: str,
                  carry_next: list[str]) -> DataFrame:
    """Maximal runs of rows where ``flag`` is false, within ``group`` in
    ``order``.

    Returns one row per run with the group keys, ``run_length``, the first
    and last row's ``order`` columns and any ``carry_next`` columns of the
    row right after the run (NULL when the run ends its group), prefixed
    ``first_``, ``last_`` and ``next_``.  ``lead`` is taken before the
    filter, so the next row is the next row of the group, whatever its flag.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    marked = (df.withColumn("_run", F.sum(F.col(flag).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead(F.struct(*carry_next)).over(w)))
    missed = marked.filter(~F.col(flag))
    key = F.struct(*order)
    payload = F.struct(*order, "_next")
    agg = missed.groupBy(*group, "_run").agg(
        F.count(F.lit(1)).alias("run_length"),
        F.min_by(payload, key).alias("_first"),
        F.max_by(payload, key).alias("_last"))
    cols = [F.col(g) for g in group] + [F.col("run_length").cast("int")]
    cols += [F.col(f"_first.{c}").alias(f"first_{c}") for c in order]
    cols += [F.col(f"_last.{c}").alias(f"last_{c}") for c in order]
    cols += [F.col(f"_last._next.{c}").alias(f"next_{c}") for c in carry_next]
    return agg.select(*cols)


def consecutive_runs(df: DataFrame, group: list[str], index: str) -> DataFrame:
    """Runs of consecutive integer ``index`` values per group.

    Rows must be distinct per (group, index).  Returns group keys,
    ``run_start``, ``run_end`` (inclusive) and ``run_length``.
    """
    w = Window.partitionBy(*group).orderBy(index)
    tagged = df.withColumn("_island", F.col(index) - F.row_number().over(w))
    return (tagged.groupBy(*group, "_island")
            .agg(F.min(index).alias("run_start"), F.max(index).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("run_length"))
            .drop("_island"))


def dense_index(df: DataFrame, group: list[str], order: Column | str, name: str) -> DataFrame:
    """Number the distinct ``order`` values 1..n within each group."""
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn(name, F.row_number().over(w))
