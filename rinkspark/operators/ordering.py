"""Keyed reductions by an order column.

All of these are plain aggregations, so Spark runs a partial aggregate
before the shuffle: a key with very many rows (for example a group of exact
copies) is reduced map-side and never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_last_by(df: DataFrame, keys: list[str], order: str | Column,
                  first_cols: list[str], last_cols: list[str]) -> DataFrame:
    """One row per key: ``first_cols`` from the row earliest in ``order``
    and ``last_cols`` from the latest row.  ``order`` must be a total order
    within a key (a struct of tie-breakers is fine)."""
    o = F.col(order) if isinstance(order, str) else order
    aggs = []
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), o).alias("_first"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*last_cols), o).alias("_last"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in last_cols]
    return out.select(*cols)


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One whole row per key: the row greatest in ``order_cols``, ties broken
    by the remaining columns so the choice is deterministic.  Exact copies
    collapse to one row."""
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + others])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_cols + others]) \
        .select(*df.columns)


def earliest_and_latest(df: DataFrame, keys: list[str], order_col: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the earliest and the latest row by
    ``order_col`` as ``first_<c>`` and ``last_<c>``, with both order values."""
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    sel = [F.col(k) for k in keys]
    sel += [F.col(f"_lo.{order_col}").alias(f"first_{order_col}"), F.col(f"_hi.{order_col}").alias(f"last_{order_col}")]
    for c in cols:
        sel += [F.col(f"_lo.{c}").alias(f"first_{c}"), F.col(f"_hi.{c}").alias(f"last_{c}")]
    return out.select(*sel)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Spark plans a filter on ``row_number() <= n`` as a per-partition
    group limit before the shuffle, so each task only ships its own top n.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
