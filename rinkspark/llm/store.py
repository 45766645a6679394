"""Intermediate tables on shared storage, and joins whose small side has a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkspark.session import new_run_dir

#: A written table of at most this many rows of a few numbers (tens of MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet under the session's shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the
    table's true size, so that joins with small tables become broadcasts.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(table: DataFrame) -> DataFrame:
    """Mark a written, narrow table for broadcast if its row count allows it; else leave it to the planner."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def null_key(column: str) -> Column:
    """A never-null join and grouping key for a nullable string column: null and text stay apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
