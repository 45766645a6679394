"""Differences between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], ignoring: tuple[str, ...] = ()) -> DataFrame:
    """One row per key whose row was added, removed or changed.

    Both states have the same columns and hold a key once.  Beside the keys
    there are ``change``, ``changed_columns`` (names in alphabetical order,
    null unless changed) and ``row``, the new row as a struct (null if
    removed).  Two nulls are equal.  Columns in ``ignoring`` are not compared.
    Both states meet in one aggregate, which needs one shuffle and takes null
    keys like any other."""
    compared = sorted(c for c in new.columns if c not in keys and c not in ignoring)
    row = F.struct(*new.columns)
    both = (old.select(*keys, row.alias("old_row"), F.lit(None).cast(new.select(row.alias("r")).schema["r"].dataType).alias("row"))
            .unionAll(new.select(*keys, F.lit(None).cast(old.select(row.alias("r")).schema["r"].dataType), row)))
    met = both.groupBy(*keys).agg(F.max("old_row").alias("old_row"), F.max("row").alias("row"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"old_row.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in compared])
    return (met.withColumn("change", F.when(F.col("old_row").isNull(), "added").when(F.col("row").isNull(), "removed")
                           .when(differing != "", "changed"))
            .where("change IS NOT NULL")
            .select(*keys, "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"), "row"))
