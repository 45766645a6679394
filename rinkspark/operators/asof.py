"""As-of join: give each row the latest earlier row of another table with the same keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def span_of_days(time: Column, days: int = 30) -> Column:
    """Number of the 30-day span that a date falls in."""
    return F.floor(F.unix_date(time) / days)


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], time: str, values: list[str],
                  span=span_of_days) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the last row of ``right`` with equal keys and an earlier ``time``.

    Both tables have ``keys`` and ``time``; ``right`` has one row per key and
    time.  Rows without an earlier one, or with a null key or time, get nulls.
    Equal times do not match.

    A key's rows are cut into spans of time, so a key with very many rows is
    spread over tasks.  Within a span, rows are merged in order of time; what
    was last known at its beginning comes from a small table with one row per
    key and span.  ``span`` maps a time to a number that rises with it.
    """
    row = F.struct(*[F.col(c) for c in left.columns]).alias("row")
    value = F.struct(*[F.col(c) for c in values]).alias("value")
    spanned = [*keys, span(F.col(time)).alias("span")]
    no_row, no_value = F.lit(None).cast(left.select(row).schema["row"].dataType), F.lit(None).cast(
        right.select(value).schema["value"].dataType)
    # Rows without a key match nothing; they stay out of the merge, where they would form one large group.
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*keys, time])
    usable = right.where(known)
    merged = left.where(known).select(*spanned, F.col(time).alias("at"), F.lit(0).alias("side"), row, no_value.alias("value")).unionByName(
        usable.select(*spanned, F.col(time).alias("at"), F.lit(1).alias("side"), no_row.alias("row"), value))
    # At equal times, rows of the left side come first and so do not see the others.
    so_far = Window.partitionBy(*keys, "span").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where("side = 0")

    ends = merged.groupBy(*keys, "span").agg(F.max_by("value", F.when(F.col("side") == 1, F.col("at"))).alias("value"))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*keys, "span", F.last("value", ignorenulls=True).over(earlier).alias("before"))
    found = local.join(before, [*keys, "span"], "left").select("row", F.coalesce("value", "before").alias("value"))
    found = found.unionByName(left.where(f"NOT ({known})").select(row, no_value.alias("value")))
    return found.select("row.*", *[F.col(f"value.{c}").alias(c) for c in values])
