"""Distinct shooters of a team over any period, from stored daily summaries.

A summary is a HyperLogLog sketch: a few hundred bytes from which the number
of distinct shooters is estimated, and which merges with other sketches
without counting a shooter twice.  Questions about a period merge its days and
never read the shots again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.plans import ingest
from rinkspark.session import stored
from rinkspark.warehouse import Warehouse

DAILY_SHOOTERS = "mart.daily_shooters"
#: Sketch size as a power of two; the standard error is about 0.8 %.
SKETCH_BITS = 14


def team_bucket() -> Column:
    return F.pmod(F.xxhash64("team_id"), F.lit(ingest.BUCKETS))


def daily_shooters(dated_shots: DataFrame) -> DataFrame:
    """One summary per team and day of shots with team_id, game_date and shooter_id.

    Shots without a team or date are left out.  Unattributed shots (shooter 0
    or null) add no shooter, but their day still gets a summary."""
    shooter = F.when(F.col("shooter_id") != 0, F.col("shooter_id"))
    return (dated_shots.where("team_id IS NOT NULL AND game_date IS NOT NULL").groupBy("team_id", "game_date")
            .agg(F.hll_sketch_agg(shooter, F.lit(SKETCH_BITS)).alias("shooters")))


def add_shots(wh: Warehouse, dated_shots: DataFrame) -> None:
    """Add shots to the stored summaries; shots that come again change nothing."""
    def merged(old: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if old is None else old.select(*new.columns).unionByName(new)
        return both.groupBy("team_id", "game_date").agg(F.hll_union_agg("shooters").alias("shooters"))

    wh.merge(DAILY_SHOOTERS, stored(daily_shooters(dated_shots), "daily-shooters"), team_bucket(), merged,
             sort_within=["team_id", "game_date"])


def shooters_between(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct shooters per team from the first to the last day, both included."""
    return (daily.where(F.col("game_date").between(first_day, last_day)).groupBy("team_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("shooters")).alias("n_shooters")))


def shooters_by_month_span(daily: DataFrame) -> DataFrame:
    """Estimated distinct shooters per team for every span between two months in which it has shots.

    Days are merged into months first.  Each starting month then takes up the
    later months one by one, so a span costs one merge, whatever its length."""
    months = daily.groupBy("team_id", F.trunc("game_date", "month").alias("to_month")).agg(
        F.hll_union_agg("shooters").alias("shooters"))
    starts = daily.select("team_id", F.trunc("game_date", "month").alias("from_month")).distinct()
    onwards = Window.partitionBy("team_id", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return (starts.join(months, "team_id").where("from_month <= to_month")
            .select("team_id", "from_month", "to_month",
                    F.hll_sketch_estimate(F.hll_union_agg("shooters").over(onwards)).alias("n_shooters")))
