"""Spells of sustained pressure: a team's shots in quick succession within a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.plans import ingest
from rinkspark.session import stored
from rinkspark.sources import shots
from rinkspark.warehouse import Warehouse

#: Greatest number of seconds between neighbouring shots of a spell.
MAX_GAP = 30
#: Shots seen so far, with the load that brought each; shots that changed a spell which was already published.
SHOTS_SEEN, LATE_SHOTS, SPELLS = "raw.spell_shots", "raw.spell_shots_late", "mart.pressure_spells"

_SHOT_KEY = ["source_file", "shotID"]
_GROUP = ["game_id", "team", "period"]
_SHOT_COLUMNS = [*_SHOT_KEY, *_GROUP, "time", "goal", "xGoal"]


def timed_shots(feed: DataFrame) -> DataFrame:
    """Feed rows of their file's season with a period and time; a shot that repeats counts once."""
    rest = [c for c in _SHOT_COLUMNS if c not in _SHOT_KEY]
    rows = shots.feed_in_season(feed).where("period IS NOT NULL AND time IS NOT NULL")
    return rows.groupBy(*_SHOT_KEY).agg(F.min(F.struct(*rest)).alias("s")).select(*_SHOT_KEY, "s.*")


def with_spell(timed: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Add ``start_time``, the first shot's time of the spell that a shot belongs to."""
    line = Window.partitionBy(*_GROUP).orderBy("time")
    apart = F.coalesce(F.col("time") - F.lag("time").over(line) > max_gap, F.lit(True))
    return (timed.withColumn("begins", F.when(apart, F.col("time")))
            .withColumn("start_time", F.last("begins", ignorenulls=True).over(line)).drop("begins"))


def spells(placed: DataFrame) -> DataFrame:
    """One row per spell of shots that carry their ``start_time``."""
    return placed.groupBy(*_GROUP, "start_time").agg(
        F.max("time").alias("end_time"), F.count(F.lit(1)).alias("n_shots"), F.sum("goal").cast("bigint").alias("goals"),
        F.coalesce(F.sum(F.col("xGoal").cast("decimal(20,10)")).cast("double"), F.lit(0.0)).alias("x_goals"))


def add_shots(wh: Warehouse, feed: DataFrame, load: int, max_gap: int = MAX_GAP) -> None:
    """Add feed rows, in any order, and correct the spells that they change.

    ``load`` numbers the loads; the same load may come again after a stop and
    then changes nothing.  Only the games' buckets are rewritten.  A shot that
    falls into or beside a spell of earlier loads extends it, or joins two; it
    is also listed among the late shots."""
    new = stored(timed_shots(feed).withColumn("load", F.lit(load).cast("bigint")), "spell-shots")

    def first_arrival(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else old.unionByName(new.join(old.select(*_SHOT_KEY), _SHOT_KEY, "left_anti"))

    touched = wh.merge(SHOTS_SEEN, new, ingest.game_bucket(), first_arrival)
    if not touched:
        return
    placed = stored(with_spell(wh.read_buckets(SHOTS_SEEN, touched), max_gap), "spell-shots")
    wh.merge(SPELLS, spells(placed), ingest.game_bucket(), lambda old, new: new)
    published = placed.groupBy(*_GROUP, "start_time").agg(F.min("load").alias("first_load")).where(F.col("first_load") < load)
    same_spell = [placed[c].eqNullSafe(published[c]) for c in [*_GROUP, "start_time"]]
    late = placed.where(F.col("load") == load).join(published, same_spell, "left_semi").select(*_SHOT_COLUMNS, "load")
    wh.merge(LATE_SHOTS, late, ingest.game_bucket(), ingest.replace_keys(_SHOT_KEY))
