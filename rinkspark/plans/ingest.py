"""Loading the raw layer: schedule upsert, shot file replacement, game-log
replacement, the label list, and the full warehouse refresh.

Every writer here is safe to rerun and to restart after a stop: writes go to
new versions or new loads that become visible only after they commit (see
:mod:`rinkspark.warehouse`), and the upsert rules make a rerun over the same
inputs produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkspark import schemas
from rinkspark.functions.seasons import file_season
from rinkspark.operators.ordering import first_last_by
from rinkspark.session import stored
from rinkspark.sources import people, schedule, shots
from rinkspark.warehouse import Warehouse, new_version_id

FIXED_SCHEDULE_COLUMNS = ["season", "game_type", "game_date", "home_team_id", "home_abbrev",
                          "away_team_id", "away_abbrev"]
UPDATED_SCHEDULE_COLUMNS = ["game_state", "start_utc", "fetched_at"]
LISTING_COLUMNS = ["arrival", "file_name", "game_id", *FIXED_SCHEDULE_COLUMNS, "game_state", "start_utc"]

_ARRIVAL = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("day_pos", T.IntegerType()),
    T.StructField("game_pos", T.IntegerType()),
])


#: Buckets of tables that are merged by key.
BUCKETS = 16


def game_bucket() -> Column:
    """Bucket of a game's rows.  Games of the same weeks have neighbouring ids and mostly share a bucket."""
    return F.pmod(F.xxhash64(F.expr("game_id div 200")), F.lit(BUCKETS))


def player_bucket() -> Column:
    return F.pmod(F.xxhash64("player_id"), F.lit(BUCKETS))


def replace_keys(keys: list[str]):
    """For :meth:`Warehouse.merge`: changed rows take the place of all stored ones with the same keys."""
    def combine(old: DataFrame | None, changes: DataFrame) -> DataFrame:
        if old is None:
            return changes
        return old.join(changes.select(*keys).distinct(), keys, "left_anti").unionByName(changes)
    return combine


def _clock(clock: Column | None) -> Column:
    return (clock if clock is not None else F.current_timestamp()).cast("timestamp_ntz")


LOAD_REPORT = "raw.load_report"


def report_load(wh: Warehouse, table: str, rows: int, quarantined: int = 0) -> None:
    """Add a load's counts to the load report."""
    line = wh.spark.range(0, 1, 1, 1).select(
        F.current_timestamp().cast("timestamp_ntz").alias("loaded_at"), F.lit(table).alias("table_name"),
        F.lit(rows).cast("bigint").alias("rows_processed"), F.lit(quarantined).cast("bigint").alias("rows_quarantined"))
    line.write.parquet(f"{wh.table_path(LOAD_REPORT)}/load_id={new_version_id()}")


def load_report(wh: Warehouse) -> DataFrame:
    """Every schedule and game-log load so far with its counts; updated rows count as processed."""
    return wh.spark.read.parquet(wh.table_path(LOAD_REPORT)).drop("load_id")


# ------------------------------------------------------------------ schedule
def merge_schedule(earlier: DataFrame, new_listings: DataFrame, clock: Column | None = None) -> DataFrame:
    """Upsert ``new_listings`` into ``earlier`` rows by game_id.

    Stored rows come first in arrival order, then listings in
    (landed_at, file_name, day position, game position) order.  The first
    arrival fixes season, type, date and teams; the last sets state, start
    and fetched_at.  So a listing only updates game_state and start_utc of
    a known game, and a game untouched by the batch keeps its fetched_at.
    """
    old = earlier.select(
        F.struct(F.lit(0).alias("batch"), F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                 F.lit(None).cast("string").alias("file_name"), F.lit(0).alias("day_pos"),
                 F.lit(0).alias("game_pos")).cast(_ARRIVAL).alias("arrival"),
        *[f.name for f in schemas.SCHEDULE.fields])
    new = new_listings.select(
        F.struct(F.lit(1).alias("batch"), F.col("arrival.landed_at"), F.col("arrival.file_name"),
                 F.col("arrival.day_pos"), F.col("arrival.game_pos")).cast(_ARRIVAL).alias("arrival"),
        "game_id", *FIXED_SCHEDULE_COLUMNS, "game_state", "start_utc", _clock(clock).alias("fetched_at"))
    merged = first_last_by(old.unionByName(new), ["game_id"], "arrival",
                           FIXED_SCHEDULE_COLUMNS, UPDATED_SCHEDULE_COLUMNS)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SCHEDULE.fields])


@dataclass
class ScheduleLoad:
    listings_processed: int
    documents_quarantined: int


def load_schedule(wh: Warehouse, docs: DataFrame, clock: Column | None = None) -> ScheduleLoad:
    """Flatten landed documents, quarantine unparsable ones and upsert the
    raw schedule.  Returns the listings processed (updates included)."""
    wh.bootstrap(schemas.RAW_TABLES)
    listing_rows, bad = schedule.listings(docs)
    listing_rows = stored(schedule.complete_listings(listing_rows).select(*LISTING_COLUMNS), "schedule-listings")
    # Counts are taken with their own small jobs rather than with
    # Dataset.observe: an observation registers state on the session that
    # later closures capturing the session (Spark ML transformers) cannot
    # serialize.
    listings_n = listing_rows.count()
    wh.merge("raw.schedule", listing_rows, game_bucket(),
             lambda old, new: merge_schedule(old, new, clock), sort_within=["game_id"])
    # Quarantine: earlier entries plus new ones, each file once.
    old_q = wh.read_or_empty("raw.schedule_quarantine", schemas.SCHEDULE_QUARANTINE)
    new_q = bad.select(*schemas.SCHEDULE_QUARANTINE.names)
    quarantined_n = new_q.count()
    rest = [c for c in schemas.SCHEDULE_QUARANTINE.names if c != "file_name"]
    q = (old_q.unionByName(new_q).groupBy("file_name").agg(F.min(F.struct(*rest)).alias("_q"))
         .select("file_name", *[F.col(f"_q.{c}").alias(c) for c in rest]))
    wh.write_version("raw.schedule_quarantine", q)
    report_load(wh, "raw.schedule", listings_n, quarantined_n)
    return ScheduleLoad(listings_n, quarantined_n)


def schedule_rows(docs: DataFrame, clock: Column | None = None) -> DataFrame:
    """The raw schedule an upsert of ``docs`` into an empty table gives."""
    listing_rows = schedule.complete_listings(schedule.listings(docs)[0])
    empty = listing_rows.sparkSession.createDataFrame([], schemas.SCHEDULE)
    return merge_schedule(empty, listing_rows, clock)


# --------------------------------------------------------------------- shots
SHOTS_TABLE = "raw.shots"
SHOTS_MANIFEST = "raw.shots_manifest"
_SHOT_STORED = T.StructType(
    [f for f in schemas.SHOTS.fields if f.name not in ("season", "source_file")]
    + [T.StructField("load_id", T.StringType()), T.StructField("status", T.StringType()),
       T.StructField("season", T.IntegerType()), T.StructField("source_file", T.StringType())])
_MANIFEST_STORED = T.StructType(list(schemas.SHOTS_MANIFEST.fields) + [T.StructField("load_id", T.StringType())])


def load_shots(wh: Warehouse, feed: DataFrame, clock: Column | None = None,
               files: list[str] | None = None) -> DataFrame:
    """Load shot files, replacing each file's earlier rows.

    ``feed`` holds feed rows with ``source_file``.  All rows are written in
    one job under a new load id, partitioned by status (loaded or
    quarantined), season and file; rows of another season than their file's
    are quarantined.  After that commit, a one-row-per-file manifest names
    this load as the owner of each file, which is the atomic step: readers
    see either the old rows of a file or the new ones.  ``files`` names files
    that must be emptied even if they yield no row.  Returns the manifest
    rows of this load.
    """
    return store_shots(wh, shots.conform(feed).withColumn("fault", F.lit(None).cast("string")), clock, files)


def store_shots(wh: Warehouse, conformed: DataFrame, clock: Column | None = None,
                files: list[str] | None = None) -> DataFrame:
    """:func:`load_shots` for conformed rows with a ``fault``.

    A file with a faulty row fails as a whole: the manifest leaves it out, so
    its earlier rows stay current, and :func:`failed_shot_files` lists it."""
    wh.bootstrap(schemas.RAW_TABLES)
    spark = conformed.sparkSession
    load_id = new_version_id()
    ok = F.coalesce(F.col("season") == F.col("file_season"), F.lit(False))
    rows = conformed.select(
        *[c for c in shots.LOADED_COLUMNS if c not in ("season", "source_file")],
        _clock(clock).alias("fetched_at"),
        F.when(F.col("fault").isNotNull(), F.concat(F.lit("faulty "), F.col("fault")))
        .when(ok, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(ok, F.col("season")).otherwise(F.col("file_season")).alias("season"),
        F.col("season").alias("row_season"), "source_file")
    wh.append_load(SHOTS_TABLE, rows.drop("row_season"), load_id, ["status", "season", "source_file"])
    # Count what was written; only partition columns are read.
    load_schema = T.StructType([f for f in _SHOT_STORED.fields if f.name != "load_id"])
    written = spark.read.schema(load_schema).parquet(f"{wh.table_path(SHOTS_TABLE)}/load_id={load_id}")
    counts = written.groupBy("source_file").agg(
        F.sum(F.when(F.col("status") == "loaded", 1).otherwise(0)).cast("bigint").alias("rows_loaded"),
        F.sum(F.when(F.col("status") == "quarantined", 1).otherwise(0)).cast("bigint").alias("rows_quarantined"),
        F.min(F.when(F.startswith("status", F.lit("faulty")), F.substring("status", 8, 1000))).alias("fault"))
    faults = counts.where("fault is not null").select("source_file", "fault")
    add_failed_files(wh, faults, load_id)
    counts = counts.where("fault is null").drop("fault")
    if files:
        named = spark.createDataFrame([(f,) for f in files], "source_file string").join(faults, "source_file", "left_anti")
        counts = named.join(counts, "source_file", "full").fillna(0, ["rows_loaded", "rows_quarantined"])
    manifest = counts.select("source_file", file_season("source_file").alias("season"),
                             "rows_loaded", "rows_quarantined")
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{wh.table_path(SHOTS_MANIFEST)}/load_id={load_id}")
    return spark.read.schema(schemas.SHOTS_MANIFEST).parquet(
        f"{wh.table_path(SHOTS_MANIFEST)}/load_id={load_id}")


FAILED_FILES = "raw.shot_files_failed"


def add_failed_files(wh: Warehouse, faults: DataFrame, load_id: str) -> None:
    """Note files (source_file, fault) that a load could not take."""
    if not faults.isEmpty():
        faults.write.mode("append").parquet(f"{wh.table_path(FAILED_FILES)}/load_id={load_id}")


def failed_shot_files(wh: Warehouse) -> DataFrame:
    """Files whose last load failed: source_file and the column that is missing or holds a bad value."""
    base = wh.table_path(FAILED_FILES)
    if not wh._exists(base):
        return wh.spark.createDataFrame([], "source_file string, fault string")
    last = wh.spark.read.schema("source_file string, fault string, load_id string").parquet(base).groupBy(
        "source_file").agg(F.max_by("fault", "load_id").alias("fault"), F.max("load_id").alias("failed_id"))
    current = shot_manifest(wh).select("source_file", "load_id")
    return last.join(current, "source_file", "left").where("load_id is null or load_id < failed_id").select(
        "source_file", "fault")


def load_shot_csv(wh: Warehouse, folder: str, clock: Column | None = None) -> DataFrame:
    """Load all headed CSV shot files below a folder, replacing each file's earlier rows.

    Columns are bound by name, in whatever order a file has them.  A file that
    lacks a bound column, or has a value that does not fit, is not loaded and
    keeps its earlier rows; the others load.  Returns the rows now present per
    file of the folder, with the fault of those that failed."""
    headers = shots.csv_files(wh.spark, folder)
    lacking = {name: next(c for c in shots.BOUND_NAMES if c not in header)
               for name, header in headers.items() if not set(shots.BOUND_NAMES) <= set(header)}
    whole = {name: header for name, header in headers.items() if name not in lacking}
    if lacking:
        add_failed_files(wh, wh.spark.createDataFrame(list(lacking.items()), "source_file string, fault string"),
                         new_version_id())
    if whole:
        store_shots(wh, shots.conform_text(shots.read_shot_csv(wh.spark, folder, whole)), clock, list(whole))
    present = stored_shots(wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    named = wh.spark.createDataFrame([(name,) for name in headers], "source_file string")
    return (named.join(present, "source_file", "left").join(failed_shot_files(wh), "source_file", "left")
            .select("source_file", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), "fault"))


def shot_manifest(wh: Warehouse) -> DataFrame:
    """Current owner load of every shot file, with its counts."""
    spark = wh.spark
    base = wh.table_path(SHOTS_MANIFEST)
    if not wh._exists(base):
        return spark.createDataFrame([], _MANIFEST_STORED)
    m = spark.read.schema(_MANIFEST_STORED).option("basePath", base).parquet(base)
    latest = m.groupBy("source_file").agg(F.max(F.struct("load_id", "season", "rows_loaded",
                                                         "rows_quarantined")).alias("_m"))
    return latest.select("source_file", "_m.season", "_m.rows_loaded", "_m.rows_quarantined", "_m.load_id")


def stored_shots(wh: Warehouse, status: str = "loaded") -> DataFrame:
    """The raw shot table as readers see it: for each file, the rows of the
    load that owns it.  ``status='quarantined'`` gives the quarantine."""
    spark = wh.spark
    base = wh.table_path(SHOTS_TABLE)
    if not wh._exists(base):
        return spark.createDataFrame([], schemas.SHOTS)
    owners = shot_manifest(wh).select("source_file", "load_id")
    # Only loads that still own a file are read, however many came before them.
    folders = [f"{base}/load_id={row.load_id}/status={status}" for row in owners.select("load_id").distinct().collect()]
    folders = [folder for folder in folders if wh._exists(folder)]
    if not folders:
        return spark.createDataFrame([], schemas.SHOTS)
    data = spark.read.schema(_SHOT_STORED).option("basePath", base).parquet(*folders)
    cur = data.join(owners, ["source_file", "load_id"], "left_semi")
    return cur.select(*schemas.SHOTS.names)


# ----------------------------------------------------------------- game logs
def load_game_logs(wh: Warehouse, game_logs: DataFrame) -> tuple[int, DataFrame]:
    """Replace each (player_id, season) present in ``game_logs`` in the raw
    game log, then publish the clean log (one row per player and game,
    latest fetch).  Returns the rows loaded and the clean log as stored."""
    new = stored(people.typed_game_log(game_logs), "game-log-lines")
    touched = wh.merge("raw.game_log", new, player_bucket(), replace_keys(["player_id", "season"]),
                       sort_within=["player_id", "season", "game_id"])
    rows_n = new.count()
    report_load(wh, "raw.game_log", rows_n)
    if not touched:
        return rows_n, wh.read_or_empty("clean.game_log", schemas.GAME_LOG)
    # The clean log has the same buckets, and those touched follow from the raw ones alone.
    clean = stored(people.clean_game_log(wh.read_buckets("raw.game_log", touched)), "clean-game-log")
    wh.merge("clean.game_log", clean, player_bucket(), lambda old, new: new, sort_within=["player_id", "game_id"])
    return rows_n, wh.read("clean.game_log")


# -------------------------------------------------------------------- labels
def load_labels(wh: Warehouse, missed_game_labels: DataFrame) -> DataFrame:
    """Write the outside list as published, snake_case, into raw.labels."""
    wh.bootstrap()
    wh.write_version("raw.missed_game_labels", people.labels_as_published(missed_game_labels))
    return wh.read("raw.missed_game_labels")


# ---------------------------------------------------------- warehouse build
def shots_per_game(loaded: DataFrame) -> DataFrame:
    """Team-game shot mart: per (season, game_id, team) the row count, the
    xG sum rounded half up to four places (NULL when all xG are NULL) and
    the goal sum.  The sum runs in decimal so rounding is exact."""
    xg = F.col("x_goal").cast("decimal(20,10)")
    return (loaded.groupBy("season", "game_id", "team")
            .agg(F.count(F.lit(1)).alias("shots"),
                 F.round(F.sum(xg), 4).cast("double").alias("x_goals"),
                 F.sum("goal").cast("bigint").alias("goals"))
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.SHOTS_PER_GAME.fields]))


def build_mart(wh: Warehouse) -> str:
    """Rebuild mart.shots_per_game from the stored shots by a staged swap."""
    return wh.write_version("mart.shots_per_game", shots_per_game(stored_shots(wh)),
                            sort_within=["season", "game_id", "team"])


def refresh_warehouse(wh: Warehouse, docs: DataFrame, feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Full rebuild: bootstrap, schedule upsert, shot loads, then the mart.

    Each step commits on its own; a rerun after a stop at any point repeats
    the steps and ends with the same tables."""
    wh.bootstrap(schemas.RAW_TABLES)
    load_schedule(wh, docs, clock)
    load_shots(wh, feed, clock)
    build_mart(wh)
    return wh.read("mart.shots_per_game")


def warehouse_audit(wh: Warehouse) -> DataFrame:
    """Row totals per table and season; fails when a layer is missing."""
    wh.require_layers()
    parts = [
        wh.read("raw.schedule").groupBy(F.lit("raw.schedule").alias("table_name"),
                                        F.col("season").cast("bigint").alias("season")).count(),
        stored_shots(wh).groupBy(F.lit("raw.shots").alias("table_name"),
                                 F.col("season").cast("bigint").alias("season")).count(),
        wh.read("mart.shots_per_game").groupBy(F.lit("mart.shots_per_game").alias("table_name"),
                                               F.col("season").cast("bigint").alias("season")).count(),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "n_rows").select("table_name", "season", F.col("n_rows").cast("bigint"))


def team_shot_leaderboard(mart: DataFrame) -> DataFrame:
    """Mean shots per team-game in the mart's latest season, descending,
    ties by team.  The latest season is an uncorrelated scalar subquery,
    evaluated once and applied as a filter."""
    latest = mart.agg(F.max("season")).scalar()
    return (mart.where(F.col("season") == latest)
            .groupBy("team").agg(F.avg("shots").alias("shots_per_game"))
            .orderBy(F.desc("shots_per_game"), F.asc("team")))


def leaderboard_report(wh: Warehouse) -> DataFrame:
    """The leaderboard from the stored mart, or no rows when it is missing."""
    if not wh.exists("mart.shots_per_game"):
        return wh.spark.createDataFrame([], schemas.LEADERBOARD)
    return team_shot_leaderboard(wh.read("mart.shots_per_game"))


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    wh.bootstrap(schemas.RAW_TABLES)
    return wh
