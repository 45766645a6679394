"""Streaming jobs over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark import schemas
from rinkspark.functions.seasons import file_season
from rinkspark.operators.ordering import first_last_by
from rinkspark.plans import ingest, injuries, spells
from rinkspark.session import new_run_dir, stored
from rinkspark.sources import people, schedule
from rinkspark.warehouse import Warehouse

LISTING_STATE = "raw.schedule_listing_state"


def file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of a folder that match ``file_glob`` as a
    stream, with the schema stored in them.  Files landing later in the
    folder are picked up by later micro-batches.  If ``file_glob`` names a
    table that is itself a folder of files, that folder is read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_glob}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in file_glob and files.getFileStatus(path).isDirectory():
        folder, file_glob = f"{folder}/{file_glob}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, timeout_s: int | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


# ------------------------------------------------------------------ schedule
_STATE_COLS = ["arrival", "game_id"] + ingest.FIXED_SCHEDULE_COLUMNS + ["game_state", "start_utc", "fetched_at"]


def apply_schedule_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Merge one batch of documents into the stream's listing state and
    republish the raw schedule.

    The state keeps, per game, its earliest and its latest listing in
    arrival order, so the first/last rules hold whatever the batch borders
    are and replaying a batch changes nothing."""
    listing_rows, bad = schedule.listings(batch)
    new = stored(schedule.complete_listings(listing_rows).select(
        "arrival", "game_id", *ingest.FIXED_SCHEDULE_COLUMNS, "game_state", "start_utc",
        F.current_timestamp().cast("timestamp_ntz").alias("fetched_at")), "schedule-listings")
    packed = F.struct(*[c for c in _STATE_COLS if c != "game_id"])

    def outermost(old: DataFrame | None, new: DataFrame) -> DataFrame:
        ext = (new if old is None else old.select(*_STATE_COLS).unionByName(new)).groupBy("game_id").agg(
            F.min_by(packed, "arrival").alias("lo"), F.max_by(packed, "arrival").alias("hi"))
        return ext.select("game_id", F.inline(F.array_distinct(F.array("lo", "hi")))).select(*_STATE_COLS)

    touched = wh.merge(LISTING_STATE, new, ingest.game_bucket(), outermost)
    if touched:
        merged = first_last_by(wh.read_buckets(LISTING_STATE, touched), ["game_id"], "arrival",
                               ingest.FIXED_SCHEDULE_COLUMNS, ingest.UPDATED_SCHEDULE_COLUMNS)
        wh.merge("raw.schedule", merged.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SCHEDULE.fields]),
                 ingest.game_bucket(), lambda old, new: new, sort_within=["game_id"])
    old_q = wh.read_or_empty("raw.schedule_quarantine", schemas.SCHEDULE_QUARANTINE)
    rest = [c for c in schemas.SCHEDULE_QUARANTINE.names if c != "file_name"]
    q = (old_q.unionByName(bad.select(*schemas.SCHEDULE_QUARANTINE.names)).groupBy("file_name")
         .agg(F.min(F.struct(*rest)).alias("_q")).select("file_name", *[F.col(f"_q.{c}").alias(c) for c in rest]))
    wh.write_version("raw.schedule_quarantine", q)


def run_schedule_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    wh.bootstrap(schemas.RAW_TABLES)
    return _run(stream, lambda df, epoch: apply_schedule_batch(wh, df), checkpoint, available_now)


def schedule_stream_upsert(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the raw schedule current from schedule documents as a stream."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    wh = ingest.open_warehouse(spark, root)
    stream = file_stream(spark, tables_dir, "schedule_docs.parquet")
    run_schedule_stream(stream, wh, checkpoint_dir or f"{root}/_checkpoints/schedule")
    return wh.read("raw.schedule")


# --------------------------------------------------------------------- shots
def shot_mart_aggregate(stream: DataFrame) -> DataFrame:
    """Running team-game totals over in-season feed rows (streaming state)."""
    rows = stream.filter(F.col("season") == file_season("source_file"))
    return rows.groupBy("season", "game_id", "team").agg(
        F.count(F.lit(1)).alias("shots"), F.sum(F.col("xGoal").cast("decimal(20,10)")).alias("xg"),
        F.sum("goal").alias("goals"))


def apply_mart_updates(wh: Warehouse, updates: DataFrame) -> None:
    """Replace the updated groups in the mart; others stay."""
    rows = updates.select(F.col("season").cast("int"), F.col("game_id").cast("bigint"), "team",
                          F.col("shots").cast("bigint"), F.round("xg", 4).cast("double").alias("x_goals"),
                          F.col("goals").cast("bigint"))
    wh.merge("mart.shots_per_game", stored(rows, "mart-updates"), ingest.game_bucket(),
             ingest.replace_keys(["season", "game_id", "team"]))


def run_shot_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    agg = shot_mart_aggregate(stream)
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: apply_mart_updates(wh, df)))
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def shot_stream_mart(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                     checkpoint_dir: str | None = None) -> DataFrame:
    """Maintain the team-game shot mart from shot rows as a stream."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    wh = ingest.open_warehouse(spark, root)
    run_shot_stream(file_stream(spark, tables_dir, "shot_rows.parquet"), wh,
                    checkpoint_dir or f"{root}/_checkpoints/shots")
    return wh.read("mart.shots_per_game")


# ----------------------------------------------------------------- game logs
def latest_line_aggregate(stream: DataFrame) -> DataFrame:
    """Per (player_id, game_id), the line with the greatest fetch time
    (ties by the whole line), kept in streaming state."""
    typed = people.typed_game_log(stream)
    rest = [c for c in people.GAME_LOG_COLUMNS if c not in ("player_id", "game_id", "fetched_at")]
    return typed.groupBy("player_id", "game_id").agg(F.max(F.struct("fetched_at", *rest)).alias("_r"))


def apply_clean_updates(wh: Warehouse, updates: DataFrame) -> None:
    rows = updates.select("player_id", "game_id", "_r.*").select(*people.GAME_LOG_COLUMNS)
    # An update never carries an older line than stored: the state holds the maximum.
    wh.merge("clean.game_log", stored(rows, "game-log-updates"), ingest.player_bucket(),
             ingest.replace_keys(["player_id", "game_id"]))


def run_game_log_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    writer = (latest_line_aggregate(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: apply_clean_updates(wh, df)))
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def game_log_stream_clean(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the clean game log current from game-log lines as a stream."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    wh = ingest.open_warehouse(spark, root)
    run_game_log_stream(file_stream(spark, tables_dir, "game_logs.parquet"), wh,
                        checkpoint_dir or f"{root}/_checkpoints/game_logs")
    return wh.read("clean.game_log")


# ------------------------------------------------------------- injury pages
def apply_page_batch(wh: Warehouse, pages: DataFrame) -> None:
    """Load a batch of pages and republish the injury-episode mart."""
    injuries.load_pages(wh, pages)
    injuries.build_episode_mart(wh)


def run_page_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    return _run(stream, lambda df, epoch: apply_page_batch(wh, df), checkpoint, available_now)


def injury_page_stream_episodes(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                                checkpoint_dir: str | None = None) -> DataFrame:
    """Track injury episodes as daily report pages arrive as a stream."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    wh = ingest.open_warehouse(spark, root)
    run_page_stream(file_stream(spark, tables_dir, "injury_pages.parquet"), wh,
                    checkpoint_dir or f"{root}/_checkpoints/injury_pages")
    return wh.read("mart.injury_episodes")


# ---------------------------------------------------------- pressure spells
def run_spell_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    return _run(stream, lambda df, epoch: spells.add_shots(wh, df, epoch), checkpoint, available_now)


def pressure_spells_stream(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Find spells of sustained pressure while shot rows arrive as a stream, late ones included."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    wh = ingest.open_warehouse(spark, root)
    run_spell_stream(file_stream(spark, tables_dir, "shot_rows.parquet"), wh, checkpoint_dir or f"{root}/_checkpoints/spells")
    return wh.read(spells.SPELLS).select("game_id", "team", "period", "start_time", "end_time", "n_shots", "goals", "x_goals")
