"""Bringing a warehouse up to date with what landed since its last load.

Every load notes, per source, the time up to which it has taken rows.  The
next one reads later rows only, derives the tables again for the seasons that
these touch, and rewrites only the buckets in which rows differ.  The note is
written last: a load that stops is repeated as a whole, and repeating it
changes nothing.  Because superseded files stay, the rows that a load added,
removed or changed can be listed from the files it replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkspark import schemas
from rinkspark.functions.seasons import start_year
from rinkspark.operators.changes import changed_rows
from rinkspark.plans import absences, ingest, injuries
from rinkspark.session import stored
from rinkspark.sources import people
from rinkspark.warehouse import Warehouse

LOADED_UNTIL = "raw.loaded_until"
#: The column that tells when a source's rows landed.
LANDING_TIMES = {"schedule_docs": "landed_at", "shot_rows": "landed_at", "game_logs": "fetched_at", "injury_pages": "captured_at"}
#: Tables kept up to date, with their keys.
TABLE_KEYS = {
    "raw.schedule": ["game_id"],
    "clean.game_log": ["player_id", "game_id"],
    "mart.shots_per_game": ["season", "game_id", "team"],
    "mart.absence_episodes": ["episode_id"],
    "mart.injury_episodes": ["player_csk", "opened_on"],
}


def publish(wh: Warehouse, name: str, rows: DataFrame, keys: list[str], bucket: Column, within: Column | None = None) -> None:
    """Make a table equal ``rows``, rewriting only the buckets in which rows differ.

    With ``within``, a condition on the table, only the rows that meet it are
    replaced.  ``bucket`` depends on the keys alone."""
    current = wh.read_or_empty(name, rows.schema)
    difference = stored(changed_rows(current if within is None else current.where(within), rows, keys), "changes")

    def put(old: DataFrame | None, difference: DataFrame) -> DataFrame:
        fresh = difference.where("row IS NOT NULL").select("row.*")
        return fresh if old is None else old.join(difference.select(*keys), keys, "left_anti").unionByName(fresh)

    wh.merge(name, difference, bucket, put)


def changes_since(wh: Warehouse, name: str, then: str) -> DataFrame:
    """The rows of a table that differ from when the version id ``then`` was made; see :func:`changed_rows`."""
    old, new = wh.then_and_now(name, then)
    old = wh.spark.createDataFrame([], new.schema) if old is None else old
    return changed_rows(old, new, TABLE_KEYS[name], ("fetched_at",) if name == "raw.schedule" else ())


def catch_up(wh: Warehouse, sources: dict[str, DataFrame], before: dt.datetime | None = None) -> DataFrame:
    """Load what landed since the last load (and ``before`` a time, if given) and list the changed rows.

    ``sources`` holds the landed tables of LANDING_TIMES and team_rosters,
    which is read in full.  Returns table_name, row_key (key values joined
    with '|'), change and changed_columns.  A game missing from a later fetch
    stays in the clean log, as if all fetches had been loaded together."""
    wh.bootstrap(schemas.RAW_TABLES)
    notes = wh.committed_versions(LOADED_UNTIL)
    then = notes[-1].removeprefix("version=") if notes else ""
    since = {r.source: r.until for r in wh.read(LOADED_UNTIL).collect()} if notes else {}
    landed, until = {}, dict(since)
    for name, column in LANDING_TIMES.items():
        time = F.col(column).cast("timestamp_ntz")
        rows = sources[name] if before is None else sources[name].where(time < F.lit(before).cast("timestamp_ntz"))
        new = rows.where(time >= F.lit(since[name]).cast("timestamp_ntz")) if name in since else rows
        last = new.agg(F.max(time)).first()[0]
        if last is not None:
            landed[name], until[name] = (rows, new), before or last + dt.timedelta(microseconds=1)

    if "schedule_docs" in landed:
        ingest.load_schedule(wh, landed["schedule_docs"][1])
    if "game_logs" in landed:
        _add_game_logs(wh, landed["game_logs"][1])
    if "shot_rows" in landed:
        _load_shot_files(wh, *landed["shot_rows"])
    if "injury_pages" in landed:
        injuries.load_pages(wh, landed["injury_pages"][1])
        episodes = injuries.snapshot_episodes(wh.read("raw.injury_snapshots"), wh.read("raw.injury_capture_dates"))
        publish(wh, "mart.injury_episodes", episodes, ["player_csk", "opened_on", "league_code"],
                F.year("opened_on") * 100 + F.month("opened_on"))
    if "schedule_docs" in landed or "game_logs" in landed:
        _derive_absences(wh, sources["team_rosters"], then)
    if until != since:
        wh.write_version(LOADED_UNTIL, wh.spark.createDataFrame(list(until.items()), "source string, until timestamp_ntz").coalesce(1))

    found = None
    for name, keys in TABLE_KEYS.items():
        if wh.exists(name):
            key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
            part = changes_since(wh, name, then).select(F.lit(name).alias("table_name"), key.alias("row_key"), "change", "changed_columns")
            found = part if found is None else found.unionAll(part)
    return found


def _add_game_logs(wh: Warehouse, logs: DataFrame) -> None:
    """Replace the fetched player-seasons in the raw log; in the clean log, the latest line of a game wins."""
    new = stored(people.typed_game_log(logs), "game-log-lines")
    wh.merge("raw.game_log", new, ingest.player_bucket(), ingest.replace_keys(["player_id", "season"]))
    wh.merge("clean.game_log", new, ingest.player_bucket(),
             lambda old, new: people.clean_game_log(new if old is None else old.unionByName(new)), sort_within=["player_id", "game_id"])


def _load_shot_files(wh: Warehouse, rows: DataFrame, new: DataFrame) -> None:
    """Load the files that have new rows, each as a whole, and derive the shot mart for their seasons."""
    loaded = ingest.load_shots(wh, rows.join(new.select("source_file").distinct(), "source_file", "left_semi"))
    in_seasons = F.col("season").isin([r.season for r in loaded.select("season").distinct().collect()])
    publish(wh, "mart.shots_per_game", ingest.shots_per_game(ingest.stored_shots(wh).where(in_seasons)),
            TABLE_KEYS["mart.shots_per_game"], ingest.game_bucket(), in_seasons)


def _derive_absences(wh: Warehouse, rosters: DataFrame, then: str) -> None:
    """Derive absence episodes for the seasons in which games or game logs changed."""
    games, logs = wh.read("raw.schedule"), wh.read_or_empty("clean.game_log", schemas.GAME_LOG)
    seasons = changes_since(wh, "raw.schedule", then).select(start_year("row.season").alias("season"))
    if wh.exists("clean.game_log"):
        seasons = seasons.union(changes_since(wh, "clean.game_log", then).select("row.season"))
    in_seasons = F.col("season").isin([r.season for r in seasons.distinct().collect()])
    logs = logs.where(in_seasons)
    schedule = absences.team_schedule(games).where(in_seasons)
    stints = absences.roster_stints(people.roster_skaters(rosters.where(in_seasons)), logs)
    appearances = stored(absences.player_appearances(stints, schedule, logs), "appearances")
    publish(wh, "mart.absence_episodes", absences.absence_episodes(appearances, 3).select(*absences.EPISODE_COLUMNS),
            ["episode_id", "season"], F.col("season"), in_seasons)
