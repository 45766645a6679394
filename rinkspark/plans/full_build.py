"""Building every table of the warehouse from the landed inputs in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.plans import absences, ingest, injuries, shot_reports
from rinkspark.sources import people
from rinkspark.warehouse import Warehouse


def build_everything(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Load all sources, derive the clean tables and marts from what was stored, and count the rows of each table.

    Every step replaces its table once its rows are written.  A run that
    stops is started again from the beginning and ends with the same tables."""
    ingest.refresh_warehouse(wh, sources["schedule_docs"], sources["shot_rows"])
    ingest.load_game_logs(wh, sources["game_logs"])
    injuries.load_pages(wh, sources["injury_pages"])
    injuries.build_episode_mart(wh)
    wh.write_version("raw.missed_games", people.labels_as_published(sources["missed_game_labels"]))
    wh.write_version("clean.shots", shot_reports.shot_clean(ingest.stored_shots(wh)), partition_by=["season"])

    log = wh.read("clean.game_log")
    stints = absences.roster_stints(people.roster_skaters(sources["team_rosters"]), log)
    wh.write_version("clean.appearances",
                     absences.player_appearances(stints, absences.team_schedule(wh.read("raw.schedule")), log))
    appearances = wh.read("clean.appearances")
    wh.write_version("mart.absence_episodes", absences.absence_episodes(appearances, 3).select(*absences.EPISODE_COLUMNS))
    wh.write_version("mart.absence_vs_labels", absences.absence_reconcile(
        appearances, wh.read("mart.absence_episodes"), wh.read("raw.missed_games")))

    stored = {"raw.shots": ingest.stored_shots(wh)} | {name: wh.read(name) for name in (
        "raw.schedule", "raw.missed_games", "raw.injury_snapshots", "clean.shots", "clean.game_log", "clean.appearances",
        "mart.shots_per_game", "mart.absence_episodes", "mart.injury_episodes", "mart.absence_vs_labels")}
    return reduce(DataFrame.unionAll, [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
                                       .select("table_name", "n_rows") for name, rows in stored.items()])
