"""Shared derivations of the study jobs, built lazily from landed tables.

Properties are DataFrame plans that run when a job acts on them; only the
appearances and episodes, which studies read many times, are written first.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rinkspark.plans import absences, ingest
from rinkspark.session import stored
from rinkspark.sources import people, read_table, shots


class StudyInputs:
    """The derived tables that most study jobs start from."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._episodes: dict[int, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def schedule(self) -> DataFrame:
        return ingest.schedule_rows(self.table("schedule_docs"))

    @cached_property
    def loaded_shots(self) -> DataFrame:
        return shots.loaded_shots(self.table("shot_rows"))

    @cached_property
    def clean_log(self) -> DataFrame:
        return people.clean_game_log(self.table("game_logs"))

    @cached_property
    def skaters(self) -> DataFrame:
        return people.roster_skaters(self.table("team_rosters"))

    @cached_property
    def team_schedule(self) -> DataFrame:
        return absences.team_schedule(self.schedule)

    @cached_property
    def stints(self) -> DataFrame:
        return absences.roster_stints(self.skaters, self.clean_log)

    @property
    def appearance_rows(self) -> DataFrame:
        """The appearances as a plan, for jobs that read them once."""
        return absences.player_appearances(self.stints, self.team_schedule, self.clean_log)

    @cached_property
    def appearances(self) -> DataFrame:
        """The appearances, written once for all steps of a study."""
        return stored(self.appearance_rows, "appearances")

    def episodes(self, min_length: int = 3, with_game_no: bool = False) -> DataFrame:
        """Absence episodes, written once per minimum length."""
        if min_length not in self._episodes:
            self._episodes[min_length] = stored(
                absences.absence_episodes(self.appearances, min_length, with_game_no=True), "episodes")
        found = self._episodes[min_length]
        return found if with_game_no else found.select(*absences.EPISODE_COLUMNS)

    @cached_property
    def labels_raw(self) -> DataFrame:
        return people.labels_as_published(self.table("missed_game_labels"))
