"""Player game logs, team rosters and the outside missed-game list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.functions.text import normalise_code, snake_case
from rinkspark.operators.ordering import latest_per_key
from rinkspark.schemas import GAME_LOG, LABELS

GAME_LOG_COLUMNS = [f.name for f in GAME_LOG.fields]


def typed_game_log(game_logs: DataFrame) -> DataFrame:
    """Game-log rows with the stored column types, in table order."""
    return game_logs.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GAME_LOG.fields])


def clean_game_log(game_logs: DataFrame) -> DataFrame:
    """One row per (player_id, game_id): the row of the latest fetch, exact
    repeats collapsed.  All columns carried unchanged."""
    return latest_per_key(typed_game_log(game_logs), ["player_id", "game_id"], ["fetched_at"])


def roster_skaters(team_rosters: DataFrame) -> DataFrame:
    """Skaters only, one row per (player_id, season, team_id); position
    trimmed and upper-cased, goalies ('G') dropped.  Repeated roster rows
    collapse to the smallest (position, birth_date)."""
    pos = normalise_code("position")
    sk = (team_rosters.select("player_id", "season", "team_id", pos.alias("position"), "birth_date")
          .filter(F.coalesce(F.col("position") != "G", F.lit(True))))
    out = sk.groupBy("player_id", "season", "team_id").agg(
        F.min(F.struct("position", "birth_date")).alias("_r"))
    return out.select("player_id", "season", "team_id",
                      F.col("_r.position").alias("position"), F.col("_r.birth_date").alias("birth_date"))


def snake_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; fail if two names collide."""
    mapping = {c: snake_case(c) for c in df.columns}
    seen: dict[str, str] = {}
    for src, dst in mapping.items():
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both map to {dst!r}")
        seen[dst] = src
    return df.select(*[F.col(f"`{s}`").alias(d) for s, d in mapping.items()])


def labels_as_published(missed_game_labels: DataFrame) -> DataFrame:
    """The outside list with snake_case names and the raw table's types;
    repeats and nulls kept."""
    snake = snake_columns(missed_game_labels)
    return snake.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LABELS.fields])


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published label CSV as text with its header, then snake_case it."""
    df = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    return snake_columns(df)
