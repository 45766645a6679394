"""Ridge-adjusted plus-minus.

Each team-game is one observation: its expected-goal differential (xG for
minus xG against, from the shot feed) explained by the skaters who played,
each entering with his ice time in hours, positive for the team and
negative for the opponent.  A ridge penalty shrinks players with little
ice time toward zero.  Every league-season is fitted in a task of its own by
conjugate gradients over its sparse entries; its size is bounded by the games
of one season.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkspark.session import ship_package


def ridge_fit(rows: np.ndarray, columns: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float,
              tolerance: float = 1e-12) -> np.ndarray:
    """Coefficients that minimise the mean squared error plus ``penalty``
    times their sum of squares, beside a free intercept.

    ``x`` holds the design's entries other than 0 at (``rows``, ``columns``)."""
    n, p = len(y), int(columns.max(initial=-1)) + 1
    means = np.bincount(columns, x, p) / n
    coefficients = np.zeros(p)
    rest = np.bincount(columns, x * (y - y.mean())[rows], p) / n
    step, size = rest.copy(), rest @ rest
    goal = tolerance ** 2 * size
    for _ in range(20 * p):
        if size <= goal:
            break
        fitted = np.bincount(rows, x * step[columns], n) - means @ step
        curve = np.bincount(columns, x * fitted[rows], p) / n + penalty * step
        length = size / (step @ curve)
        coefficients += length * step
        rest -= length * curve
        size, before = rest @ rest, size
        step = rest + size / before * step
    return coefficients


def team_game_design(clean_log: DataFrame, team_sched: DataFrame, shot_team_ids: DataFrame,
                     leagues: DataFrame) -> DataFrame:
    """One row per team-game and skater: league_code, season, game_id, team_id,
    y, player_id and x.  A team-game without skaters has one row with x = 0."""
    xg = shot_team_ids.filter(F.col("team_id").isNotNull()).groupBy("season", "game_id", "team_id").agg(
        F.sum("x_goal").alias("xg"))
    tg = team_sched.select("season", "game_id", "team_id", "opponent_id").join(leagues, ["season", "team_id"])
    obs = (tg.join(xg, ["season", "game_id", "team_id"], "left")
           .join(xg.select("season", "game_id", F.col("team_id").alias("opponent_id"), F.col("xg").alias("xga")),
                 ["season", "game_id", "opponent_id"], "left")
           .select("league_code", "season", "game_id", "team_id", "opponent_id",
                   (F.coalesce("xg", F.lit(0.0)) - F.coalesce("xga", F.lit(0.0))).alias("y")))
    log = clean_log.filter(F.col("toi_seconds") > 0).select(
        "season", "game_id", F.col("team_id").alias("side"), "player_id", (F.col("toi_seconds") / 3600.0).alias("hours"))
    sides = obs.select("*", F.inline(F.array(F.struct(F.col("team_id").alias("side"), F.lit(1.0).alias("sign")),
                                             F.struct(F.col("opponent_id").alias("side"), F.lit(-1.0).alias("sign")))))
    return sides.join(log, ["season", "game_id", "side"], "left").select(
        "league_code", "season", "game_id", "team_id", "y", F.coalesce("player_id", F.lit(-1)).alias("player_id"),
        F.coalesce(F.col("sign") * F.col("hours"), F.lit(0.0)).alias("x"))


def ridge_plus_minus(clean_log: DataFrame, team_sched: DataFrame, shot_team_ids: DataFrame, leagues: DataFrame,
                     reg_param: float = 0.05, top: int = 10) -> DataFrame:
    """Per skater and league-season: the ridge coefficient (xG differential
    per 60 minutes on ice), ice time, rank and a top-ten flag."""
    ship_package(clean_log.sparkSession)

    def fit(design: pd.DataFrame) -> pd.DataFrame:
        game = design.groupby(["game_id", "team_id"], sort=True).ngroup().to_numpy()
        y = np.zeros(game.max() + 1)
        y[game] = design["y"]
        on_ice = (design["x"] != 0).to_numpy()
        players, column = np.unique(design["player_id"].to_numpy()[on_ice], return_inverse=True)
        x = design["x"].to_numpy()[on_ice]
        return pd.DataFrame({
            "league_code": design["league_code"].iloc[0], "season": design["season"].iloc[0], "player_id": players,
            "toi_hours": np.bincount(column, np.maximum(x, 0), len(players)),
            "rapm": ridge_fit(game[on_ice], column, x, y, reg_param)})

    fitted = team_game_design(clean_log, team_sched, shot_team_ids, leagues).groupBy("league_code", "season").applyInPandas(
        fit, "league_code string, season int, player_id bigint, toi_hours double, rapm double")
    best_first = Window.partitionBy("league_code", "season").orderBy(F.col("rapm").desc(), F.col("player_id"))
    ranked = fitted.withColumn("rank", F.row_number().over(best_first))
    return ranked.select("league_code", "season", "player_id", "toi_hours", "rapm", "rank",
                         (F.col("rank") <= top).alias("top10"))
