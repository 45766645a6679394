"""Matched controls for absence episodes.

A control for an episode is another skater of the same season and
position, born at most ``max_age_gap_days`` apart, whose mean time on ice
before the episode's first missed date is within ``max_toi_gap`` seconds of
the episode player's, and who has no episode of his own that season within
``n_games`` game numbers of the episode's span.

The match is a band join.  A player's prior time on ice changes only with his
games, so it is a short series of steps; each step is spread over the days it
holds.  The join key is (season, position, day) plus buckets of birth date and
prior time on ice; the episode side is expanded to the neighbouring buckets, so
every pair within the bounds meets in exactly one bucket.  There it is checked
in full: candidates carry their own episodes, so no pair is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_toi_steps(appearances: DataFrame, episodes: DataFrame) -> DataFrame:
    """Mean toi_seconds of each player-season's games so far, with the days
    (``since`` to ``until``) on which it holds, up to the season's last episode."""
    days = (appearances.filter(F.col("played") & F.col("game_date").isNotNull())
            .groupBy("player_id", "season", "game_date")
            .agg(F.sum("toi_seconds").alias("toi"), F.count("toi_seconds").alias("games")))
    by_day = Window.partitionBy("player_id", "season").orderBy("game_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    steps = days.select("player_id", "season", F.date_add("game_date", 1).alias("since"),
                        F.lead("game_date").over(by_day).alias("next_game"),
                        F.sum("toi").over(so_far).alias("toi"), F.sum("games").over(so_far).alias("games"))
    # One row per season.
    ends = episodes.groupBy("season").agg(F.max("first_missed_date").alias("last_day"))
    return (steps.join(F.broadcast(ends), "season").withColumn("until", F.least("next_game", "last_day"))
            .filter((F.col("games") > 0) & (F.col("since") <= F.col("until")))
            .select("player_id", "season", "since", "until", (F.col("toi") / F.col("games")).alias("prior_toi")))


def matched_controls(episodes: DataFrame, appearances: DataFrame, skaters: DataFrame,
                     max_age_gap_days: int = 730, max_toi_gap: float = 60.0, n_games: int = 3) -> DataFrame:
    """(episode, control) pairs with the age and prior-TOI gaps.

    ``episodes`` must carry first_game_no and last_game_no."""
    steps = prior_toi_steps(appearances, episodes)
    age_b = lambda birth: F.floor(F.unix_date(birth) / max_age_gap_days).cast("bigint")
    toi_b = lambda toi: F.floor(F.col(toi) / max_toi_gap).cast("bigint")
    # Rosters of a season may give a player several birth dates; the nearest counts.
    people = (skaters.filter(F.col("birth_date").isNotNull()).groupBy("player_id", "season", "position")
              .agg(F.collect_set("birth_date").alias("births")))
    own = episodes.groupBy("player_id", "season").agg(
        F.collect_list(F.struct("first_game_no", "last_game_no")).alias("own_episodes"))
    cand = (steps.join(people.join(own, ["player_id", "season"], "left"), ["player_id", "season"])
            .select(F.col("player_id").alias("control_player_id"), "season", "position", "births", "own_episodes",
                    F.col("prior_toi").alias("c_toi"), toi_b("prior_toi").alias("toi_b"),
                    F.explode("births").alias("c_birth"), "since", "until")
            .select("*", age_b("c_birth").alias("age_b"), F.explode(F.sequence("since", "until")).alias("probe_date"))
            .drop("since", "until"))
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    ep = (episodes.select("episode_id", "player_id", "season", "team_id", F.col("first_missed_date").alias("probe_date"),
                          "first_game_no", "last_game_no")
          .join(skaters.select("player_id", "season", "team_id", "position", "birth_date")
                .filter(F.col("birth_date").isNotNull()), ["player_id", "season", "team_id"])
          .join(steps, ["player_id", "season"])
          .filter(F.col("probe_date").between(F.col("since"), F.col("until")))
          .drop("team_id", "since", "until")
          .select("*", F.explode(near).alias("_da")).select("*", F.explode(near).alias("_dt"))
          .withColumn("age_b", age_b("birth_date") + F.col("_da")).withColumn("toi_b", toi_b("prior_toi") + F.col("_dt")))
    age_gap = lambda birth: F.abs(F.datediff("birth_date", birth))
    toi_gap = F.abs(F.col("prior_toi") - F.col("c_toi"))
    nearest = F.array_min(F.transform("births", lambda birth: F.struct(age_gap(birth).alias("gap"), birth.alias("birth"))))
    busy = F.exists("own_episodes", lambda e: (e["first_game_no"] <= F.col("last_game_no") + n_games)
                    & (e["last_game_no"] >= F.col("first_game_no") - n_games))
    pairs = ep.join(cand, ["season", "position", "probe_date", "age_b", "toi_b"]).filter(
        (F.col("control_player_id") != F.col("player_id")) & (age_gap("c_birth") <= max_age_gap_days)
        & (toi_gap <= max_toi_gap) & (nearest["birth"] == F.col("c_birth")) & ~F.coalesce(busy, F.lit(False)))
    return pairs.select("episode_id", "control_player_id", age_gap("c_birth").cast("int").alias("age_gap_days"),
                        toi_gap.alias("toi_gap_seconds"))


def matched_controls_summary(episodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per season: episodes, episodes with a control, mean controls."""
    per = pairs.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_k"))
    j = episodes.select("episode_id", "season").join(per, "episode_id", "left")
    agg = j.groupBy("season").agg(F.count(F.lit(1)).alias("n_episodes"),
                                  F.count_if(F.col("_k").isNotNull()).alias("n_matched"),
                                  F.sum(F.coalesce("_k", F.lit(0))).alias("_pairs"))
    mean = F.col("_pairs") / F.col("n_episodes")
    return agg.select("season", F.col("n_episodes").cast("bigint"), F.col("n_matched").cast("bigint"),
                      mean.alias("mean_controls"), (mean >= 1).alias("meets_target"))
