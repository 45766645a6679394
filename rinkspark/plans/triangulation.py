"""Linking injury-report players to roster identities and comparing the
three absence sources: derived episodes, the outside list and the daily
injury report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.functions.seasons import start_year
from rinkspark.functions.text import normalise_name
from rinkspark.operators.asof import latest_before


def season_of_date(d) -> F.Column:
    """Start year of the season a date falls in (seasons start in July or later)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.when(F.month(c) >= 7, F.year(c)).otherwise(F.year(c) - 1).cast("int")


def report_player_ids(snapshots: DataFrame, rosters: DataFrame, schedule: DataFrame,
                      leagues: DataFrame) -> DataFrame:
    """Map each (league, season, player_csk) of the injury report to a roster
    player by normalised name and team: the report's team code is turned
    into team ids through the schedule of that league-season.  Only
    unambiguous matches are kept."""
    return _players_by_name(snapshots, rosters, schedule, leagues, ["league_code", "season", "player_csk"])


def _players_by_name(snapshots: DataFrame, rosters: DataFrame, schedule: DataFrame, leagues: DataFrame,
                     keys: list[str]) -> DataFrame:
    """The roster player whom all snapshots of one key name, for keys with exactly one."""
    snap = snapshots.withColumn("season", season_of_date("snapshot_date")).select(
        "league_code", "season", *[c for c in keys if c not in ("league_code", "season")],
        normalise_name("player_name").alias("_name"), F.col("team_id").alias("abbrev")).distinct()
    teams = schedule.select(start_year("season").alias("season"), F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_abbrev").alias("abbrev")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_abbrev").alias("abbrev"))))).distinct()
    # Leagues share team codes, so a code means a team only within its league.
    teams = teams.join(leagues, ["season", "team_id"])
    people = rosters.select("player_id", "season", "team_id", normalise_name(
        F.concat_ws(" ", F.col("first_name"), F.col("last_name"))).alias("_name")).distinct()
    cand = snap.join(teams, ["league_code", "season", "abbrev"]).join(people, ["season", "team_id", "_name"])
    per = cand.groupBy(*keys).agg(
        F.count_distinct("player_id").alias("_n"), F.min("player_id").alias("player_id"))
    return per.filter(F.col("_n") == 1).drop("_n")


def _with_reports(report_episodes: DataFrame, ids: DataFrame, absence_eps: DataFrame) -> DataFrame:
    """Each absence episode beside every report of its player and season, and whether the two overlap."""
    rep = report_episodes.select("league_code", "player_csk", "opened_on", "closed_on",
                                 season_of_date("opened_on").alias("season")) \
        .join(ids, ["league_code", "season", "player_csk"])
    return absence_eps.join(rep, ["player_id", "season"], "left").withColumn(
        "_overlap", F.col("opened_on").isNotNull() & (F.col("opened_on") <= F.col("last_missed_date"))
        & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("first_missed_date"))))


def report_vs_absences(report_episodes: DataFrame, ids: DataFrame, absence_eps: DataFrame) -> DataFrame:
    """Each absence episode with the earliest overlapping injury-report
    episode of the same player and season (if any)."""
    j = _with_reports(report_episodes, ids, absence_eps)
    best = j.groupBy("episode_id", "player_id", "season", "team_id", "first_missed_date", "last_missed_date",
                     "n_games_missed").agg(
        F.min(F.when(F.col("_overlap"), F.struct("opened_on", "closed_on"))).alias("_r"))
    return best.select("episode_id", "player_id", "season", "team_id", "first_missed_date", "last_missed_date",
                       "n_games_missed", F.col("_r").isNotNull().alias("listed"),
                       F.col("_r.opened_on").alias("report_opened_on"), F.col("_r.closed_on").alias("report_closed_on"),
                       F.datediff(F.col("first_missed_date"), F.col("_r.opened_on")).alias("days_listed_before"))


def triangulate(appearances: DataFrame, episodes: DataFrame, label_matches: DataFrame, report_episodes: DataFrame,
                ids: DataFrame) -> DataFrame:
    """One row per player-season seen by any source, with each source's
    view and how many sources report an absence."""
    derived = episodes.groupBy("player_id", "season").agg(
        F.sum("n_games_missed").cast("bigint").alias("derived_missed"), F.count(F.lit(1)).alias("derived_episodes"))
    labelled = (label_matches.filter(F.col("resolved_player_id").isNotNull())
                .groupBy(F.col("resolved_player_id").alias("player_id"), "season")
                .agg(F.sum("games_missed").cast("bigint").alias("labelled_missed"),
                     F.count(F.lit(1)).alias("label_rows")))
    rep = (report_episodes.withColumn("season", season_of_date("opened_on"))
           .join(ids, ["league_code", "season", "player_csk"])
           .groupBy("player_id", "season").agg(F.count(F.lit(1)).alias("report_episodes"),
                                               F.sum("n_snapshots").cast("bigint").alias("report_days")))
    keys = (appearances.select("player_id", "season").union(labelled.select("player_id", "season"))
            .union(rep.select("player_id", "season")).distinct())
    out = keys.join(derived, ["player_id", "season"], "left").join(labelled, ["player_id", "season"], "left") \
        .join(rep, ["player_id", "season"], "left")
    n = (F.coalesce(F.col("derived_missed"), F.lit(0)) > 0).cast("int") \
        + (F.coalesce(F.col("labelled_missed"), F.lit(0)) > 0).cast("int") \
        + (F.coalesce(F.col("report_episodes"), F.lit(0)) > 0).cast("int")
    return out.select(
        "player_id", "season", F.coalesce("derived_missed", F.lit(0)).cast("bigint").alias("derived_missed"),
        F.coalesce("derived_episodes", F.lit(0)).cast("bigint").alias("derived_episodes"),
        "labelled_missed", F.coalesce("report_episodes", F.lit(0)).cast("bigint").alias("report_episodes"),
        F.coalesce("report_days", F.lit(0)).cast("bigint").alias("report_days"),
        n.alias("n_sources"),
        F.when(n == 3, "all").when(n == 2, "two").when(n == 1, "one").otherwise("none").alias("agreement"))


def injury_status(appearances: DataFrame, snapshots: DataFrame, reports: DataFrame, rosters: DataFrame,
                  schedule: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each appearance with the injury status last reported before the game.

    A report belongs to the roster player whom its opening snapshot names, so
    nothing that is captured on or after a game's date changes the game's row.
    Of several reports, the one opened last before the game counts, then the
    one with the smaller slug.  ``status`` is 'listed' while the report is
    open, 'cleared' after it closed, and 'none' without one."""
    keys = ["league_code", "player_csk", "opened_on"]
    opening = snapshots.withColumn("opened_on", F.col("snapshot_date")).join(reports.select(*keys), keys, "left_semi")
    owned = (_players_by_name(opening, rosters, schedule, leagues, keys).join(reports, keys)
             .groupBy("player_id", F.col("opened_on").alias("game_date"))
             .agg(F.min(F.struct("player_csk", "league_code", "opened_on", "closed_on")).alias("r"))
             .select("player_id", "game_date", "r.*"))
    games = appearances.select("player_id", "season", "team_id", "game_id", "game_date", "played")
    status = latest_before(games, owned, ["player_id"], "game_date", ["league_code", "player_csk", "opened_on", "closed_on"])
    texts = snapshots.groupBy("league_code", "player_csk", F.col("snapshot_date").alias("game_date")).agg(
        F.max(F.lower(F.trim("injury_type"))).alias("injury_type"))
    typed = latest_before(status, texts, ["league_code", "player_csk"], "game_date", ["injury_type"])
    return typed.select(
        *games.columns, F.when(F.col("opened_on").isNull(), "none").when(F.col("closed_on") < F.col("game_date"), "cleared")
        .otherwise("listed").alias("status"), "opened_on", F.when(F.col("injury_type") != "", F.col("injury_type")).alias("injury_type"))


def recovery_by_injury(report_episodes: DataFrame, ids: DataFrame, snapshots: DataFrame, absence_eps: DataFrame,
                       pre_post: DataFrame) -> DataFrame:
    """Change in scoring after return by reported injury type, beside absences that nobody reported.

    An absence has the type given when its report opened: of several reports
    the one opened first, then the one with the smaller slug.  'unknown' is a
    report without a type, 'unreported' an absence without a report."""
    matched = _with_reports(report_episodes, ids, absence_eps).groupBy(*absence_eps.columns).agg(
        F.min(F.when(F.col("_overlap"), F.struct("opened_on", "player_csk", "league_code"))).alias("report"))
    texts = snapshots.groupBy("league_code", "player_csk", F.col("snapshot_date").alias("opened_on")).agg(
        F.max(F.lower(F.trim("injury_type"))).alias("text"))
    typed = (matched.select("episode_id", "n_games_missed", "return_game_id", "report.*")
             .join(texts, ["league_code", "player_csk", "opened_on"], "left")
             .withColumn("injury_type", F.when(F.col("opened_on").isNull(), "unreported")
                         .when(F.col("text") != "", F.col("text")).otherwise("unknown")))
    return (typed.join(pre_post.select("episode_id", "delta"), "episode_id", "left").groupBy("injury_type")
            .agg(F.count(F.lit(1)).alias("n_absences"), F.count("return_game_id").alias("n_returned"),
                 F.avg("n_games_missed").alias("mean_games_missed"), F.count("delta").alias("n_compared"),
                 F.avg("delta").alias("mean_delta"), F.stddev_samp("delta").alias("sd_delta")))
