"""Entry points: one function per published result, each taking a session
and the folder of landed input tables (``<tables_dir>/<name>.parquet``).

Jobs that write the warehouse take an optional ``warehouse_dir``; without
one they build a fresh warehouse in a new folder under the session's shared
checkpoint folder, and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.functions.rates import per_60_checked
from rinkspark.operators.ordering import earliest_and_latest
from rinkspark.plans import (absences, catch_up, controls, export, full_build, inference, ingest, injuries, performance, projection, ridge,
                             schedule_audit, shooter_summaries, shot_reports, triangulation, xg)
from rinkspark.plans.context import StudyInputs
from rinkspark.session import new_run_dir, stored
from rinkspark.sources import people, read_table, schedule, shots
from rinkspark.warehouse import Warehouse


def _wh(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return ingest.open_warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse"))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --------------------------------------------------------------- warehouse
def warehouse_refresh(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Full rebuild of the warehouse; returns the team-game shot mart."""
    wh = _wh(spark, warehouse_dir)
    return ingest.refresh_warehouse(wh, _t(spark, tables_dir, "schedule_docs"), _t(spark, tables_dir, "shot_rows"))


def warehouse_full_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build every raw, clean and mart table from the landed inputs; returns the rows stored per table."""
    names = ["schedule_docs", "shot_rows", "game_logs", "team_rosters", "injury_pages", "missed_game_labels"]
    return full_build.build_everything(_wh(spark, warehouse_dir), {name: _t(spark, tables_dir, name) for name in names})


def warehouse_catch_up(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                       built_before: dt.datetime = dt.datetime(2025, 2, 1)) -> DataFrame:
    """Bring a warehouse up to date with what landed since its last load; returns every stored row that this changed.

    A new warehouse is first built from what landed before ``built_before``."""
    wh = _wh(spark, warehouse_dir)
    sources = {name: _t(spark, tables_dir, name) for name in [*catch_up.LANDING_TIMES, "team_rosters"]}
    if not wh.exists(catch_up.LOADED_UNTIL):
        catch_up.catch_up(wh, sources, built_before)
    return catch_up.catch_up(wh, sources)


def schedule_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert all landed schedule documents; returns the raw schedule."""
    wh = _wh(spark, warehouse_dir)
    ingest.load_schedule(wh, _t(spark, tables_dir, "schedule_docs"))
    return wh.read("raw.schedule")


def shot_season_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed shot file; returns the raw shot table."""
    wh = _wh(spark, warehouse_dir)
    ingest.load_shots(wh, _t(spark, tables_dir, "shot_rows"))
    return ingest.stored_shots(wh)


def load_counts(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows present and rows quarantined per shot file after a load."""
    wh = _wh(spark, warehouse_dir)
    ingest.load_shots(wh, _t(spark, tables_dir, "shot_rows"))
    present = ingest.stored_shots(wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return (ingest.shot_manifest(wh).select("source_file", "season", "rows_quarantined")
            .join(present, "source_file", "left")
            .select("source_file", "season", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.col("rows_quarantined").cast("bigint")))


def shot_leaderboard_report(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Mean shots per team-game in the latest season, from the stored mart.

    The mart of ``warehouse_dir`` is only read, and without one there are no
    rows.  If no warehouse is named, the mart is first built from the landed shots."""
    wh = Warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse"))
    if warehouse_dir is None:
        ingest.load_shots(wh, _t(spark, tables_dir, "shot_rows"))
        ingest.build_mart(wh)
    return ingest.leaderboard_report(wh)


def warehouse_audit(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Row totals per table and season of a freshly refreshed warehouse."""
    wh = _wh(spark, warehouse_dir)
    ingest.refresh_warehouse(wh, _t(spark, tables_dir, "schedule_docs"), _t(spark, tables_dir, "shot_rows"))
    return ingest.warehouse_audit(wh)


def game_log_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load game logs by player-season replacement; returns the clean log."""
    wh = _wh(spark, warehouse_dir)
    _, clean = ingest.load_game_logs(wh, _t(spark, tables_dir, "game_logs"))
    return clean


def label_csv_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the outside missed-game list with snake_case names."""
    wh = _wh(spark, warehouse_dir)
    return ingest.load_labels(wh, _t(spark, tables_dir, "missed_game_labels"))


# ----------------------------------------------------------------- sources
def season_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested week starts for every season present in the shot feed."""
    seasons = _t(spark, tables_dir, "shot_rows").select("season").distinct()
    return schedule.season_weeks(seasons)


def schedule_field_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed schedule document, the defaults it needs, required fields it lacks and whether a load accepts it."""
    return schedule.field_report(_t(spark, tables_dir, "schedule_docs"))


def roster_skaters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skater rows of the team rosters, one per player, season and team."""
    return people.roster_skaters(_t(spark, tables_dir, "team_rosters"))


def rate_per_60(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player-game rates per sixty minutes from the clean game log."""
    clean = people.clean_game_log(_t(spark, tables_dir, "game_logs"))
    return clean.select(
        "player_id", "game_id", "toi_seconds",
        per_60_checked("goals", "toi_seconds").alias("goals_per_60"),
        per_60_checked(F.col("goals") + F.col("assists"), F.col("toi_seconds")).alias("points_per_60"),
        per_60_checked("shots", "toi_seconds").alias("shots_per_60"))


# ------------------------------------------------------------ shot reports


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots.loaded_shots(_t(spark, tables_dir, "shot_rows"))


def shot_clean(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the clean shot table (one row per shot of each file) after a
    shot load, with a per-file report of repeats removed."""
    wh = _wh(spark, warehouse_dir)
    ingest.load_shots(wh, _t(spark, tables_dir, "shot_rows"))
    loaded = ingest.stored_shots(wh)
    wh.write_version("clean.shots", shot_reports.shot_clean(loaded), partition_by=["season"])
    wh.write_version("clean.shots_repeats_removed", shot_reports.repeats_removed(loaded))
    return wh.read("clean.shots").select(*shot_reports.CLEAN_SHOT_COLUMNS)


def shot_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.shot_type_mix(_loaded(spark, tables_dir))


def shot_location_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.shot_location_grid(_loaded(spark, tables_dir))


def top_shooters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.top_shooters(_loaded(spark, tables_dir))


def approx_distinct_shooters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.approx_distinct_shooters(_loaded(spark, tables_dir))


def approx_xg_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.approx_xg_quantiles(_loaded(spark, tables_dir))


def team_game_xg_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.team_game_xg_share(ingest.shots_per_game(_loaded(spark, tables_dir)))


def goalie_shot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.goalie_shot_summary(_t(spark, tables_dir, "shot_rows"))


def duplicate_shot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.duplicate_shot_report(_t(spark, tables_dir, "shot_rows"))


def shot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.shot_features(_t(spark, tables_dir, "shot_rows"))


def team_season_shot_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_reports.team_season_shot_shares(_t(spark, tables_dir, "shot_rows"))


def clean_key_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return shot_reports.clean_key_conform(ctx.loaded_shots, ctx.schedule)


def approx_shooters_any_period(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store a summary of shooters per team and day, and answer every span of months from these alone."""
    wh = _wh(spark, warehouse_dir)
    ctx = StudyInputs(spark, tables_dir)
    shooter_summaries.add_shots(wh, shot_reports.clean_key_conform(ctx.loaded_shots, ctx.schedule, "shooter_id"))
    return shooter_summaries.shooters_by_month_span(wh.read(shooter_summaries.DAILY_SHOOTERS))


def shot_archive_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None,
                        shots_per_file: int = 500_000) -> DataFrame:
    """Export clean shots with their game dates, ordered by month and rink area; returns the catalogue of files."""
    ctx = StudyInputs(spark, tables_dir)
    extra = [c for c in shot_reports.CLEAN_SHOT_COLUMNS if c not in ("source_file", "shot_id", "season", "game_id", "team")]
    dated = shot_reports.clean_key_conform(shot_reports.shot_clean(ctx.loaded_shots), ctx.schedule, *extra)
    return export.export_shots(dated, export_dir or new_run_dir(spark, "shot-export"), shots_per_file)


def vendor_xg_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xg.vendor_xg_evaluation(_loaded(spark, tables_dir))


def vendor_xg_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xg.vendor_xg_calibration(_loaded(spark, tables_dir))


def xg_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xg.xg_model(_t(spark, tables_dir, "shot_rows"))


def xg_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the expected-goal model and the feed's own values diverge, and which is nearer the goals scored."""
    feed = _t(spark, tables_dir, "shot_rows")
    return xg.xg_divergences(xg.xg_model(feed), shots.feed_in_season(feed), shot_reports.shot_features(feed))


def xg_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xg.xg_model_comparison(_t(spark, tables_dir, "shot_rows"))


# -------------------------------------------------------- schedule audits
def schedule_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing_rows, _ = schedule.listings(_t(spark, tables_dir, "schedule_docs"))
    return schedule_audit.schedule_state_changes(listing_rows)


def schedule_week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_audit.schedule_week_coverage(_t(spark, tables_dir, "schedule_docs"))


def schedule_shot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return schedule_audit.schedule_shot_coverage(ctx.schedule, ctx.loaded_shots)


def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing_rows, _ = schedule.listings(_t(spark, tables_dir, "schedule_docs"))
    return schedule_audit.game_results(listing_rows)


def goal_source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile goals per team and game between final scores, shots and game logs."""
    ctx = StudyInputs(spark, tables_dir)
    listing_rows, _ = schedule.listings(ctx.table("schedule_docs"))
    once = shot_reports.shot_clean(ctx.loaded_shots)
    return schedule_audit.goal_source_check(schedule_audit.game_results(listing_rows),
                                            shot_reports.clean_key_conform(once, ctx.schedule, "goal"), ctx.clean_log)


# ------------------------------------------------------------- game logs
def game_log_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = people.typed_game_log(_t(spark, tables_dir, "game_logs"))
    both = earliest_and_latest(log, ["player_id", "game_id"], "fetched_at",
                               ["goals", "assists", "shots", "toi_seconds"])
    differs = None
    for c in ("goals", "assists", "shots", "toi_seconds"):
        d = ~F.col(f"first_{c}").eqNullSafe(F.col(f"last_{c}"))
        differs = d if differs is None else differs | d
    return both.filter(differs).select(
        "player_id", "game_id", "first_fetched_at", "last_fetched_at", "first_goals", "last_goals",
        F.col("first_toi_seconds").alias("first_toi"), F.col("last_toi_seconds").alias("last_toi"))


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.player_season_totals(StudyInputs(spark, tables_dir).clean_log)


def season_scoring_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.season_scoring_rollup(ctx.clean_log, ctx.table("team_rosters"))


def performance_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.performance_metrics(ctx.clean_log, ctx.loaded_shots)


def scoring_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.scoring_leaders(performance_metrics(spark, tables_dir))


def age_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.age_curves(performance.performance_metrics(ctx.clean_log, ctx.loaded_shots), ctx.skaters)


def approx_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.approx_rate_percentiles(
        performance.performance_metrics(ctx.clean_log, ctx.loaded_shots), ctx.table("team_rosters"))


# ------------------------------------------------------------- absences
def team_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StudyInputs(spark, tables_dir).team_schedule


def roster_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StudyInputs(spark, tables_dir).stints


def player_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StudyInputs(spark, tables_dir).appearance_rows


def absence_study(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                  min_length: int = 3) -> DataFrame:
    """Write the clean team schedule and appearances and the episode mart;
    returns the episodes read back.  Each table is written once and the
    next step reads it back, which also cuts the lineage."""
    wh = _wh(spark, warehouse_dir)
    ctx = StudyInputs(spark, tables_dir)
    wh.write_version("clean.team_schedule", ctx.team_schedule, sort_within=["team_id", "season", "game_no"])
    sched = wh.read("clean.team_schedule")
    app = absences.player_appearances(ctx.stints, sched, ctx.clean_log)
    wh.write_version("clean.player_appearances", app, sort_within=["player_id", "season", "team_id", "game_date"])
    eps = absences.absence_episodes(wh.read("clean.player_appearances"), min_length)
    wh.write_version("mart.absence_episodes", eps)
    return wh.read("mart.absence_episodes").select(*absences.EPISODE_COLUMNS)


def absence_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return absences.absence_reconcile(ctx.appearances, ctx.episodes(3), ctx.labels_raw)


def proxy_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absences.proxy_correlation(absence_reconcile(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return absences.threshold_sweep(ctx.appearances, ctx.labels_raw)


def absence_validation(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the label list, write the reconciliation mart at minimum length
    3, and return the ranked threshold sweep (rank 1 is the choice)."""
    wh = _wh(spark, warehouse_dir)
    ctx = StudyInputs(spark, tables_dir)
    labels = ingest.load_labels(wh, ctx.table("missed_game_labels"))
    app = ctx.appearances
    wh.write_version("mart.absence_reconcile", absences.absence_reconcile(app, ctx.episodes(3), labels))
    sweep = absences.threshold_sweep(app, labels)
    wh.write_version("mart.threshold_sweep", sweep)
    return wh.read("mart.threshold_sweep").select("min_length", "n_pairs", "pearson_r", "rank")


def coverage_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return absences.coverage_checks(ctx.clean_log, ctx.episodes(3))


def player_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return absences.player_availability(ctx.appearances, ctx.episodes(3))


def rolling_rates(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    return performance.rolling_rates(StudyInputs(spark, tables_dir).appearance_rows, window)


def pre_post_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.pre_post_metrics(ctx.episodes(3), ctx.appearances)


def recovery_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return performance.recovery_curve(ctx.episodes(3), ctx.appearances)


def with_without_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team share of expected goals with and without each skater, to show what an absence costs."""
    ctx = StudyInputs(spark, tables_dir)
    keyed = shot_reports.clean_key_conform(ctx.loaded_shots, ctx.schedule, "x_goal")
    return performance.with_without_player(ctx.appearance_rows, ctx.team_schedule, keyed)


def matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return controls.matched_controls(ctx.episodes(3, with_game_no=True), ctx.appearances, ctx.skaters)


def matched_controls_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    eps = ctx.episodes(3, with_game_no=True)
    return controls.matched_controls_summary(eps, controls.matched_controls(eps, ctx.appearances, ctx.skaters))


def bootstrap_ci(spark: SparkSession, tables_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return inference.bootstrap_ci(ctx.episodes(3), ctx.appearances, replicates, seed)


def mixed_effects_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return inference.mixed_effects_fit(inference.model_rows(ctx.episodes(3), ctx.appearances, ctx.skaters))


def cluster_robust_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = StudyInputs(spark, tables_dir)
    return inference.cluster_robust_ols(inference.model_rows(ctx.episodes(3), ctx.appearances, ctx.skaters))


# ------------------------------------------------------------- injuries
def injury_snapshots(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert snapshot rows of all pages and write the layout report."""
    wh = _wh(spark, warehouse_dir)
    injuries.load_pages(wh, _t(spark, tables_dir, "injury_pages"))
    return wh.read("raw.injury_snapshots").select(*injuries.SNAPSHOT_COLUMNS)


def snapshot_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _t(spark, tables_dir, "injury_pages")
    return injuries.snapshot_episodes(injuries.injury_snapshots(pages), injuries.capture_dates(pages))


def injury_report_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Snapshot upsert, layout report and the injury-episode mart."""
    wh = _wh(spark, warehouse_dir)
    injuries.load_pages(wh, _t(spark, tables_dir, "injury_pages"))
    injuries.build_episode_mart(wh)
    return wh.read("mart.injury_episodes")


def label_player_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return injuries.label_player_match(_t(spark, tables_dir, "missed_game_labels"), _t(spark, tables_dir, "team_rosters"))


# ------------------------------------------------- studies without a fixed form


def recovery_study(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                   replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Recovery after absence: the per-team and league curves of points per
    60 by games since return, league bootstrap bands, the matched controls'
    own rate as a baseline, and the mixed model's per-game recovery slope.

    Components are written to the warehouse (mart.recovery_curve,
    mart.recovery_bands, mart.episode_controls, mart.recovery_model) and the
    combined table is returned: one row per (team_id, offset), team_id NULL
    for the league."""
    wh = _wh(spark, warehouse_dir)
    ctx = StudyInputs(spark, tables_dir)
    wh.write_version("clean.player_appearances", ctx.appearance_rows)
    app = wh.read("clean.player_appearances")
    eps_full = absences.absence_episodes(app, 3, with_game_no=True)
    wh.write_version("mart.absence_episodes_study", eps_full)
    eps_full = wh.read("mart.absence_episodes_study")
    eps = eps_full.select(*absences.EPISODE_COLUMNS)
    wh.write_version("mart.recovery_curve", performance.recovery_curve(eps, app))
    wh.write_version("mart.recovery_bands", inference.bootstrap_ci(eps, app, replicates, seed))
    pairs = controls.matched_controls(eps_full, app, ctx.skaters)
    wh.write_version("mart.episode_controls", pairs)
    model = inference.mixed_effects_fit(inference.model_rows(eps, app, ctx.skaters))
    wh.write_version("mart.recovery_model", model)
    # Baseline: matched controls' season points per 60, pooled per episode team and league.
    season_rate = app.filter("played").groupBy("player_id", "season").agg(
        F.sum(F.col("goals") + F.col("assists")).alias("pts"), F.sum("toi_seconds").alias("toi"))
    base = (wh.read("mart.episode_controls").join(eps.select("episode_id", "season", "team_id"), "episode_id")
            .join(season_rate.withColumnRenamed("player_id", "control_player_id"), ["control_player_id", "season"]))
    base = base.groupingSets([["team_id"], []], "team_id").agg(
        F.sum("pts").alias("pts"), F.sum("toi").alias("toi"), F.count(F.lit(1)).alias("n_pairs"))
    base = base.select("team_id", per_60_checked("pts", "toi").alias("control_points_per_60"), "n_pairs")
    slope = wh.read("mart.recovery_model").filter(F.col("term") == "offset").select(
        F.col("estimate").alias("model_offset_slope"))
    curve = wh.read("mart.recovery_curve")
    bands = wh.read("mart.recovery_bands").select("offset", "lo", "hi")
    league = curve.filter(F.col("team_id").isNull()).join(bands, "offset", "left")
    teams = curve.filter(F.col("team_id").isNotNull()).withColumn("lo", F.lit(None).cast("double")) \
        .withColumn("hi", F.lit(None).cast("double"))
    both = league.unionByName(teams)
    both = both.join(base.withColumnRenamed("team_id", "_t"), both["team_id"].eqNullSafe(F.col("_t")), "left").drop("_t")
    # One fitted coefficient of the league's model; it says nothing of a single team.
    slope_row = slope.first()
    slope_value = F.lit(slope_row[0] if slope_row else None).cast("double")
    return both.withColumn("model_offset_slope", F.when(F.col("team_id").isNull(), slope_value)) \
        .select("team_id", "offset", "n_games", "points_per_60", "lo", "hi", "control_points_per_60", "n_pairs",
                "model_offset_slope")


def ridge_plus_minus(spark: SparkSession, tables_dir: str, reg_param: float = 0.05) -> DataFrame:
    """Ridge-adjusted xG plus-minus per skater and league-season, with the top ten flagged."""
    ctx = StudyInputs(spark, tables_dir)
    leagues = projection.team_leagues(ctx.table("schedule_docs"), ctx.schedule)
    shot_ids = shot_reports.clean_key_conform(ctx.loaded_shots, ctx.schedule, "x_goal")
    return ridge.ridge_plus_minus(ctx.clean_log, ctx.team_schedule, shot_ids, leagues, reg_param)


def league_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-to-season points-per-60 factors between leagues."""
    ctx = StudyInputs(spark, tables_dir)
    leagues = projection.team_leagues(ctx.table("schedule_docs"), ctx.schedule)
    return projection.league_translation(projection.league_scoring(ctx.clean_log, leagues))


def season_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-season points per 60 per skater from past seasons and age."""
    ctx = StudyInputs(spark, tables_dir)
    leagues = projection.team_leagues(ctx.table("schedule_docs"), ctx.schedule)
    seasons = projection.player_league_seasons(ctx.clean_log, leagues)
    curve = performance.age_curves(performance.performance_metrics(ctx.clean_log, ctx.loaded_shots), ctx.skaters,
                                   first=None)
    return projection.season_projection(seasons, ctx.skaters, curve)


def _report_links(spark: SparkSession, tables_dir: str):
    ctx = StudyInputs(spark, tables_dir)
    pages = ctx.table("injury_pages")
    snaps = injuries.injury_snapshots(pages)
    report_eps = injuries.snapshot_episodes(snaps, injuries.capture_dates(pages))
    leagues = projection.team_leagues(ctx.table("schedule_docs"), ctx.schedule)
    ids = triangulation.report_player_ids(snaps, ctx.table("team_rosters"), ctx.schedule, leagues)
    return ctx, report_eps, ids


def injury_list_vs_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each derived absence episode with the injury-report episode that overlaps it, if any."""
    ctx, report_eps, ids = _report_links(spark, tables_dir)
    return triangulation.report_vs_absences(report_eps, ids, ctx.episodes(3))


def reported_injury_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in scoring after return by reported injury type, beside unreported absences."""
    ctx, report_eps, ids = _report_links(spark, tables_dir)
    snapshots = injuries.injury_snapshots(ctx.table("injury_pages"))
    return triangulation.recovery_by_injury(report_eps, ids, snapshots, ctx.episodes(3),
                                            performance.pre_post_metrics(ctx.episodes(3), ctx.appearances))


def game_injury_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game a skater played or missed, with the injury status last reported before it."""
    ctx = StudyInputs(spark, tables_dir)
    pages = ctx.table("injury_pages")
    snapshots = stored(injuries.injury_snapshots(pages), "injury-snapshots")
    reports = injuries.snapshot_episodes(snapshots, injuries.capture_dates(pages))
    leagues = projection.team_leagues(ctx.table("schedule_docs"), ctx.schedule)
    return triangulation.injury_status(ctx.appearance_rows, snapshots, reports, ctx.table("team_rosters"), ctx.schedule, leagues)


def injury_triangulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player-season: derived, listed and reported absences and how many sources agree."""
    ctx, report_eps, ids = _report_links(spark, tables_dir)
    matches = injuries.label_player_match(ctx.table("missed_game_labels"), ctx.table("team_rosters"))
    return triangulation.triangulate(ctx.appearances, ctx.episodes(3), matches, report_eps, ids)
