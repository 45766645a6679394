"""Weekly schedule documents: validation, flattening and the season calendar.

A landed document is one JSON object per week with a ``gameWeek`` array of
days, each with a ``games`` array.  Flattening keeps the positions of the day
and of the game inside the document, because together with the landing time
and file name they define the arrival order that the upsert needs.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.schemas import SCHEDULE_WEEK_DDL

#: Bounds of the requested weeks: first Monday on or after 1 October of the
#: start year through 30 April of the following year.
CALENDAR_START = (10, 1)
CALENDAR_END = (4, 30)

#: Required column of a listing -> where a document has it.  A value that is absent, null or of a wrong type is missing.
REQUIRED_FIELDS = {
    "game_id": "id",
    "season": "season",
    "game_type": "gameType",
    "game_date": "gameDate or the day's date",
    "start_text": "startTimeUTC",
    "home_team_id": "homeTeam.id",
    "home_abbrev": "homeTeam.abbrev",
    "away_team_id": "awayTeam.id",
    "away_abbrev": "awayTeam.abbrev",
}
#: Column of a listing that has a default -> condition under which the default is used.
DEFAULTED = {
    "dates_defaulted": "no_game_date AND game_date IS NOT NULL",
    "states_defaulted": "raw_state IS NULL",
}


def _parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def is_json_object(body: Column) -> Column:
    """True when the text parses as JSON and its top level is an object."""
    return _parsed(body).isNotNull() & body.rlike(r"^\s*\{")


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed documents into parsable ones and the quarantine.

    Returns ``(good, quarantine)``; ``good`` carries the parsed week array as
    ``week``; ``quarantine`` holds file_name, league_code, landed_at, reason.
    """
    marked = docs.withColumn("_ok", is_json_object(F.col("body")))
    good = (marked.filter("_ok")
            .withColumn("week", F.expr(f"try_variant_get(try_parse_json(body), '$.gameWeek', '{SCHEDULE_WEEK_DDL}')"))
            .drop("_ok"))
    bad = (marked.filter(~F.col("_ok"))
           .select("file_name", "league_code", F.col("landed_at").cast("timestamp_ntz"),
                   F.lit("body is not a JSON object").alias("reason")))
    return good, bad


def flatten_listings(good_docs: DataFrame) -> DataFrame:
    """One row per game listing, with field defaults and the arrival order.

    Defaults: an absent or null ``gameDate`` takes the day's date; an absent
    or null ``gameState`` becomes ''.  ``arrival`` is a struct that orders
    listings by (landed_at, file_name, day position, game position).
    """
    days = good_docs.select(
        "file_name", "league_code", "landed_at",
        F.posexplode("week").alias("day_pos", "day"))
    games = days.select(
        "file_name", "league_code", "landed_at", "day_pos", F.col("day.date").alias("day_date"),
        F.posexplode("day.games").alias("game_pos", "g"))
    # Parse with its offset, then express the instant as a UTC wall clock
    # whatever the session's zone is.
    start = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                               F.to_timestamp(F.col("g.startTimeUTC")).cast("timestamp_ntz"))
    return games.select(
        F.struct(F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "file_name",
                 "day_pos", "game_pos").alias("arrival"),
        "file_name", "league_code",
        F.col("g.id").alias("game_id"),
        F.col("g.season").alias("season"),
        F.col("g.gameType").alias("game_type"),
        F.coalesce(F.col("g.gameDate"), F.col("day_date")).try_cast("date").alias("game_date"),
        F.col("g.gameDate").isNull().alias("no_game_date"),
        start.alias("start_utc"),
        F.col("g.startTimeUTC").alias("start_text"),
        F.col("g.homeTeam.id").alias("home_team_id"),
        F.col("g.homeTeam.abbrev").alias("home_abbrev"),
        F.col("g.awayTeam.id").alias("away_team_id"),
        F.col("g.awayTeam.abbrev").alias("away_abbrev"),
        F.coalesce(F.col("g.gameState"), F.lit("")).alias("game_state"),
        F.col("g.gameState").alias("raw_state"),
        F.col("g.homeTeam.score").alias("home_score"),
        F.col("g.awayTeam.score").alias("away_score"),
    )


def listings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattened listings of all parsable documents, and the quarantine."""
    good, bad = split_documents(docs)
    return flatten_listings(good), bad


def missing_fields() -> Column:
    """Names of the required fields that a listing lacks, '' if it has all."""
    return F.concat_ws(", ", *[F.when(F.col(column).isNull(), F.lit(field)) for column, field in REQUIRED_FIELDS.items()])


def complete_listings(listing_rows: DataFrame) -> DataFrame:
    """The listings, for a load: reading them fails at one that lacks a required field, naming file and field."""
    missing = missing_fields()
    fault = F.raise_error(F.concat(F.lit("schedule listing in "), F.col("file_name"), F.lit(" lacks "), missing))
    return listing_rows.withColumn("game_id", F.when(missing != "", fault.cast("bigint")).otherwise(F.col("game_id")))


def field_report(docs: DataFrame) -> DataFrame:
    """Per document, whether a load would accept it: defaults it needs and listings that lack a required field.

    A document that does not parse has no listings and is not accepted; a load
    sets it aside.  A listing counts once however many fields it lacks."""
    listing_rows, _ = listings(docs)
    counts = listing_rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_games"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in DEFAULTED.items()],
        F.count_if(missing_fields() != "").alias("n_missing"))
    files = docs.select("file_name", F.coalesce(is_json_object(F.col("body")), F.lit(False)).alias("parsable"))
    numbers = ["n_games", *DEFAULTED, "n_missing"]
    return (files.join(counts, "file_name", "left").fillna(0, numbers)
            .select("file_name", "parsable", *numbers, (F.col("parsable") & (F.col("n_missing") == 0)).alias("accepted")))


def week_of_file(file_name: Column | str) -> Column:
    """The week date named after 'week=' in a landed file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(c, r"week=(\d{4}-\d{2}-\d{2})", 1))


def season_weeks(seasons: DataFrame, season_col: str = "season") -> DataFrame:
    """Each Monday from the first on or after 1 October of the start year
    through 30 April of the next year, per season: (season, week_start, week_text)."""
    y = F.col(season_col).cast("int")
    first = F.next_day(F.date_sub(F.make_date(y, F.lit(CALENDAR_START[0]), F.lit(CALENDAR_START[1])), 1), "MON")
    last = F.make_date(y + 1, F.lit(CALENDAR_END[0]), F.lit(CALENDAR_END[1]))
    weeks = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    keep = [c for c in seasons.columns if c != season_col]
    out = seasons.select(*keep, y.alias("season"), F.explode(weeks).alias("week_start"))
    return out.withColumn("week_text", F.date_format("week_start", "yyyy-MM-dd"))


def season_weeks_for(spark: SparkSession, years: list[int]) -> DataFrame:
    """:func:`season_weeks` for a short list of start years given by the caller."""
    return season_weeks(spark.createDataFrame([(int(y),) for y in years], "season int"))
