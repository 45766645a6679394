"""Season encodings and ages.

Schedules carry an eight-digit season (20232024), shots and logs the start
year (2023), labels text such as '2023-24'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_year(season8: Column | str) -> Column:
    """20232024 -> 2023 (integer part of division by 10000)."""
    c = F.col(season8) if isinstance(season8, str) else season8
    return F.floor(c / 10000).cast("int")


def file_season(source_file: Column | str) -> Column:
    """Season named by a shot file, e.g. 'R01/shots_2023.csv' -> 2023."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"(\d{4})(?=[^/\d]*$)", 1).cast("int")


def season_from_label(text: Column | str) -> Column:
    """Leading four digits of a season text such as '2023-24'."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, r"^\s*(\d{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def age_on_oct1(birth_date: Column | str, season: Column | str) -> Column:
    """Whole years of age on 1 October of the season's start year."""
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    s = F.col(season) if isinstance(season, str) else season
    not_yet = (F.month(b) > 10) | ((F.month(b) == 10) & (F.dayofmonth(b) > 1))
    return (s - F.year(b) - not_yet.cast("int")).cast("int")
