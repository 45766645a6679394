"""Column-level helpers.  All are built-in Spark expressions except the
name normaliser, which needs Unicode decomposition and runs as an
Arrow-batched pandas UDF."""

from rinkspark.functions.rates import per_60, per_60_checked, ratio_or_null
from rinkspark.functions.seasons import (age_on_oct1, file_season, season_from_label,
                                         start_year)
from rinkspark.functions.text import normalise_code, normalise_name, snake_case

__all__ = [
    "per_60", "per_60_checked", "ratio_or_null", "age_on_oct1", "file_season",
    "season_from_label", "start_year", "normalise_code", "normalise_name", "snake_case",
]
