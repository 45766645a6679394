"""Rates per sixty minutes of ice time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_60(events: Column | str, toi_seconds: Column | str, nan_when_no_exposure: bool = False) -> Column:
    """``events * 3600 / toi`` in double precision when ``toi > 0``.

    With no exposure (``toi`` zero, NULL or NaN) the rate is NULL, or NaN
    when ``nan_when_no_exposure`` is set.  The product is formed in double
    precision first, so large integer counts cannot overflow.
    """
    ev = _col(events).cast("double")
    toi = _col(toi_seconds).cast("double")
    exposed = toi.isNotNull() & ~F.isnan(toi) & (toi > 0)
    missing = F.lit(float("nan")) if nan_when_no_exposure else F.lit(None).cast("double")
    return F.when(exposed, ev * SECONDS_PER_HOUR / toi).otherwise(missing)


def per_60_checked(events: Column | str, toi_seconds: Column | str) -> Column:
    """:func:`per_60` that fails the job when it meets negative exposure."""
    toi = _col(toi_seconds)
    return F.when(toi < 0, F.raise_error(F.concat(F.lit("negative time on ice: "), toi.cast("string")))) \
        .otherwise(per_60(events, toi))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double precision, NULL when ``den`` is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d.isNotNull() & (d != 0), _col(num).cast("double") / d)


def assert_no_negative(df: DataFrame, column: str) -> None:
    """Eager guard: raise ``ValueError`` if any value of ``column`` is negative."""
    bad = df.filter(F.col(column) < 0).limit(1).count()
    if bad:
        raise ValueError(f"{column} has negative values")
