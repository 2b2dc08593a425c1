"""Cleaning of measured values, metric names and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_usable(c) -> Column:
    """True when a value takes part in a statistic: neither NULL nor NaN.

    Infinities are ordinary ordered values. The result is never NULL.
    """
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def is_finite(c) -> Column:
    """True for values that are neither NULL, NaN nor infinite."""
    c = _col(c)
    return is_usable(c) & (F.abs(c) != F.lit(float("inf")))


def normalize_zero(c) -> Column:
    """Map -0.0 to 0.0 so that both zeros group, join and order as one value."""
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def clean_metric(c) -> Column:
    """Metric names compare after trimming surrounding spaces and lower-casing."""
    return F.lower(F.trim(_col(c)))


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))


def utc_month(c) -> Column:
    """UTC calendar month of a timestamp as 'YYYY-MM'."""
    d = utc_day(c)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))
