"""Numeric cleaning expressions for feature columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def as_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def finite_or_null(c: Column | str) -> Column:
    """The value as double, with NaN and +/-Infinity turned into null."""
    d = as_double(c)
    return F.when(F.isnan(d) | d.isin(_INF, -_INF), F.lit(None).cast("double")).otherwise(d)


def finite_or(c: Column | str, fill: Column | float) -> Column:
    """The value as double, with null, NaN and +/-Infinity replaced by ``fill``."""
    fill = fill if isinstance(fill, Column) else F.lit(float(fill))
    return F.coalesce(finite_or_null(c), fill)


def is_finite(c: Column | str) -> Column:
    d = as_double(c)
    return d.isNotNull() & ~F.isnan(d) & ~d.isin(_INF, -_INF)
