"""Column helpers for missing and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """NULL for NaN and both infinities; other values unchanged.

    NULL is the only missing value downstream: Spark treats NaN as larger than
    every number and propagates it through ``avg``, so it is removed on entry.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL when ``den`` is 0 or NULL (ANSI mode throws otherwise)."""
    return F.try_divide(num, den)


def pct_of(num: Column, den: Column) -> Column:
    """``100 * num / den``; NULL on zero or NULL ``den``."""
    return F.try_divide(num, den) * F.lit(100.0)
