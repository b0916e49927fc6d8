"""Row-wise arithmetic with explicit null handling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clip_upper(value: Column, limit: int) -> Column:
    """Cap the value at ``limit``. Preserves nulls, which ``least`` would replace with the limit."""
    return F.when(value > limit, limit).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_of_positive(*columns: str) -> Column:
    """Return the row-wise mean of the positive values in ``columns``, or null if there are none."""
    total = sum(F.when(F.col(name) > 0, F.col(name)).otherwise(0.0) for name in columns)
    return F.try_divide(total, sum(to_indicator(F.col(name) > 0) for name in columns))


def is_in_range(
    column: str, lower_bound: int | None, upper_bound: int | None
) -> Column:
    """Check that the value is within the inclusive bounds. If both bounds are ``None``, nulls pass too."""
    meets_lower_bound = (
        F.lit(True) if lower_bound is None else F.col(column) >= lower_bound
    )
    meets_upper_bound = (
        F.lit(True) if upper_bound is None else F.col(column) <= upper_bound
    )
    return meets_lower_bound & meets_upper_bound
