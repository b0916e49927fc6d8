"""Exact quantiles without collecting a column's values in a single task.

Spark's exact ``percentile`` keeps every distinct value of a group in the memory of one task.
This module counts values first, then uses cumulative counts to find the values at the
target ranks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowOrdering,
    add_history,
    trailing_rows,
)
from pitwall.operators.hot_groups import HotGroups
from pitwall.sources.storage import estimate_input_bytes

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Median bound estimation: the minimum input size worth sampling, the sample size and the percentile range.
_MIN_BYTES_FOR_SAMPLING = 16 << 20
_SAMPLE_BYTES = 1 << 20
_MEDIAN_BRACKET = [0.48, 0.52]
_MEDIAN_BRACKET_ACCURACY = 500


def numeric_value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value, returning the ``by`` columns, ``column_name``, ``value`` and ``count``."""
    numeric_df = rows.select(*by, *(F.col(name).cast("double") for name in columns))
    values = numeric_df.unpivot(list(by), list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return values.groupBy(*by, "column_name", "value").count()


def quantiles_from_counts(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Return one row per group and column of :func:`numeric_value_counts`, with one column per quantile.

    The quantile ``p`` of ``n`` values is the value at zero-based rank ``p * (n - 1)``,
    linearly interpolated between adjacent values.
    """
    ordering = WindowOrdering((*by, "column_name"), ("value",))
    totals = {
        "through": ordering.sum("count", trailing_rows()),
        "total": ordering.sum("count", WHOLE_GROUP),
    }
    cumulative_counts = add_history(counts, totals, hot_groups)
    return cumulative_counts.groupBy(*ordering.key).agg(
        *(_interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def compute_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or ``None`` if it has no non-null values.

    Values far from the median only need to be counted, so on large inputs they are collapsed to
    negative or positive infinity before the shuffle. A median that falls outside the estimated
    bounds is recomputed from the original values.
    """
    median_bounds = _likely_middles(rows, columns)
    collapsed_columns = {
        name: F.when(F.col(name) < low, -math.inf)
        .when(F.col(name) > high, math.inf)
        .otherwise(F.col(name))
        for name, (low, high) in median_bounds.items()
    }
    medians = _medians_from_counts(rows.withColumns(collapsed_columns), columns)
    columns_to_recompute = [
        name for name in median_bounds if not math.isfinite(medians[name])
    ]
    return medians | _medians_from_counts(rows, columns_to_recompute)


def compute_group_medians(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Return exact medians as ``<column>_median``, with one row per group that has non-null values."""
    medians = quantiles_from_counts(
        numeric_value_counts(rows, columns, by), MEDIAN, by, hot_groups
    )
    pivot_exprs = (
        F.max(F.when(F.col("column_name") == name, F.col("median"))) for name in columns
    )
    return medians.groupBy(*by).agg(
        *(value.alias(f"{name}_median") for name, value in zip(columns, pivot_exprs))
    )


def _medians_from_counts(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    medians = (
        quantiles_from_counts(numeric_value_counts(rows, columns), MEDIAN).collect()
        if columns
        else []
    )
    return dict.fromkeys(columns) | dict(medians)


def _likely_middles(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Sequence[float]]:
    """Estimate narrow lower and upper bounds for each column's median from a sample."""
    input_bytes = estimate_input_bytes(rows)
    if input_bytes < _MIN_BYTES_FOR_SAMPLING or not columns:
        return {}
    bound_exprs = (
        F.percentile_approx(name, _MEDIAN_BRACKET, _MEDIAN_BRACKET_ACCURACY).alias(name)
        for name in columns
    )
    sample_bounds = (
        rows.sample(_SAMPLE_BYTES / input_bytes, seed=0).agg(*bound_exprs).first()
    )
    return {name: bounds for name, bounds in sample_bounds.asDict().items() if bounds}


def _interpolate_quantile(share: float) -> Column:
    rank = share * (F.col("total") - 1)
    lower = F.min(F.when(F.col("through") > F.floor(rank), F.col("value")))
    upper = F.min(F.when(F.col("through") > F.ceil(rank), F.col("value")))
    fraction = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
