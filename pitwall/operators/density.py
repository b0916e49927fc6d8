"""Gaussian kernel density estimation for any number of columns or groups, using two scans and built-in functions.

Values are grouped into bins 1/64 of a bandwidth wide, and each bin is represented by its mean. Within nine
bandwidths, this changes a value's kernel by less than 0.3%. Kernels are also truncated, so a bin contributes only
to nearby grid points: the omitted contributions total less than 0.1% of what the minimum value alone contributes
to the first point. A curve's error is therefore within 0.4% of its peak, even with extreme outliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numeric import finite_or_null
from pitwall.operators.keyed import lookup_stored
from pitwall.sources.storage import stage

CURVE_POINTS = 200

_BINS_PER_BANDWIDTH = 64
_NEGLIGIBLE_FRACTION = 0.001


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = CURVE_POINTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Compute a :func:`density_by_group` curve for each of ``columns``, keyed by ``column_name``."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    return density_by_group(
        unpivoted_df, "value", ["column_name"], num_points, smoothness
    )


def density_by_group(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    num_points: int = CURVE_POINTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Estimate each group's ``density`` at ``num_points`` evenly spaced points from its minimum to its maximum.

    ``bandwidth`` is Scott's rule (sample standard deviation over the fifth root of ``value_count``) times
    ``smoothness``. Null keys and null or non-finite values are skipped. A group with zero variance gets no
    curve. Scales to any number and size of groups, because each task shuffles only one row per bin.
    """
    if num_points < 2 or smoothness <= 0:
        raise ValueError("A curve needs at least two points and a positive smoothness")
    values_df = df.select(
        *group_cols, finite_or_null(F.col(column).cast("double")).alias("value")
    ).dropna()
    stats_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("lowest"),
        (F.max("value") - F.min("value")).alias("span"),
        finite_or_null(
            smoothness * F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
        ).alias("bandwidth"),
    )
    stats_df = stage(stats_df.filter("span > 0 AND bandwidth > 0"), "curves")
    min_value = F.col("lowest")
    bandwidth = F.col("bandwidth")
    value_count = F.col("value_count")

    # From here on, positions are measured in bandwidths from the minimum value.
    position = (F.col("value") - min_value) / bandwidth
    bins_df = (
        lookup_stored(values_df, stats_df, group_cols, spread_by="value")
        .dropna(subset="bandwidth")
        .groupBy(*stats_df.columns, F.floor(position * _BINS_PER_BANDWIDTH))
        .agg(F.count("*").alias("weight"), F.avg(position).alias("mean"))
    )
    mean = F.col("mean")
    step = F.col("span") / bandwidth / (num_points - 1)
    cutoff_radius = F.sqrt(2 * F.log(value_count / _NEGLIGIBLE_FRACTION))
    first_index = F.greatest(F.floor((mean - cutoff_radius) / step), F.lit(0))
    last_index = F.least(F.ceil((mean + cutoff_radius) / step), F.lit(num_points - 1))
    kernel = F.exp(-F.pow(F.col("point_index") * step - mean, 2) / 2) / math.sqrt(
        2 * math.pi
    )
    contributions_df = bins_df.withColumn(
        "point_index",
        F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
    )
    grid_df = stats_df.withColumn(
        "point_index", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    return (
        contributions_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*grid_df.columns)
        .agg(F.sum(F.col("weight") * kernel).alias("kernels"))
        .select(
            *group_cols,
            "point_index",
            (min_value + F.col("point_index") * F.col("span") / (num_points - 1)).alias(
                "x_value"
            ),
            value_count,
            bandwidth,
            (F.zeroifnull("kernels") / value_count / bandwidth).alias("density"),
        )
    )
