"""Ordinary least squares from Gram matrices.

Gram matrices are additive across groups of rows, so one pass over the data supports any number
of fits on unions of those groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variance below this fraction of a column's mean square is treated as rounding noise.
_NOISE_TOLERANCE = 1e-11


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[Column], by: Column
) -> dict[Hashable, np.ndarray]:
    """Collect the Gram matrix of ``1, *columns`` for each group. Intended for a small number of groups."""
    names = [f"value_{index}" for index in range(len(columns) + 1)]
    numeric_df = df.select(
        by, *(column.cast("double") for column in (F.lit(1), *columns))
    ).toDF("group", *names)
    gram_df = (
        numeric_df.select("*", F.posexplode(F.array(*names)).alias("line", "factor"))
        .groupBy("group", "line")
        .agg(*(F.sum(F.col("factor") * F.col(name)) for name in names))
    )
    matrices: dict[Hashable, np.ndarray] = defaultdict(
        lambda: np.zeros((len(names), len(names)))
    )
    for group, row_index, *product_sums in gram_df.collect():
        matrices[group][row_index] = product_sums
    return dict(matrices)


def solve_normal_equations(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients from regressing the last column on the preceding ones.

    A constant feature gets a coefficient of 0. Collinear features split the coefficient between them.
    """
    moments = gram_matrix / gram_matrix[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variance = covariance.diagonal()[:-1]
    nonconstant = np.flatnonzero(variance > _NOISE_TOLERANCE * moments.diagonal()[1:-1])
    stddev = np.sqrt(variance[nonconstant])
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
        stddev, stddev
    )
    coefficients = np.zeros(len(variance))
    coefficients[nonconstant] = (
        np.linalg.lstsq(
            correlation, covariance[nonconstant, -1] / stddev, rcond=_NOISE_TOLERANCE
        )[0]
        / stddev
    )
    return np.concatenate([[means[-1] - means[:-1] @ coefficients], coefficients])
