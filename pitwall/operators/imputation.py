"""Null imputation with fill values that are fitted once and can be saved for later scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.quantiles import compute_medians
from pitwall.sources.storage import load_json, save_json

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column, or ``None`` for a column with no non-null values."""
    return df.agg(*(F.avg(name).alias(name) for name in columns)).first().asDict()


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Approximate each column's median with a quantile sketch, without shuffling the values."""
    median_exprs = (
        F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(name) for name in columns
    )
    return df.agg(*median_exprs).first().asDict()


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace nulls with a fill value per column. A float fill value widens an integer column to double."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def save_medians(train_df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Compute the exact medians of the training data and save them for later imputation."""
    save_json(train_df.sparkSession, compute_medians(train_df, columns), path)


def fill_with_saved_medians(df: DataFrame, path: str) -> DataFrame:
    """Impute nulls in validation, test or new data with the saved training medians."""
    return fill_nulls(df, load_json(df.sparkSession, path))
