"""Categorical feature encoding. Encodings are fitted on training data and applied unchanged to new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.hot_groups import NO_HOT_GROUPS, find_hot_groups
from pitwall.operators.keyed import lookup
from pitwall.operators.sampling import seeded_hash

# Cap cardinality: level lists are held on the driver, and trees compute statistics for every indicator.
MAX_LEVELS = 10_000
MAX_INFORMATIVE_LEVELS = 1_000

# Each level's mean label is smoothed toward the global mean, which is weighted as this many extra rows.
TARGET_ENCODING_SMOOTHING = 20
TARGET_ENCODING_FOLDS = 5

Level = str | int


def get_distinct_levels(
    df: DataFrame, column: str, allow_high_cardinality: bool = False
) -> list[Level]:
    """Return a column's distinct non-null values, sorted numerically or by code point.

    Raises ``ValueError`` for more than ``MAX_LEVELS`` values, unless ``allow_high_cardinality`` is set.
    """
    distinct_df = df.select(column).dropna().distinct()
    level_rows = (
        distinct_df.collect()
        if allow_high_cardinality
        else distinct_df.take(MAX_LEVELS + 1)
    )
    if len(level_rows) > MAX_LEVELS and not allow_high_cardinality:
        raise ValueError(
            f"{column} has over {MAX_LEVELS} levels; encode it by its label rates or its telling levels"
        )
    return sorted(level for (level,) in level_rows)


def select_informative_levels(
    df: DataFrame, column: str, label: str, most: int = MAX_INFORMATIVE_LEVELS
) -> DataFrame:
    """Return up to ``most`` levels with the highest gain, ranked by ``gain_rank``, from a column of any cardinality.

    Each ``level`` has a ``row_count``, a ``label_sum``, and the ``excess`` of that sum over what the global mean
    predicts. Its ``gain`` is the squared error reduction from a root split on its indicator; ties go to the
    lower level. Rows with a null label are dropped, and rows with a null level count only toward the global statistics.
    """
    if not 0 <= most <= MAX_LEVELS:
        raise ValueError(f"A category can have 0 to {MAX_LEVELS} indicators")
    labelled_df = (
        df.select(column, F.col(label).cast("double"))
        .toDF("level", "label")
        .dropna(subset="label")
    )
    total_count, global_mean = labelled_df.agg(
        F.count("*").cast("double"), F.zeroifnull(F.avg("label"))
    ).first()
    stats_df = (
        labelled_df.dropna()
        .groupBy("level")
        .agg(F.count("*").alias("row_count"), F.sum("label").alias("label_sum"))
    )
    row_count = F.col("row_count")
    excess = F.col("label_sum") - row_count * global_mean
    gain = F.zeroifnull(
        F.try_divide(
            excess * excess * total_count, row_count * (total_count - row_count)
        )
    )
    sort_order = (F.desc("gain"), "level")
    top_levels_df = (
        stats_df.withColumns({"excess": excess, "gain": gain})
        .orderBy(*sort_order)
        .limit(most)
    )
    return top_levels_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("gain_rank"), "*"
    )


def one_hot_encode(column: str, levels: Sequence[str]) -> Column:
    """Return a one-hot array with one entry per level. Unseen levels encode as all zeros."""
    position = F.array_position(
        F.lit(list(levels)).cast("array<string>"), F.col(column)
    ).cast("int")
    one_hot = F.array_insert(F.array_repeat(F.lit(0), len(levels) - 1), position, 1)
    return F.when(position > 0, one_hot).otherwise(
        F.array_repeat(F.lit(0), len(levels))
    )


def level_name(column: str) -> Column:
    """Format the row's level as ``<column>_<level>``, whether or not it has an indicator."""
    return F.concat(F.lit(f"{column}_"), F.col(column).cast("string"))


def indicator_name(column: str, levels: Sequence[Level]) -> Column:
    """Return the name of the row's active indicator, or null if there is none."""
    return F.when(F.col(column).isin(*levels), level_name(column))


def with_feature_vector(
    df: DataFrame,
    output_col: str,
    numeric_features: Sequence[Column],
    row_levels: Sequence[Column],
    indicators: Sequence[str],
) -> DataFrame:
    """Add an MLlib vector of ``numeric_features``, followed by one entry for each name in ``indicators``.

    An indicator is 1 if its name is in ``row_levels``, so null and unseen levels encode as all
    zeros. The vector is sparse whenever that is smaller, so the cost per row does not depend on the
    number of levels. ``df`` may be a streaming DataFrame.
    """
    numeric_cols = {
        f"{output_col}_{i}": feature for i, feature in enumerate(numeric_features)
    }
    df = df.withColumns(numeric_cols)
    input_cols = list(numeric_cols)
    levels_col = f"{output_col}_levels"
    indicators_col = f"{output_col}_indicators"
    if indicators:
        encoder = CountVectorizerModel.from_vocabulary(
            list(indicators), levels_col, indicators_col, binary=True
        )
        levels = F.array_compact(F.array(*row_levels).cast("array<string>"))
        df = encoder.transform(df.withColumn(levels_col, levels))
        input_cols.append(indicators_col)
    return (
        VectorAssembler(inputCols=input_cols, outputCol=output_col)
        .transform(df)
        .withMetadata(output_col, {})
        .drop(levels_col, *input_cols)
    )


def rate_name(column: str) -> str:
    """Return the name of the target encoding column for ``column``."""
    return f"_{column}_rate"


def label_rates(
    train_df: DataFrame, column: str, label: str, global_mean: float
) -> DataFrame:
    """Compute the target encoding: each level's mean label, smoothed toward ``global_mean``.

    Use this for columns whose cardinality grows with the data. The levels stay in a DataFrame, and
    ordering them by mean label lets a tree find their best partition in a single split.
    """
    return train_df.groupBy(column).agg(
        _smoothed_mean(F.sum(label), F.count(label), global_mean).alias(
            rate_name(column)
        )
    )


def with_target_encoding(
    df: DataFrame, rates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Append the target encoding from ``rates_df``, or null for unseen levels. ``df`` may be a streaming DataFrame."""
    input_cols = [df[f"`{name}`"] for name in df.columns]
    hot_groups = NO_HOT_GROUPS if df.isStreaming else find_hot_groups(df, join_keys)
    return lookup(
        df, rates_df, join_keys, hot_groups, spread_by=F.struct(*input_cols)
    ).select(*input_cols, *rates_df.drop(*join_keys).columns)


def with_out_of_fold_target_encoding(
    train_df: DataFrame, key_cols: Sequence[str], column: str, label: str
) -> DataFrame:
    """Add a target encoding for training, computed from the other folds so that a row's own label never leaks."""
    df = train_df.withColumn(
        "_fold", seeded_hash([F.lit("fold"), *key_cols]) % TARGET_ENCODING_FOLDS
    )
    oof_labels = [
        F.when(F.col("_fold") != fold, F.col(label))
        for fold in range(TARGET_ENCODING_FOLDS)
    ]
    oof_means = df.agg(*map(F.avg, oof_labels)).first()
    fold_rates = F.array(
        *(
            _smoothed_mean(F.sum(labels), F.count(labels), mean or 0.0)
            for labels, mean in zip(oof_labels, oof_means)
        )
    )
    rates_df = (
        df.groupBy(column)
        .agg(fold_rates.alias("rates"))
        .select(column, F.posexplode("rates"))
    )
    rates_df = rates_df.select(
        column,
        F.col("pos").cast("bigint").alias("_fold"),
        F.col("col").alias(rate_name(column)),
    )
    return with_target_encoding(df, rates_df, [column, "_fold"]).drop("_fold")


def _smoothed_mean(total: Column, count: Column, global_mean: float) -> Column:
    return (F.coalesce(total, F.lit(0)) + TARGET_ENCODING_SMOOTHING * global_mean) / (
        count + TARGET_ENCODING_SMOOTHING
    )
