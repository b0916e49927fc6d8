"""Exact evaluation metrics for regressors and binary classifiers, for datasets of any size.

Classification metrics read the columns ``label`` (0 or 1) and ``score``. Use ``by`` to
compute them for several models or splits in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numeric import ratio_or_zero
from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowOrdering,
    add_sliced_history,
    trailing_rows,
)
from pitwall.operators.hot_groups import aggregate_with_skew_handling
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage

# A model is flagged as overfit below, or underfit above, these ratios of training error to test error.
OVERFIT_RATIO_THRESHOLD = 0.6
UNDERFIT_RATIO_THRESHOLD = 1.5

DEFAULT_THRESHOLD = 0.5
SIGNIFICANCE_LEVEL = 0.05


def regression_errors(
    df: DataFrame, target_col: str, predictions: Mapping[str, Column], is_test: Column
) -> DataFrame:
    """Return one row per named prediction with its ``model``, a fit ``verdict`` and metrics for each split.

    The splits are ``train`` and ``test``; each has ``rows``, ``mae``, ``mse``, ``rmse``, ``r2``
    and the percentage ``within_one``. Undefined metrics are null.
    """

    def build_split_metrics(
        split: str, in_split: Column, predicted: Column
    ) -> list[Column]:
        actual = F.when(in_split, F.col(target_col).cast("double"))
        error = F.abs(predicted - actual)
        mse = F.avg(error * error)
        return [
            F.count(actual).alias(f"{split}_rows"),
            F.avg(error).alias(f"{split}_mae"),
            mse.alias(f"{split}_mse"),
            F.sqrt(mse).alias(f"{split}_rmse"),
            (1 - F.try_divide(mse, F.var_pop(actual))).alias(f"{split}_r2"),
            (100 * F.avg((error <= 1).cast("int"))).alias(f"{split}_within_one"),
        ]

    model_metrics = (
        F.struct(
            F.lit(name).alias("model"),
            *build_split_metrics("train", ~is_test, predicted),
            *build_split_metrics("test", is_test, predicted),
        )
        for name, predicted in predictions.items()
    )
    verdict = (
        F.when(
            F.col("train_rmse") < OVERFIT_RATIO_THRESHOLD * F.col("test_rmse"),
            "overfit",
        )
        .when(
            F.col("train_rmse") > UNDERFIT_RATIO_THRESHOLD * F.col("test_rmse"),
            "underfit",
        )
        .otherwise("good")
    )
    return (
        df.agg(F.array(*model_metrics).alias("models"))
        .select(F.inline("models"))
        .withColumn("verdict", verdict)
    )


def compare_models_pairwise(
    df: DataFrame,
    target_col: str,
    predictions: Mapping[str, Column],
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test whether ``model`` is ``better`` or ``worse`` than ``other`` for every pair of named predictions.

    Uses a paired z-test, so per-row difficulty common to both models cancels out. ``mae_difference`` is the mean
    of the model's absolute error minus the other's, and ``closer_share`` is the fraction of rows where that is
    negative. The ``verdict`` is ``alike`` unless the difference is significant given its ``standard_error``, with a
    Bonferroni correction that caps the family-wise error rate at ``alpha``. Rows with a null are excluded from the
    affected pair. All pairs are computed in one scan.
    """
    pairs = list(combinations(predictions, 2))
    if not pairs:
        raise ValueError("A comparison needs at least two models")
    errors = {
        name: F.abs(predicted - F.col(target_col))
        for name, predicted in predictions.items()
    }

    def compare_pair(model: str, other: str) -> Column:
        error_diff = errors[model] - errors[other]
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(other).alias("other"),
            F.count(error_diff).alias("row_count"),
            F.avg(error_diff).alias("mae_difference"),
            F.sqrt(F.try_divide(F.var_samp(error_diff), F.count(error_diff))).alias(
                "standard_error"
            ),
            F.avg((error_diff < 0).cast("int")).alias("closer_share"),
        )

    margin = NormalDist().inv_cdf(1 - alpha / (2 * len(pairs))) * F.col(
        "standard_error"
    )
    difference = F.col("mae_difference")
    verdict = (
        F.when(difference < -margin, "better")
        .when(difference > margin, "worse")
        .otherwise("alike")
    )
    comparisons_df = df.agg(
        F.array(*(compare_pair(*pair) for pair in pairs)).alias("pairs")
    )
    return comparisons_df.select(F.inline("pairs")).withColumn("verdict", verdict)


def confusion_matrix(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as four counts, predicting 1 for scores above ``threshold``."""
    positives = F.col("label").cast("bigint")
    return scored_df.groupBy(*by).agg(
        *_confusion_counts(positives, 1 - positives, threshold)
    )


def class_scores(label: int) -> dict[str, Column]:
    """Return one class's ``precision``, ``recall`` and ``f_score`` from the :func:`confusion_matrix` columns."""
    target_class, other_class = (
        ("positives", "negatives") if label else ("negatives", "positives")
    )
    tp = F.col(f"true_{target_class}")
    fp = F.col(f"false_{target_class}")
    fn = F.col(f"false_{other_class}")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F-score and support for both classes, plus macro and weighted averages."""
    true_negatives = F.col("true_negatives")
    false_positives = F.col("false_positives")
    false_negatives = F.col("false_negatives")
    true_positives = F.col("true_positives")
    negative_scores = class_scores(0)
    positive_scores = class_scores(1)
    negatives = true_negatives + false_positives
    positives = true_positives + false_negatives

    def build_report_row(
        name: str, negative_weight: Column, positive_weight: Column, support: Column
    ) -> Column:
        means = (
            ratio_or_zero(
                negative_scores[metric] * negative_weight
                + positive_scores[metric] * positive_weight,
                negative_weight + positive_weight,
            ).alias(metric)
            for metric in positive_scores
        )
        return F.struct(
            F.lit(name).alias("class_name"), *means, support.alias("support")
        )

    report_rows = F.array(
        build_report_row("0", F.lit(1), F.lit(0), negatives),
        build_report_row("1", F.lit(0), F.lit(1), positives),
        build_report_row("macro", F.lit(1), F.lit(1), negatives + positives),
        build_report_row("weighted", negatives, positives, negatives + positives),
    )
    column_renames = {"precision": "precision_score", "recall": "recall_score"}
    return confusion_df.select(*by, F.inline(report_rows)).withColumnsRenamed(
        column_renames
    )


def threshold_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts for each distinct score, with running totals in descending score order.

    This is the input to :func:`roc_curve` and :func:`accuracy_and_auc`. Scores are neither
    binned nor shuffled to a single partition.
    """
    counts_df = aggregate_with_skew_handling(
        stage(scored_df.select(*by, "score", "label"), "scores"),
        [*by, "score"],
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    by_score_desc = WindowOrdering(tuple(by), ("score",), descending=True)
    measures = {
        "point_index": by_score_desc.count("positives", trailing_rows()),
        "positives_so_far": by_score_desc.sum("positives", trailing_rows()),
        "negatives_so_far": by_score_desc.sum("negatives", trailing_rows()),
        "all_positives": by_score_desc.sum("positives", WHOLE_GROUP),
        "all_negatives": by_score_desc.sum("negatives", WHOLE_GROUP),
    }
    staged_df = stage(counts_df, "score-counts")
    return add_sliced_history(staged_df, measures, staged_df.count())


def roc_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every point of the ROC curve, including the origin (point 0, with a null threshold)."""
    origin_df = counts_df.groupBy(*by).agg(
        *(
            F.lit(0).cast("bigint").alias(name)
            for name in ("point_index", "positives_so_far", "negatives_so_far")
        ),
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return origin_df.unionByName(counts_df, allowMissingColumns=True).select(
        *by,
        "point_index",
        F.col("score").alias("threshold"),
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        F.try_divide("positives_so_far", "all_positives").alias("tpr"),
        F.try_divide("negatives_so_far", "all_negatives").alias("fpr"),
    )


def accuracy_and_auc(
    counts_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix, ``accuracy`` and exact ``roc_auc``, where tied scores get half credit."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    correct_count = F.when(F.col("score") > threshold, positives).otherwise(negatives)
    concordant_pairs = negatives * (F.col("positives_so_far") - positives / 2)
    return counts_df.groupBy(*by).agg(
        *_confusion_counts(positives, negatives, threshold),
        F.try_divide(F.sum(correct_count), F.sum(positives + negatives)).alias(
            "accuracy"
        ),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def roc_auc_by_feature(
    df: DataFrame, columns: Sequence[str], label: str, decimals: int = 6
) -> DataFrame:
    """Return the exact univariate ``roc_auc`` of each column, with one row per ``feature``.

    Values are rounded first so that floating-point noise does not break ties. ``positive_count`` and
    ``negative_count`` count each class's non-null values; the AUC is null if either is zero.
    """
    rounded_columns = (
        F.round(F.col(name).cast("double"), decimals).alias(name) for name in columns
    )
    scored_df = (
        df.select(label, *rounded_columns)
        .unpivot(label, list(columns), "feature", "score")
        .dropna()
    )
    counts_df = threshold_counts(
        scored_df.withColumnRenamed(label, "label"), ["feature"]
    )
    auc_df = accuracy_and_auc(counts_df, by=["feature"]).select(
        "feature",
        (F.col("true_positives") + F.col("false_negatives")).alias("positive_count"),
        (F.col("true_negatives") + F.col("false_positives")).alias("negative_count"),
        "roc_auc",
    )
    features_df = create_small_dataframe(
        df.sparkSession, zip(columns), "feature string"
    )
    return features_df.join(F.broadcast(auc_df), "feature", "left").fillna(
        0, ["positive_count", "negative_count"]
    )


def _confusion_counts(
    positives: Column, negatives: Column, threshold: float
) -> list[Column]:
    predicted_positive = F.col("score") > threshold
    cells = {
        "true_negatives": F.when(~predicted_positive, negatives),
        "false_positives": F.when(predicted_positive, negatives),
        "false_negatives": F.when(~predicted_positive, positives),
        "true_positives": F.when(predicted_positive, positives),
    }
    return [
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in cells.items()
    ]
