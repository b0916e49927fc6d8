"""Regression model that predicts a team's championship position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.constructor_tables import CAR_KEY, CLEAN_SCHEMA
from pitwall.models.learners import GBTLearner
from pitwall.models.model import FeatureSpec, fit_model, check_no_leakage
from pitwall.operators.metrics import regression_errors
from pitwall.operators.sampling import holdout
from pitwall.plans.teams.tables import load_or_build_clean_table, ensure_tables_saved
from pitwall.sources.archive import Archive
from pitwall.sources.reports import save_report
from pitwall.sources.schemas import column_names
from pitwall.sources.storage import resolve_output_folder, save_table

__all__ = [
    "constructor_standing_error_report",
    "constructor_standing_importance",
    "constructor_standing_model",
]

MODEL_FOLDER = "standing_model"
LABEL = "standings_position"
FEATURE_COLUMNS = tuple(
    name
    for name in column_names(CLEAN_SCHEMA)
    if name not in (LABEL, "result_id", "series_id")
)
LEARNER = GBTLearner(trees=300, depth=4, learning_rate=0.05)
NUM_REPORTED_FEATURES = 15


def constructor_standing_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    inputs: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Train the championship position regressor on 80% of the cleaned table, and score every row.

    Saves the model, scores, error metrics and top feature importances.
    """
    check_no_leakage(inputs, [LABEL], "it is the label")
    folder = f"{resolve_output_folder(spark, output_dir)}/{MODEL_FOLDER}"
    clean_df = load_or_build_clean_table(
        Archive(spark, data_dir), ensure_tables_saved(spark, data_dir, tables_dir)
    )
    split_df = clean_df.dropna(subset=LABEL).withColumn("split", holdout(CAR_KEY))
    is_test = F.col("split") == "test"
    train_df = split_df.filter(~is_test)
    model = fit_model(
        LEARNER,
        FeatureSpec.learn(train_df, inputs),
        train_df,
        CAR_KEY,
        LABEL,
        f"{folder}/model",
    )

    scores_df = save_table(
        model.score(split_df, "prediction").select(
            *CAR_KEY, LABEL, "split", "prediction"
        ),
        f"{folder}/scores",
    )
    save_report(
        regression_errors(scores_df, LABEL, {"boosted": F.col("prediction")}, is_test),
        folder,
        "errors",
    )
    importance_df = model.importances(spark).drop("source_column")
    save_report(
        importance_df.filter(F.col("importance_rank") <= NUM_REPORTED_FEATURES),
        folder,
        "top_inputs",
    )
    return scores_df


def constructor_standing_importance(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Return the regressor's most important features. Trains a new model if ``trained_dir`` is omitted."""
    return spark.read.parquet(
        f"{_resolve_model_dir(spark, data_dir, trained_dir)}/top_inputs"
    )


def constructor_standing_error_report(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Return the regressor's test set error metrics. Trains a new model if ``trained_dir`` is omitted."""
    errors_df = spark.read.parquet(
        f"{_resolve_model_dir(spark, data_dir, trained_dir)}/errors"
    )
    metric_columns = (
        F.col(f"test_{name}").alias(name)
        for name in ("mae", "rmse", "r2", "within_one")
    )
    return errors_df.select(
        (F.col("train_rows") + F.col("test_rows")).alias("total_rows"),
        "test_rows",
        *metric_columns,
    )


def _resolve_model_dir(
    spark: SparkSession, data_dir: str, trained_dir: str | None
) -> str:
    if trained_dir is None:
        trained_dir = resolve_output_folder(spark, None)
        constructor_standing_model(spark, data_dir, trained_dir)
    return f"{trained_dir}/{MODEL_FOLDER}"
