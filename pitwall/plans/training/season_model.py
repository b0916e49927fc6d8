"""Classifier that predicts whether a team finishes a season in the top three, and its reports.

Reports given a ``trained_dir`` read the artifacts that :func:`season_top_three_model` saved there.
Otherwise they train the classifier first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.constructor_tables import (
    SEASON_AGGREGATIONS,
    STANDING_COLUMNS,
    TARGET,
    TEAM_SEASON_KEY,
)
from pitwall.features.facts import SEASON_KEY
from pitwall.models import attribution
from pitwall.models.learners import (
    CLASSIFIER_TREE_ROWS,
    MAX_DEPTH,
    GBTLearner,
    RandomForestLearner,
    limit_forest_size,
)
from pitwall.models.model import FeatureSpec, Model, fit_model, fit_models
from pitwall.models.selection import (
    choose_classifier,
    publish_classifier,
    saved_reports,
)
from pitwall.operators import sampling
from pitwall.operators.keyed import top_n_per_group
from pitwall.plans.teams.tables import constructor_season_table, ensure_tables_saved
from pitwall.session import choose_task_count
from pitwall.sources.storage import resolve_output_folder, save_table

__all__ = [
    "predicted_top_three_per_season",
    "season_top_three_attribution",
    "season_top_three_importance",
    "season_top_three_model",
    "season_top_three_model_report",
]

MODEL_FOLDER = "season_model"

# Exclude the standings columns to avoid target leakage: the label is derived from them.
FEATURE_COLUMNS = (
    "race_year",
    "constructor_id",
    "nationality",
    *(name for name in SEASON_AGGREGATIONS if name not in STANDING_COLUMNS),
)

# GBTLearner arguments are tree count, depth and learning rate. Depth 5 allows up to 32 leaves.
LEARNERS = {
    "boosted": GBTLearner(400, 4, 0.05, share=0.8, binary=True),
    "boosted_deep": GBTLearner(400, 5, 0.05, share=0.8, binary=True),
    "forest": RandomForestLearner(trees=400, min_leaf_rows=2, binary=True),
}


def season_top_three_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    forest_depth: int = MAX_DEPTH,
    tree_rows: int | None = CLASSIFIER_TREE_ROWS,
) -> DataFrame:
    """Train three classifiers, refit the best on the training and validation sets, and score every team season.

    The test set is not used for training or model selection. All models and reports are saved, and a rerun
    with the same output folder fits only the missing models. Each random forest tree samples at most
    ``tree_rows`` training rows, which bounds its size.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{MODEL_FOLDER}"
    tables_dir = ensure_tables_saved(spark, data_dir, tables_dir)
    seasons_df = save_table(
        constructor_season_table(spark, data_dir, tables_dir), f"{folder}/team_seasons"
    )
    split_df = seasons_df.withColumn(
        "split",
        sampling.stratified_split(
            seasons_df, TEAM_SEASON_KEY, TARGET, sampling.SPLIT_FRACTIONS
        ),
    )
    train_df = split_df.filter(F.col("split") == "train")
    feature_spec = FeatureSpec.learn(train_df, FEATURE_COLUMNS)
    learners = limit_forest_size(LEARNERS, forest_depth, tree_rows)
    candidates = fit_models(
        learners,
        feature_spec,
        feature_spec.examples(train_df, TEAM_SEASON_KEY, TARGET),
        f"{folder}/candidates",
    )
    best_model_name = choose_classifier(candidates, split_df, TARGET, folder)
    train_val_df = split_df.filter(F.col("split") != "test")
    model = fit_model(
        learners[best_model_name],
        feature_spec,
        train_val_df,
        TEAM_SEASON_KEY,
        TARGET,
        f"{folder}/model",
    )
    return publish_classifier(
        best_model_name, model, split_df, TEAM_SEASON_KEY, TARGET, folder
    )


def season_top_three_model_report(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Return validation metrics for the three season classifiers and test metrics for the selected one."""
    return saved_reports(
        spark, _resolve_model_dir(spark, data_dir, trained_dir), "summary"
    )


def season_top_three_importance(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Return the season classifier's 20 most important features, by share of error reduction."""
    return spark.read.parquet(
        f"{_resolve_model_dir(spark, data_dir, trained_dir)}/top_inputs"
    )


def predicted_top_three_per_season(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None, teams: int = 3
) -> DataFrame:
    """Return the test set teams with the highest predicted probability in each season."""
    test_scores_df = _read_test_scores(
        spark, _resolve_model_dir(spark, data_dir, trained_dir)
    )
    top_teams_df = top_n_per_group(
        test_scores_df,
        SEASON_KEY,
        [F.desc("probability"), "constructor_id"],
        teams,
        "predicted_rank",
    )
    return top_teams_df.select(
        *TEAM_SEASON_KEY, "predicted_rank", "probability", TARGET
    )


def season_top_three_attribution(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Rank the season classifier's features by mean absolute Shapley value over the full test set."""
    folder = _resolve_model_dir(spark, data_dir, trained_dir)
    model = Model.load(spark, f"{folder}/model")
    seasons_df = spark.read.parquet(f"{folder}/team_seasons")
    test_df = seasons_df.join(
        _read_test_scores(spark, folder), list(TEAM_SEASON_KEY), "left_semi"
    )
    # Computing Shapley values costs far more than reading the rows, so repartition first for parallelism.
    repartitioned_df = test_df.repartition(
        choose_task_count(spark, test_df.count(), least_per_task=20), *TEAM_SEASON_KEY
    )
    return attribution.rank_contributions(
        attribution.with_contributions(repartitioned_df, model), model
    )


def _resolve_model_dir(
    spark: SparkSession, data_dir: str, trained_dir: str | None
) -> str:
    if trained_dir is None:
        trained_dir = resolve_output_folder(spark, None)
        season_top_three_model(spark, data_dir, trained_dir)
    return f"{trained_dir}/{MODEL_FOLDER}"


def _read_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/scores").filter(F.col("split") == "test")
