"""Forecasts of finishing order from pre-race features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import driver_race_table, driver_season_table, season_state
from pitwall.features.driver_race_table import POST_RACE_FEATURES, PRE_RACE_FEATURES
from pitwall.features.facts import ENTRY_KEY, RaceFacts
from pitwall.features.season_state import STATE_COLUMNS
from pitwall.models.learners import RandomForestLearner
from pitwall.models.model import FeatureSpec, Model, fit_model, check_no_leakage
from pitwall.operators.history import WindowOrdering, add_history
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.plans.training.preparation import split_off_latest_year
from pitwall.sources.csv_files import save_csv
from pitwall.sources.reports import save_and_describe
from pitwall.sources.storage import resolve_output_folder, stage

__all__ = ["next_race_forecast", "prerace_position_model"]

# Finishing positions are noisy, so a small forest with large leaves performs as well as a larger one.
FORECAST_LEARNER = RandomForestLearner(trees=30, depth=7, min_leaf_rows=20)


def prerace_position_model(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = PRE_RACE_FEATURES
) -> DataFrame:
    """Train on earlier years' history features and predict the latest year's finishing orders."""
    check_no_leakage(inputs, POST_RACE_FEATURES, "not known before the race")
    label = driver_race_table.LABEL
    table = driver_race_table.build(RaceFacts.read(spark, data_dir))
    required_columns = dict.fromkeys((*ENTRY_KEY, "race_year", *inputs, label))
    train_df, scoring_df = split_off_latest_year(
        stage(table.select(*required_columns), "prerace-inputs")
    )
    model = fit_model(
        FORECAST_LEARNER,
        FeatureSpec.learn(train_df, inputs),
        train_df,
        ENTRY_KEY,
        label,
    )
    return _predict_finishing_order(model, scoring_df, [label])


def next_race_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the finishing order of each ongoing season's next race from form and standings, and save it as CSV."""
    facts = RaceFacts.read(spark, data_dir)
    label = driver_season_table.LABEL
    # Compute season state for past and upcoming entries in one pass; only past entries have a label.
    past_entries = facts.results.select(
        "result_id", *ENTRY_KEY, driver_season_table.label().alias(label)
    )
    entries = past_entries.unionByName(
        season_state.upcoming_entries(facts), allowMissingColumns=True
    )
    state = season_state.state_before_race(season_state.season_rows(facts), facts)
    features_df = stage(
        season_state.with_state(entries, state, facts).fillna(0, STATE_COLUMNS),
        "season-state",
    )
    feature_spec = FeatureSpec(dict.fromkeys(STATE_COLUMNS, 0))
    model = fit_model(
        FORECAST_LEARNER,
        feature_spec,
        features_df.filter(F.isnotnull(label)),
        ["result_id"],
        label,
    )
    forecast = _predict_finishing_order(
        model, features_df.filter(F.isnull(label)), STATE_COLUMNS
    )
    return save_and_describe(
        forecast,
        f"{resolve_output_folder(spark, output_dir)}/next_race_forecast",
        save_csv,
    )


def _predict_finishing_order(
    model: Model, entries: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    scored_df = model.score(entries, "predicted_position").select(
        *ENTRY_KEY, *passthrough_columns, "predicted_position"
    )
    rank = WindowOrdering(("race_id",), ("predicted_position", "driver_id")).rank()
    ranked_df = add_history(
        scored_df, {"predicted_rank": rank}, find_hot_groups(entries, ["race_id"])
    )
    return ranked_df.withColumn("predicted_rank", F.col("predicted_rank").cast("int"))
