"""End-to-end tests of the training jobs, evaluated on holdout data.

To keep these tests fast, the ensembles use one tenth of their configured trees. The production
hyperparameters are checked in ``test_model_settings``.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pitwall.models.model import LeakageError
from pitwall.plans.drivers.tables import driver_season_table
from pitwall.plans.teams.tables import constructor_clean_table
from pitwall.plans.training import (
    forecasts,
    season_model,
    standing_model,
)
from tests.support import data_dir, values


@pytest.fixture(scope="module")
def archive():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, archive, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tables"))
    constructor_clean_table(spark, archive, output_dir)
    driver_season_table(spark, archive, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def driver_table(tables):
    return f"{tables}/driver_season_table"


def compute_auc(scores_pdf):
    positives, negatives = (
        scores_pdf.probability[scores_pdf.target == label].to_numpy()
        for label in (1, 0)
    )
    return np.mean(
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    )


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def get_top_20_features(importances_df):
    top_pdf = importances_df.orderBy("importance_rank").toPandas()
    assert (
        list(top_pdf.columns) == ["importance_rank", "feature", "importance"]
        and top_pdf.feature.is_unique
    )
    assert (
        list(top_pdf.importance_rank) == list(range(1, 21))
        and top_pdf.importance.is_monotonic_decreasing
    )
    assert top_pdf.importance.min() >= 0 and top_pdf.importance.sum() <= 1 + 1e-9
    return list(top_pdf.feature)


def test_standing_model_metrics_and_feature_importances(
    spark, archive, tables, tmp_path
):
    scores_pdf = standing_model.constructor_standing_model(
        spark, archive, str(tmp_path), tables
    ).toPandas()
    test_pdf = scores_pdf.query("split == 'test'")
    assert (
        1
        - np.mean((test_pdf.prediction - test_pdf.standings_position) ** 2)
        / test_pdf.standings_position.var(ddof=0)
        > 0.7
    )
    errors = (test_pdf.prediction - test_pdf.standings_position).abs()
    r2 = 1 - rmse(errors) ** 2 / test_pdf.standings_position.var(ddof=0)
    within_one_pct = 100 * (errors <= 1).mean()
    (report,) = standing_model.constructor_standing_error_report(
        spark, archive, str(tmp_path)
    ).collect()
    assert tuple(report) == pytest.approx(
        (
            len(scores_pdf),
            len(test_pdf),
            errors.mean(),
            rmse(errors),
            r2,
            within_one_pct,
        )
    )
    importances_df = standing_model.constructor_standing_importance(
        spark, archive, str(tmp_path)
    )
    top_pdf = importances_df.orderBy("importance_rank").toPandas()
    assert (
        list(top_pdf.importance_rank) == list(range(1, 16))
        and top_pdf.importance.is_monotonic_decreasing
    )
    assert (
        "standings_points" in list(top_pdf.feature[:3])
        and top_pdf.importance.sum() <= 1 + 1e-9
    )


def test_rejects_features_with_target_leakage(spark, archive):
    with pytest.raises(LeakageError, match="standings_position"):
        standing_model.constructor_standing_model(
            spark, archive, inputs=["grid", "standings_position"]
        )
    with pytest.raises(LeakageError, match="completion_ratio"):
        forecasts.prerace_position_model(
            spark, archive, inputs=["prior_points", "completion_ratio"]
        )


def test_season_classifier_predictions_and_reports(spark, archive, tables, tmp_path):
    scores_pdf = season_model.season_top_three_model(
        spark, archive, str(tmp_path), tables
    ).toPandas()
    test_pdf = scores_pdf.query("split == 'test'")
    assert (
        compute_auc(test_pdf) > 0.7
        and (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    )

    report_pdf = season_model.season_top_three_model_report(
        spark, archive, str(tmp_path)
    ).toPandas()
    validation_pdf = (
        report_pdf.query("stage == 'validation'")
        .set_index("model")
        .loc[list(season_model.LEARNERS)]
    )
    assert (
        list(report_pdf.model[report_pdf.is_chosen])
        == [validation_pdf.roc_auc.idxmax()] * 2
        == [scores_pdf.model[0]] * 2
    )
    assert report_pdf.query("stage == 'test'").roc_auc.item() == pytest.approx(
        compute_auc(test_pdf)
    )

    key_cols = ["series_id", "race_year", "constructor_id"]
    top_three_pdf = (
        test_pdf.sort_values(["probability", "constructor_id"], ascending=[False, True])
        .groupby(key_cols[:2])
        .head(3)
    )
    predicted_df = season_model.predicted_top_three_per_season(
        spark, archive, str(tmp_path)
    )
    assert sorted(predicted_df.select(key_cols).collect()) == sorted(
        top_three_pdf[key_cols].itertuples(index=False)
    )

    attribution_pdf = season_model.season_top_three_attribution(
        spark, archive, str(tmp_path)
    ).toPandas()
    assert attribution_pdf.mean_abs_contribution.is_monotonic_decreasing and set(
        attribution_pdf.row_count
    ) == {len(test_pdf)}
    assert not attribution_pdf.feature[:3].str.startswith("nationality").any()
    top_features = get_top_20_features(
        season_model.season_top_three_importance(spark, archive, str(tmp_path))
    )
    assert {"race_points", "points", "grid", "position_order"} & set(top_features[:3])


def assert_valid_ranks(forecast_pdf):
    sorted_pdf = forecast_pdf.sort_values(
        ["race_id", "predicted_position", "driver_id"]
    )
    assert list(sorted_pdf.predicted_rank) == list(
        sorted_pdf.groupby("race_id").cumcount() + 1
    )


def test_prerace_model_predicts_latest_year_from_historical_features(spark, archive):
    forecast_pdf = forecasts.prerace_position_model(spark, archive).toPandas()
    assert forecast_pdf.predicted_position.corr(forecast_pdf.final_position) > 0.3
    assert_valid_ranks(forecast_pdf)
