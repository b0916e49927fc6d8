"""Tests for selecting and encoding informative levels of high-cardinality categorical columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.models.learners import GBTLearner
from pitwall.models.model import FeatureSpec, Model, fit_model
from pitwall.operators.encoding import MAX_LEVELS, select_informative_levels
from pitwall.sources.reports import create_small_dataframe


def squared_error(labels):
    return ((labels - labels.mean()) ** 2).sum()


def test_gain_equals_squared_error_reduction_from_splitting_on_level(spark):
    rng = np.random.default_rng(4)
    teams = rng.choice([None, "", "a", "a", "a", "B", "é"], 300)
    labels = rng.normal(size=300)
    df = create_small_dataframe(
        spark,
        [*zip(teams, labels), ("unlabelled", None), ("a", None)],
        "gain string, level double",
    )
    split_errors = {
        team: sum(map(squared_error, (labels[teams == team], labels[teams != team])))
        for team in ("", *"aBé")
    }
    top_levels = sorted(split_errors, key=split_errors.get)[:3]
    actual = (
        select_informative_levels(df, "gain", "level", most=3)
        .orderBy("gain_rank")
        .collect()
    )
    assert [(row.level, row.row_count) for row in actual] == [
        (team, (teams == team).sum()) for team in top_levels
    ]
    assert [row.gain for row in actual] == pytest.approx(
        [squared_error(labels) - split_errors[team] for team in top_levels]
    )


def test_level_selection_handles_ties_single_level_and_empty_input(spark):
    def rank_levels(rows):
        levels_df = select_informative_levels(
            create_small_dataframe(spark, rows, "team int, y int"), "team", "y", most=2
        )
        return levels_df.orderBy("gain_rank").select("level", "gain").collect()

    assert rank_levels([(10, 1), (9, 1), (11, 1)]) == [(9, 0), (10, 0)]
    assert rank_levels([(5, 1), (5, 0)]) == [(5, 0)]
    assert rank_levels([]) == []
    with pytest.raises(ValueError, match=str(MAX_LEVELS)):
        select_informative_levels(spark.range(1), "id", "id", most=MAX_LEVELS + 1)


def test_model_identifies_informative_levels_of_high_cardinality_column(
    spark, tmp_path
):
    df = spark.range(36_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) AS team", "int(team IN (7, 11999)) AS y"
    )
    with pytest.raises(ValueError, match="telling"):
        FeatureSpec({}).and_indicators_of(df, ["team"])
    feature_spec = FeatureSpec({}).and_telling_indicators_of(df, "team", "y", most=3)
    assert feature_spec.levels == {"team": [-1, 7, 11_999]}
    fit_model(
        GBTLearner(1, 2, 0.5),
        feature_spec,
        df.filter("y = 1 OR id < 300"),
        ["id"],
        "y",
        str(tmp_path),
    )

    model = Model.load(spark, str(tmp_path))
    used_features = model.importances(spark).filter("importance > 0").collect()
    assert {row.feature for row in used_features} == {"team_7", "team_11999"}
    assert model.score(df, "p").filter(F.col("p") != F.col("y")).isEmpty()
