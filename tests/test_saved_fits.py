"""Tests for subforests, resumable training, sparse one-hot encoding, and reuse of saved models."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

import pitwall
from pitwall.models.examples import FEATURES_COL
from pitwall.models.learners import (
    GBTLearner,
    RandomForestLearner,
    ForestTooLargeError,
    LinearLearner,
)
from pitwall.models.model import FeatureSpec, Model, fit_model, fit_models
from pitwall.models.predictor import FITS_DIR_SETTING, CONCURRENT_SUBFORESTS_SETTING
from pitwall.session import POOL_PROPERTY, changed_settings
from pitwall.sources.reports import create_small_dataframe
from tests.support import assert_same_rows, values

INPUTS = FeatureSpec({"x": 0.0, "z": 0.0})
ROWS_QUERY = "SELECT id, hash(id) / 2e9 AS x, hash(id, 1) / 2e9 AS z, 3 * x + hash(id, 2) / 2e9 AS y FROM range(400)"

SCORING_SCRIPT = """
import json, sys
from pitwall import build_session
from pitwall.models.model import Model
folder, rows, *names = sys.argv[1:]
spark = build_session("local[2]", {"spark.checkpoint.dir": f"{folder}/shared", "spark.sql.shuffle.partitions": "3"})
scored = (Model.load(spark, f"{folder}/{name}").score(spark.sql(rows), "p").orderBy("id") for name in names)
print(json.dumps([[row.p for row in own.collect()] for own in scored]))
"""


@pytest.fixture
def fits(spark, monkeypatch, tmp_path):
    """Record the scheduler pool of each MLlib fit call, using a fit cache isolated from other tests."""
    pools, original_fit = [], Estimator.fit

    def record_fit(estimator, *args):
        pools.append(spark.sparkContext.getLocalProperty(POOL_PROPERTY))
        return original_fit(estimator, *args)

    monkeypatch.setattr(Estimator, "fit", record_fit)
    with changed_settings(spark, {FITS_DIR_SETTING: f"{tmp_path}/shared-fits"}):
        yield pools


def test_forest_prediction_averages_trees_across_size_limited_subforests(spark):
    df = spark.sql(ROWS_QUERY)
    model = fit_model(
        RandomForestLearner(8, grove_nodes=1_700), INPUTS, df, ["id"], "y"
    )
    assert [subforest.trees for subforest in model.predictor.parts] == [2, 3, 3]
    assert max(subforest.nodes for subforest in model.predictor.parts) <= 1_700
    nodes = {
        (node.tree, node.node): node for node in model.predictor.nodes(spark).collect()
    }
    roots = [nodes[tree, 0] for tree in range(8)]
    assert len({root.value for root in roots}) == 8

    def get_leaf_value(node, vector):
        while node.left >= 0:
            node = nodes[
                node.tree,
                node.left if vector[node.input] <= node.threshold else node.right,
            ]
        return node.value

    duplicated_df = df.limit(30).union(df.limit(30))
    with changed_settings(spark, {CONCURRENT_SUBFORESTS_SETTING: 2}):
        scored_df = model.score(duplicated_df, "p")
    assert_same_rows(scored_df.drop("p"), duplicated_df)
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    for row in model.predictor.predict_grove_by_grove(
        INPUTS.with_features(scored_df), "so_far"
    ).collect():
        leaf_values = [get_leaf_value(root, (row.x, row.z)) for root in roots]
        assert row.p == pytest.approx(sum(leaf_values)) and row.p == row.so_far[-1]
        assert row.so_far == pytest.approx(
            [sum(leaf_values[:num_trees]) * 8 / num_trees for num_trees in (2, 5, 8)]
        )
    assert model.importances(spark).first().feature == "x"


def test_tree_size_is_limited_to_fit_driver_memory(spark):
    with pytest.raises(ForestTooLargeError, match="forest_depth of at most 20"):
        RandomForestLearner(200).most_tree_nodes(5_000_000)
    assert {
        RandomForestLearner(200, **limit).most_tree_nodes(10**12)
        for limit in ({"depth": 20}, {"tree_rows": 2**20})
    } == {2**21}
    model = fit_model(
        RandomForestLearner(6, tree_rows=40), INPUTS, spark.sql(ROWS_QUERY), ["id"], "y"
    )
    sample_sizes = values(
        model.predictor.nodes(spark).filter("node = 0"), "weight", "tree"
    )
    assert np.mean(sample_sizes) == pytest.approx(40, rel=0.25)


def test_rerun_fits_only_missing_or_changed_models(spark, tmp_path, monkeypatch, fits):
    df = spark.sql(ROWS_QUERY)
    original_save = PipelineModel.save
    learners = {
        "line": LinearLearner(),
        "forest": RandomForestLearner(5, depth=3, grove_nodes=32),
        "boosted": GBTLearner(3, 2, 0.1),
    }

    def fit_all(selected_learners, train_df, output_dir=tmp_path):
        fits.clear()
        return fit_models(
            selected_learners,
            INPUTS,
            INPUTS.examples(train_df, ["id"], "y"),
            str(output_dir),
        )

    def fail_for_odd_tree_counts(pipeline, path):
        original_save(pipeline, path)
        if getattr(pipeline.stages[0], "getNumTrees", 0) % 2:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(PipelineModel, "save", fail_for_odd_tree_counts)
        fit_all(learners, df)
    assert sorted(fits) == [
        "fit-boosted",
        "fit-forest",
        "fit-forest",
        "fit-forest",
        "fit-line",
    ]
    assert Model.load(spark, f"{tmp_path}/line").score(df, "p").corr("p", "y") > 0.9
    with pytest.raises(FileNotFoundError, match="no finished model"):
        Model.load(spark, f"{tmp_path}/forest")

    resumed_models = fit_all(learners, df.repartition(3))
    assert sorted(fits) == ["fit-boosted", "fit-forest"]
    with changed_settings(spark, {FITS_DIR_SETTING: f"{tmp_path}/no-fits"}):
        uninterrupted_models = fit_all(
            {"forest": learners["forest"]}, df, tmp_path / "unbroken"
        )
    assert len(fits) == 3
    assert_same_rows(
        resumed_models["forest"].score(df, "p"),
        uninterrupted_models["forest"].score(df, "p"),
    )

    fit_all(learners | {"boosted": GBTLearner(3, 2, 0.2)}, df)
    assert fits == ["fit-boosted"]
    fit_all({"line": LinearLearner()}, df.withColumn("y", F.expr("if(id = 7, 0, y)")))
    assert (
        fits == ["fit-line"]
        and spark.sparkContext.getLocalProperty(POOL_PROPERTY) is None
    )


def test_cached_fit_is_reused_across_jobs_when_features_differ_only_by_rounding(
    spark, tmp_path, fits
):
    df = spark.sql(ROWS_QUERY)
    expected_scores = (
        fit_model(LinearLearner(), INPUTS, df, ["id"], "y", f"{tmp_path}/first")
        .score(df, "p")
        .toArrow()
    )
    rounding_error_df = df.withColumn("x", F.col("x") * (1 + 1e-15))
    fit_model(
        LinearLearner(), INPUTS, rounding_error_df, ["id"], "y", f"{tmp_path}/second"
    )
    assert fits == ["fit-first"]

    (tmp_path / "second").rename(tmp_path / "moved")
    assert_same_rows(
        Model.load(spark, f"{tmp_path}/moved").score(df, "p"), expected_scores
    )
    fit_model(LinearLearner(), INPUTS, df, ["id"], "y", f"{tmp_path}/third")
    modified_df = df.withColumn("x", F.expr("if(id = 7, x + 1e-4, x)"))
    fit_model(LinearLearner(), INPUTS, modified_df, ["id"], "y", f"{tmp_path}/last")
    assert fits == ["fit-first", "fit-third", "fit-last"]


def test_one_hot_features_are_sparse_named_and_zero_for_unseen_levels(spark, tmp_path):
    train_df = spark.range(3_000).selectExpr(
        "id", "id % 7 / 9 AS x", "id % 500 - 1 AS team", "int(team = 10) AS y"
    )
    train_df = train_df.withColumn(
        "home", F.expr("elt(int(id % 3) + 1, '', 'Z', 'é.`')")
    )
    feature_spec = FeatureSpec({"x": 0.0}).and_indicators_of(train_df, ["home", "team"])
    assert feature_spec.levels == {"home": ["Z", "é.`"], "team": list(range(499))}
    fit_model(
        GBTLearner(2, 2, 0.5, binary=True),
        feature_spec,
        train_df,
        ["id"],
        "y",
        str(tmp_path),
    )

    model = Model.load(spark, str(tmp_path))
    assert (
        model.importances(spark).first()[1:] == ("team_10", "team", 1)
        and model.importances(spark).count() == 502
    )
    cases = [
        (2.0, "10", "é.`"),
        (2.0, "-1", ""),
        (2.0, "777", "new"),
        (2.0, None, None),
    ]
    scoring_df = create_small_dataframe(
        spark, cases, "x double, team string, home string"
    )
    vectors = [
        row[FEATURES_COL] for row in model.inputs.with_features(scoring_df).collect()
    ]
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    assert vectors == [
        SparseVector(502, {0: 2, 2: 1, 13: 1}),
        *[SparseVector(502, {0: 2})] * 3,
    ]
    assert [row.p > 0.5 for row in model.score(scoring_df, "p").collect()] == [
        True,
        False,
        False,
        False,
    ]
