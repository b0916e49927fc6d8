"""Tests for random forest training and scoring on the executors."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from pitwall.models import attribution, groves, predictor, saved_trees
from pitwall.models.learners import RandomForestLearner
from pitwall.models.model import FeatureSpec, Model, fit_model
from pitwall.models.predictor import FITS_DIR_SETTING
from pitwall.models.trees import BINS, BinnedFeatures, Frontier, TreeParams, Tree
from pitwall.session import changed_settings
from tests.support import values

INPUTS = FeatureSpec({"x": 0.0, "z": 0.0}, {"team": [1, 2, 3, 4]})

ROWS_QUERY = """
    SELECT id, pmod(hash(id), 20) AS x, pmod(hash(id, 1), 9) - 4 AS z, id % 5 AS team,
        x + 9 * int(team = 3) + hash(id, 2) / 1e9 AS y
    FROM range(900)"""


@pytest.fixture(scope="module")
def forest(spark):
    learner = RandomForestLearner(
        2, depth=9, min_leaf_rows=2, grove_nodes=1, mllib_rows=0, branch_rows=200
    )
    return learner, fit_model(learner, INPUTS, spark.sql(ROWS_QUERY), ["id"], "y")


def sum_squared_errors(labels):
    return ((labels - labels.mean()) ** 2).sum()


def test_splits_are_optimal_in_upper_levels_and_subtrees(spark, forest):
    learner, model = forest
    bins, blocks = INPUTS.examples(spark.sql(ROWS_QUERY), ["id"], "y").binned()
    blocks, params = blocks.collect(), TreeParams(6, 2, 6, 9, 2, 0.0, learner.seed)
    assert sum(block.rows.size for block in blocks) == 900 and [
        len(thresholds) for thresholds in bins.cuts
    ] == [19, 8]
    nodes = {
        (node.tree, node.node): node for node in model.predictor.nodes(spark).collect()
    }

    def validate_and_count_nodes(node, features, labels, depth):
        assert (node.weight, 2 * node.value) == (
            len(labels),
            pytest.approx(labels.mean()),
        )
        split_masks = (
            column <= value for column in features.T for value in np.unique(column)
        )
        valid_masks = (
            mask
            for mask in split_masks
            if depth < 9 and 2 <= mask.sum() <= len(labels) - 2
        )
        errors = [
            sum_squared_errors(labels[mask]) + sum_squared_errors(labels[~mask])
            for mask in valid_masks
        ]
        assert (node.left >= 0) == bool(errors)
        if not errors:
            return 1
        assert 2 * node.error_reduction == pytest.approx(
            sum_squared_errors(labels) - min(errors), rel=1e-5
        )
        left_mask = features[:, node.input] <= node.threshold
        children = (
            (nodes[node.tree, node.left], left_mask),
            (nodes[node.tree, node.right], ~left_mask),
        )
        return 1 + sum(
            validate_and_count_nodes(child, features[mask], labels[mask], depth + 1)
            for child, mask in children
        )

    for tree_id, part in enumerate(model.predictor.parts):
        sample = []
        for features, labels, weights in (
            groves._bootstrap_sample(block, tree_id, params, 1.0) for block in blocks
        ):
            indicators = (
                (features.levels == feature_index).any(axis=0)
                for feature_index in range(2, 6)
            )
            matrix = np.column_stack(
                [features.numbers[0], features.numbers[1] - 4.0, *indicators, labels]
            )
            sample.extend(matrix.repeat(weights, axis=0))
        assert (
            validate_and_count_nodes(
                nodes[tree_id, 0], np.array(sample)[:, :-1], np.array(sample)[:, -1], 0
            )
            == part.nodes
            > 255
        )


def test_shuffle_scoring_matches_broadcast_scoring_and_feature_contributions(
    spark, forest, monkeypatch
):
    model = Model.load(spark, forest[1].predictor.path)
    df = spark.sql(ROWS_QUERY).union(spark.sql(ROWS_QUERY).limit(20))
    scored_rows = (
        model.score(attribution.with_contributions(df, model), "p")
        .orderBy("id")
        .collect()
    )
    assert [
        row.baseline + sum(row.contributions) for row in scored_rows
    ] == pytest.approx([row.p for row in scored_rows])

    monkeypatch.setattr(predictor, "MAX_BROADCAST_NODES", 100)
    monkeypatch.setattr(
        saved_trees,
        "_whole_trees",
        lambda *_: pytest.fail("the branches went to the driver"),
    )
    cumulative_scores = values(
        model.predictor.predict_grove_by_grove(INPUTS.with_features(df), "p"), "p", "id"
    )
    assert [final_score for _, final_score in cumulative_scores] == [
        row.p for row in scored_rows
    ]
    assert model.score(df.where("id < 0"), "p").isEmpty()


def test_large_forest_is_independent_of_partitioning_and_reuses_saved_fit(
    spark, forest, tmp_path, monkeypatch
):
    (learner, model), df = forest, spark.sql(ROWS_QUERY)
    with changed_settings(
        spark, {FITS_DIR_SETTING: f"{tmp_path}/fits", "spark.sql.shuffle.partitions": 3}
    ):
        refit_model = fit_model(
            learner, INPUTS, df.repartition(5, "z"), ["id"], "y", f"{tmp_path}/model"
        )
    assert values(refit_model.score(df, "p"), "p", "id") == values(
        model.score(df, "p"), "p", "id"
    )
    monkeypatch.setattr(
        groves, "grow", lambda *_: pytest.fail("a finished grove was grown again")
    )
    assert (
        fit_model(learner, INPUTS, df, ["id"], "y", f"{tmp_path}/model").predictor
        == refit_model.predictor
    )


def test_tree_samples_over_a_million_rows_and_grows_to_full_depth(spark):
    df = spark.range(1_100_000).selectExpr("id", "id % 4 AS x", "x * x AS y")
    model = fit_model(RandomForestLearner(1), FeatureSpec({"x": 0.0}), df, ["id"], "y")
    assert model.predictor.nodes(spark).where(
        "node = 0"
    ).first().weight == pytest.approx(1_100_000, rel=0.01)
    assert values(model.score(df.where("id < 4"), "p"), "p", "id") == [0, 1, 4, 9]


def test_large_classifier_is_not_trained_on_driver(spark, monkeypatch):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("MLlib sends every node to the driver")
    )
    df = spark.sql(ROWS_QUERY.replace("900", "15000")).withColumn(
        "y", (F.col("y") > 14).cast("int")
    )
    learner = RandomForestLearner(8, min_leaf_rows=2, binary=True, tree_rows=6_000)
    model = fit_model(learner, INPUTS, df.where("id < 12000"), ["id"], "y")
    scored_pdf = model.score(df.where("id >= 12000"), "p").toPandas()
    assert (
        scored_pdf.p.between(0, 1).all()
        and ((scored_pdf.p > 0.5) == scored_pdf.y).mean() > 0.9
    )
    root_features, weights = zip(
        *model.predictor.nodes(spark)
        .where("node = 0")
        .select("input", "weight")
        .collect()
    )
    assert len(set(root_features)) > 1 and weights == pytest.approx(
        [6_000] * 8, rel=0.06
    )


def generate_random_tree(num_numeric, depth):
    """Return a tree fitted to random labels, its binned features, and each row's leaf from level-by-level traversal."""
    rng, num_rows = np.random.default_rng(0), 3_000
    levels = rng.choice([-1, *range(num_numeric, num_numeric + 200)], (2, num_rows))
    features = BinnedFeatures(
        rng.integers(BINS, size=(num_numeric, num_rows), dtype=np.uint8),
        levels + [[0], [200]] * (levels >= 0),
    )
    root = Frontier.root(
        TreeParams(num_numeric + 400, num_numeric, num_numeric + 400, depth, 1, 0.0, 0),
        0,
    )
    tree = groves._grow_branch(root, features, rng.random(num_rows), np.ones(num_rows))
    node_ids = np.zeros(num_rows, np.intp)
    while len(active_indices := np.flatnonzero(tree.left[node_ids] >= 0)):
        node_ids[active_indices] = tree.step(
            features, active_indices, node_ids[active_indices]
        )
    return tree, features, node_ids


@pytest.mark.parametrize("numbers", [0, 3])
def test_large_tree_traversal_descends_multiple_levels_per_iteration(
    numbers, monkeypatch
):
    tree, features, expected_leaves = generate_random_tree(numbers, depth=150)
    monkeypatch.setattr(
        Tree,
        "step",
        lambda *_: pytest.fail("the rows were sorted out after every level"),
    )
    assert tree.size > 255 and np.array_equal(tree.reach(features), expected_leaves)


@pytest.mark.parametrize("numbers, depth", [(0, 9), (3, 0), (3, 1), (3, 7)])
def test_small_tree_vectorized_traversal_matches_stepwise_traversal(numbers, depth):
    tree, features, expected_leaves = generate_random_tree(numbers, depth)
    assert tree.size <= 255 and np.array_equal(tree.reach(features), expected_leaves)
