import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pitwall.models import attribution, least_squares
from pitwall.models.learners import GBTLearner, RandomForestLearner, LinearLearner
from pitwall.models.model import FeatureSpec, LeakageError, Model, fit_model
from pitwall.models.predictor import FITS_DIR_SETTING
from pitwall.session import changed_settings
from pitwall.sources.csv_files import MissingColumnsError
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import new_scratch_path
from tests.support import assert_same_rows

INPUTS = FeatureSpec({"step": 0.5, "slope": 0.5, "noise": 0.5}, {"kind": ["high"]})


def fit(learner, train_df):
    """Fit a model with a fresh cache directory so that no earlier fit is reused."""
    with changed_settings(
        train_df.sparkSession,
        {FITS_DIR_SETTING: new_scratch_path(train_df.sparkSession, "fits")},
    ):
        return fit_model(learner, INPUTS, train_df, ["id"], "y")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    data = [
        (
            index,
            step,
            slope,
            noise,
            kind,
            4.0 * (step > 0.5) + 3 * slope + (kind == "high") + rng.normal(0, 0.3),
        )
        for index, (step, slope, noise) in enumerate(rng.random((1_500, 3)).tolist())
        for kind in [["high", "low", None][index % 3]]
    ]
    return create_small_dataframe(
        spark,
        data,
        "id int, step double, slope double, noise double, kind string, y double",
    )


@pytest.fixture(scope="module")
def saved(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model = fit(GBTLearner(10, 3, 0.25, share=0.8), rows.where("id < 1000"))
    model.save(spark, path)
    return model, path


def compute_holdout_rmse(learner, rows):
    scored_df = fit(learner, rows.where("id < 1000")).score(
        rows.where("id >= 1000"), "predicted"
    )
    return scored_df.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("y"), 2)))
    ).first()[0]


def test_tree_models_outperform_linear_model_on_step_function(rows):
    assert (
        compute_holdout_rmse(RandomForestLearner(20, depth=6), rows)
        < 0.5
        < compute_holdout_rmse(LinearLearner(), rows)
        < 1.2
    )
    assert compute_holdout_rmse(GBTLearner(20, 3, 0.2, share=0.8), rows) < 0.5


def test_gbt_iteration_adds_mean_residual_scaled_by_learning_rate(spark, rows):
    three_tree_model, four_tree_model = (
        fit(GBTLearner(num_trees, 2, 0.2), rows) for num_trees in (3, 4)
    )
    scored_pdf = four_tree_model.score(
        three_tree_model.score(rows, "before"), "after"
    ).toPandas()
    deltas = (scored_pdf.after - scored_pdf.before).round(9)
    mean_residuals = (
        (scored_pdf.y - scored_pdf.before).groupby(deltas).transform("mean")
    )
    assert deltas.nunique() == 4 and list(deltas) == pytest.approx(
        list(0.2 * mean_residuals)
    )
    assert [
        node.weight
        for node in four_tree_model.predictor.nodes(spark).where("node = 0").collect()
    ] == [1_500] * 4


def test_random_forest_grows_deep_trees_by_default(rows):
    predictor = fit(RandomForestLearner(2), rows).predictor
    (forest,) = PipelineModel.load(
        f"{predictor.path}/{predictor.parts[0].folder}"
    ).stages
    assert min(tree.depth for tree in forest.trees) > 12


@pytest.mark.parametrize(
    "learner",
    [
        GBTLearner(20, 3, 0.2, binary=True),
        RandomForestLearner(20, depth=6, binary=True),
    ],
)
def test_classifiers_return_probabilities(rows, learner):
    labeled_df = rows.withColumn("y", (F.col("y") > 5.5).cast("int"))
    scored_pdf = (
        fit(learner, labeled_df.where("id < 1000"))
        .score(labeled_df, "p")
        .toPandas()[1000:]
    )
    assert (
        scored_pdf.p.between(0, 1).all()
        and ((scored_pdf.p > 0.5) == scored_pdf.y).mean() > 0.9
    )
    assert scored_pdf.p.mean() == pytest.approx(scored_pdf.y.mean(), abs=0.03)


def test_gbt_classifier_handles_single_class(rows):
    model = fit(GBTLearner(4, 2, 0.5, binary=True), rows.withColumn("y", F.lit(0)))
    # The first tree predicts log-odds of -2; each later tree subtracts 4 * learning rate * error.
    log_odds = -2.0
    for _ in range(3):
        log_odds -= 4 * 0.5 / (1 + math.exp(-log_odds))
    assert model.score(rows, "p").select("p").distinct().collect() == [
        (pytest.approx(1 / (1 + math.exp(-log_odds))),)
    ]


def test_predictions_are_unchanged_by_repartitioning_or_reloading(spark, rows, saved):
    model, path = saved
    refitted_model = fit(
        GBTLearner(10, 3, 0.25, share=0.8),
        rows.where("id < 1000").repartition(5, "noise"),
    )
    assert_same_rows(refitted_model.score(rows, "p"), model.score(rows, "p"))
    assert_same_rows(Model.load(spark, path).score(rows, "p"), model.score(rows, "p"))


def test_model_is_independent_of_shuffle_partition_count(spark):
    df = spark.range(35_000).selectExpr(
        "id", "hash(id) / 2e9 AS step", "step + hash(id, 1) / 2e9 AS y"
    )
    models = []
    for num_partitions in (2, 13):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            models.append(fit(RandomForestLearner(2, depth=3), df))
    assert_same_rows(*(model.score(df.where("id < 200"), "p") for model in models))


def test_target_encoding_excludes_own_label_and_is_saved_with_model(spark, tmp_path):
    train_df = spark.range(600).selectExpr("id", "id % 6 AS team", "int(team < 2) AS y")
    feature_spec = FeatureSpec({}).and_rate_of(train_df, "team", "y")
    flipped_df = train_df.withColumn("y", F.expr("if(id = 7, 0, y)"))
    before, after = (
        feature_spec.for_training(df, ["id"], "y").orderBy("id").collect()
        for df in (train_df, flipped_df)
    )
    assert before[7][-1] == after[7][-1] and any(
        old[-1] != new[-1] for old, new in zip(before, after)
    )

    fit_model(RandomForestLearner(3), feature_spec, train_df, ["id"], "y").save(
        spark, str(tmp_path)
    )
    model = Model.load(spark, str(tmp_path))
    scoring_df = create_small_dataframe(
        spark, [("a", 0), ("b", 5)], "note string, team long"
    )
    assert sorted(model.score(scoring_df, "p").collect()) == [
        ("a", 0, 1.0),
        ("b", 5, 0.0),
    ]
    unseen_df = model.inputs.with_features(scoring_df.withColumn("team", F.lit(99)))
    assert list(unseen_df.first()[-1]) == [pytest.approx(1 / 3)]
    with pytest.raises(MissingColumnsError, match="team"):
        model.score(scoring_df.drop("team"), "p")


def test_features_are_aligned_to_training_schema(spark):
    scoring_df = create_small_dataframe(
        spark,
        [("new", "n/a", math.inf, 9)],
        "kind string, slope string, step double, extra int",
    )
    assert list(INPUTS.with_features(scoring_df).first()[-1].toArray()) == [
        0.5,
        0.5,
        0,
        0,
    ]


def test_rejects_invalid_training_input(rows):
    with pytest.raises(LeakageError, match="slope"):
        INPUTS.examples(rows, ["id"], "slope")
    with pytest.raises(MissingColumnsError, match="outcome"):
        INPUTS.examples(rows, ["id"], "outcome")
    with pytest.raises(ValueError, match="no rows"):
        INPUTS.examples(rows.where("id < 0"), ["id"], "y")


def test_feature_importances_reflect_true_effects(spark, saved):
    importances = Model.load(spark, saved[1]).importances(spark).collect()
    assert [row.feature for row in importances] == [
        "step",
        "slope",
        "kind_high",
        "noise",
    ]
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_contributions_match_shapley_values(spark, rows, saved):
    model = Model.load(spark, saved[1])
    nodes = {
        (node.tree, node.node): node for node in model.predictor.nodes(spark).collect()
    }

    def expected_value(node, vector, coalition):
        if node.left < 0:
            return node.value
        left, right = (nodes[node.tree, child] for child in (node.left, node.right))
        if node.input in coalition:
            return expected_value(
                left if vector[node.input] <= node.threshold else right,
                vector,
                coalition,
            )
        return sum(
            expected_value(child, vector, coalition) * child.weight / node.weight
            for child in (left, right)
        )

    def coalition_value(vector, coalition):
        return sum(
            expected_value(node, vector, coalition)
            for node in nodes.values()
            if node.node == 0
        )

    contributions_df = model.score(
        attribution.with_contributions(rows.where("id < 4"), model), "predicted"
    )
    for row in contributions_df.collect():
        vector, shapley_values = [
            row.step,
            row.slope,
            row.noise,
            float(row.kind == "high"),
        ], np.zeros(4)
        for order in permutations(range(4)):
            shapley_values[list(order)] += (
                np.diff([coalition_value(vector, order[:size]) for size in range(5)])
                / 24
            )
        assert row.contributions == pytest.approx(shapley_values)
        assert row.baseline + sum(row.contributions) == pytest.approx(row.predicted)


@pytest.mark.parametrize(
    "learner",
    [GBTLearner(4, 3, 0.3, binary=True), RandomForestLearner(4, depth=3, binary=True)],
)
def test_large_model_contributions_are_computed_in_tree_batches(rows, learner):
    model = fit(learner, rows.withColumn("y", (F.col("y") > 5.5).cast("int")))
    sample_df = rows.where("id < 30")
    for row in model.score(
        attribution.with_contributions(sample_df, model, max_nodes=30), "p"
    ).collect():
        expected = (
            math.log(row.p / (1 - row.p)) if isinstance(learner, GBTLearner) else row.p
        )
        assert row.baseline + sum(row.contributions) == pytest.approx(
            expected, abs=1e-9
        )
    with pytest.raises(ValueError, match="too large"):
        attribution.with_contributions(sample_df, model, max_nodes=2)


def test_least_squares_handles_constant_and_duplicate_features(rows):
    columns = [
        F.col("step") * 1e6,
        F.lit(0.1),
        F.col("slope"),
        F.col("slope"),
        F.col("y"),
    ]
    gram_matrices = least_squares.compute_gram_matrices(rows, columns, by=F.col("kind"))
    intercept, step, constant, slope, duplicate_slope = (
        least_squares.solve_normal_equations(sum(gram_matrices.values()))
    )
    pdf = rows.toPandas().assign(one=1)
    expected = np.linalg.lstsq(pdf[["one", "step", "slope"]], pdf.y)[0]
    assert [intercept, step * 1e6, slope + duplicate_slope] == pytest.approx(expected)
    assert constant == 0


def test_training_partitions_grow_in_size_before_count(spark):
    examples = INPUTS.examples(
        spark.range(300_000).selectExpr("id", "id % 7 AS step", "id % 5 AS y"),
        ["id"],
        "y",
    )
    partitioned_df = examples.laid_out(examples.tasks())
    assert (partitioned_df.rdd.getNumPartitions(), partitioned_df.count()) == (
        12,
        300_000,
    )
    for examples.count, expected_tasks in {
        1: 1,
        35_000: 4,
        6_000_000: 12,
        6_000_001: 24,
        600_000_000: 1_200,
    }.items():
        assert examples.tasks() == expected_tasks
