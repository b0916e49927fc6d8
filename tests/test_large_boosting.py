"""Tests for distributed gradient boosting on blocks of binned features."""

import gc
import pickle
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from pitwall.models import boosting
from pitwall.models.learners import GBTLearner
from pitwall.models.model import Model, fit_model
from pitwall.models.predictor import FITS_DIR_SETTING
from pitwall.models.trees import (
    BINS,
    BinnedFeatures,
    TrainingBlock,
    Frontier,
    TreeParams,
    SplitHistogram,
)
from pitwall.session import changed_settings
from tests.support import stage_sizes, values
from tests.test_large_forests import INPUTS, ROWS_QUERY


@pytest.mark.parametrize(
    "learner",
    [
        GBTLearner(7, 3, 0.3, min_leaf_rows=30),
        GBTLearner(3, 4, 0.3, min_leaf_share=1 / 9, binary=True),
    ],
)
def test_block_training_matches_mllib(spark, learner, tmp_path, monkeypatch):
    df = spark.sql(ROWS_QUERY)
    if learner.binary:
        df = df.withColumn("y", F.expr("int(y + hash(id, 3) / 1e8 > 12)"))
    mllib_model = fit_model(learner, INPUTS, df, ["id"], "y")
    mllib_scores = values(mllib_model.score(df, "p"), "p", "id")
    mllib_importances_df = mllib_model.importances(spark)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 5)
    for max_cells in (boosting.MAX_DRIVER_CELLS, 0):
        monkeypatch.setattr(boosting, "MAX_DRIVER_CELLS", max_cells)
        with changed_settings(spark, {FITS_DIR_SETTING: f"{tmp_path}/{max_cells}"}):
            model = fit_model(replace(learner, mllib_rows=0), INPUTS, df, ["id"], "y")
        assert values(model.score(df, "p"), "p", "id") == pytest.approx(
            mllib_scores, abs=1e-9
        )
        importances = values(model.importances(spark), "importance", "feature")
        assert importances == pytest.approx(
            values(mllib_importances_df, "importance", "feature"), abs=1e-6
        )


@pytest.fixture(scope="module")
def large(spark):
    """Return a DataFrame above the MLlib row threshold and the path of a model trained on it."""
    df = spark.sql(ROWS_QUERY.replace("900", "260000"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Estimator, "fit", lambda *_: pytest.fail("MLlib was given the rows")
        )
        return (
            df,
            fit_model(
                GBTLearner(6, 4, 0.5, share=0.8), INPUTS, df, ["id"], "y"
            ).predictor.path,
        )


def test_each_tree_subsamples_full_dataset_independently(spark, large):
    df, model = large[0], Model.load(spark, large[1])
    sample_sizes = values(
        model.predictor.nodes(spark).filter("node = 0"), "weight", "tree"
    )
    assert len(set(sample_sizes)) == 6 and sample_sizes == pytest.approx(
        [0.8 * 260_000] * 6, rel=0.01
    )
    assert model.score(df, "p").corr("p", "y") > 0.97


def test_streaming_scores_match_batch_scores(spark, large, tmp_path):
    df = large[0].filter("id < 300")
    model = Model.load(spark, large[1])
    df.repartition(2).write.parquet(f"{tmp_path}/landing")
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    writer = model.score(stream_df, "p").writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/scores", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert model.predictor.takes_streams
    assert values(spark.read.parquet(f"{tmp_path}/scores"), "p", "id") == values(
        model.score(df, "p"), "p", "id"
    )


def test_medium_dataset_uses_one_two_task_stage_per_tree_level(spark, tmp_path):
    df = spark.sql(ROWS_QUERY.replace("900", "40000"))
    learner = GBTLearner(4, 4, 0.5)
    examples = INPUTS.examples(df, ["id"], "y")
    examples.binned()
    with stage_sizes(spark) as task_counts:
        (part,) = learner.fit(examples, str(tmp_path))
    assert part.trees == 4 and sum(task_counts) < 2 * 4 * 4 + 10


@pytest.mark.parametrize("numbers, nodes", [(1, 1), (4, 3), (5, 70)])
def test_large_batch_histogram_pairs_numeric_features_and_matches_small_batches(
    numbers, nodes, monkeypatch
):
    rng = np.random.default_rng(0)
    num_rows = 5_000 * nodes
    features = BinnedFeatures(
        rng.integers(1, BINS, (numbers, num_rows), np.uint8),
        rng.choice([-1, numbers], (1, num_rows)),
    )
    node_indices = rng.integers(nodes, size=num_rows)
    sums = rng.integers(-9, 9, num_rows) + 1j
    frontier = replace(
        Frontier.root(TreeParams(numbers + 1, numbers, numbers + 1, 9, 1, 0.0, 0), 0),
        nodes=np.arange(nodes),
    )
    batches = (slice(start, start + 2_500) for start in range(0, num_rows, 2_500))
    expected = SplitHistogram.merged(
        frontier.tally(features, batch, node_indices[batch], sums[batch])
        for batch in batches
    )
    input_sizes, original_of = [], SplitHistogram.of
    monkeypatch.setattr(
        SplitHistogram,
        "of",
        lambda cells, stats: input_sizes.append(len(cells))
        or original_of(cells, stats),
    )
    actual = frontier.tally(features, slice(None), node_indices, sums)
    assert np.array_equal(actual.cells, expected.cells) and np.array_equal(
        actual.sums, expected.sums
    )
    assert num_rows not in input_sizes


def test_histogram_pass_excludes_most_worker_objects_from_gc(spark):
    _, blocks = INPUTS.examples(spark.sql(ROWS_QUERY), ["id"], "y").binned()

    def count_gc_objects_after_pass(partition):
        boosting._compute_compressed_histogram(
            lambda block: boosting._compute_residual_histogram(
                [], 1.0, False, root, block
            ),
            partition,
        )
        return [(len(gc.get_objects()), gc.get_freeze_count())]

    root = Frontier.root(TreeParams(6, 2, 6, 4, 1, 0.0, 0), 0)
    assert all(
        tracked < frozen
        for tracked, frozen in blocks.mapPartitions(
            count_gc_objects_after_pass
        ).collect()
    )


def test_pure_leaves_skip_further_passes(spark, monkeypatch):
    df = spark.sql(ROWS_QUERY).withColumn("y", F.expr("int(x > 12)"))
    _, blocks = INPUTS.examples(df, ["id"], "y").binned()
    params = TreeParams(6, 2, 6, 5, 1, 1e-9, 0)
    with stage_sizes(spark) as task_counts:
        trees = boosting.fit_boosted_trees(blocks, 4, params, 0.02, 0.9, binary=True)
    monkeypatch.setattr(boosting, "MAX_DRIVER_CELLS", 0)
    for tree, expected in zip(
        trees, boosting.fit_boosted_trees(blocks, 4, params, 0.02, 0.9, binary=True)
    ):
        assert list(tree.input) == list(expected.input) == [
            0,
            -1,
            -1,
        ] and tree.value == pytest.approx(expected.value)
    assert len(task_counts) == 4


def test_histogram_compression_is_lossless_and_smaller_than_compressed_arrays():
    rng = np.random.default_rng(0)
    histogram = SplitHistogram.of(
        rng.integers(2_000, size=200_000), rng.normal(size=200_000) + 1j
    )
    for original in (SplitHistogram(), histogram):
        (compressed,) = boosting._compute_compressed_histogram(
            lambda _: (original, 1.5), [None]
        )
        restored, sum_squares = boosting._decompress_histogram(compressed)
        assert (
            np.array_equal(restored.cells, original.cells)
            and np.array_equal(restored.sums, original.sums)
            and sum_squares == 1.5
        )
    assert len(compressed[0]) < 0.9 * len(
        zlib.compress(
            pickle.dumps((np.diff(histogram.cells, prepend=0), histogram.sums)), 1
        )
    )


def test_high_subsampling_rate_gives_same_histogram_without_copying_rows(monkeypatch):
    rng, num_rows = np.random.default_rng(0), 9_000
    features = BinnedFeatures(
        rng.integers(BINS, size=(3, num_rows), dtype=np.uint8),
        rng.choice([-1, 3], (1, num_rows)),
    )
    block = TrainingBlock(0, features, rng.random(num_rows))
    root = Frontier.root(TreeParams(4, 3, 4, 4, 1, 0.0, 0), 1)
    with monkeypatch.context() as patch:
        patch.setattr(
            BinnedFeatures, "take", lambda *_: pytest.fail("the rows were copied")
        )
        actual, sum_squares = boosting._compute_residual_histogram(
            [], 0.8, False, root, block
        )
    monkeypatch.setattr(boosting, "_MOST_COPIED_SHARE", 1)
    expected, expected_sum_squares = boosting._compute_residual_histogram(
        [], 0.8, False, root, block
    )
    assert np.array_equal(actual.cells, expected.cells) and np.array_equal(
        actual.sums, expected.sums
    )
    assert sum_squares == pytest.approx(expected_sum_squares)
