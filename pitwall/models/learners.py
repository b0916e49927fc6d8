"""Linear, random-forest and gradient-boosting learners. Each fits a model in parts and saves them as they finish.

MLlib fits all linear models, and tree models on up to ``mllib_rows`` rows. On larger datasets, trees are grown with
the same split criteria over blocks of binned rows, which is many times cheaper per row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from pitwall.models import boosting, groves, saved_trees
from pitwall.models.examples import FEATURES_COL, MIN_TASK_ROWS, Examples
from pitwall.models.predictor import (
    BOOSTED_ODDS,
    BOOSTED_VALUES,
    GROVE,
    Part,
    fit_or_reuse_mllib_part,
    get_concurrent_subforests,
    fit_or_reuse_part,
)
from pitwall.models.trees import TreeParams
from pitwall.operators.sampling import SEED
from pitwall.session import run_concurrently

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30

# MLlib holds trees on the driver during training, at about half a kilobyte per node. A subforest has about this many
# nodes, unless a single tree is larger.
MAX_SUBFOREST_NODES = 200_000
MAX_TREE_NODES = 2**21

# A forest trained on the executors is saved as this many subforests, regardless of their size.
_LARGE_FOREST_SUBFORESTS = 8

# The maximum sample size per classifier tree, unless the job overrides it.
CLASSIFIER_TREE_ROWS = 200_000

# Memory limit for the split statistics that a forest task aggregates in one pass.
_MLLIB_MAX_MEMORY_MB = 32

_MLLIB_MAX_INDICATORS = 1_000

# Prevents pure nodes from being split further on rounding noise.
_MIN_GAIN = 1e-9

# All trees since the last checkpoint are shipped with each boosting task.
_TREES_PER_CHECKPOINT = 5


class ForestTooLargeError(ValueError):
    """Raised when a single tree could exceed driver memory."""


@dataclass(frozen=True)
class LinearLearner:
    """Unregularized least squares with an intercept. MLlib solves it directly, or iteratively if there are many features."""

    def fit(self, training_set: Examples, path: str) -> list[Part]:
        return [
            fit_or_reuse_mllib_part(
                LinearRegression(featuresCol=FEATURES_COL),
                training_set,
                training_set.tasks(),
                path,
            )
        ]


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest. With ``binary`` it predicts the probability of label 1.

    For 0/1 labels, variance and Gini impurity choose the same splits and a leaf's mean is its
    positive-class fraction, so regression trees cover both cases. Each tree takes a bootstrap
    sample the size of the training set, capped at ``tree_rows``.

    A fully grown tree has about one node per row. MLlib therefore trains subforests of about ``grove_nodes``
    nodes, a few at a time, and each is released from memory once saved. Each row's current node ID is
    cached in reliable checkpoints, so the trees don't have to be shipped with each task.

    Above ``mllib_rows``, each subtree with at most ``branch_rows`` rows is fully grown and saved by a task, so driver
    memory is not a limit. A forest shallow enough to fit in one subforest uses MLlib regardless of row count.
    """

    trees: int
    depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    binary: bool = False
    seed: int = SEED
    tree_rows: int | None = None
    grove_nodes: int = MAX_SUBFOREST_NODES
    mllib_rows: int = 10_000
    branch_rows: int = 50_000

    def estimator(self, subsampling_rate: float = 1.0) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=FEATURES_COL,
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt" if self.binary else "all",
            subsamplingRate=subsampling_rate,
            cacheNodeIds=True,
            maxMemoryInMB=_MLLIB_MAX_MEMORY_MB,
            seed=self.seed,
        )

    def most_tree_nodes(self, num_rows: int) -> int:
        """Return an upper bound on a tree's node count for ``num_rows`` rows. Raise if it is too large for the driver."""
        num_rows = min(self.tree_rows or num_rows, num_rows)
        max_leaves = min(max(num_rows // self.min_leaf_rows, 1), 2**self.depth)
        if 2 * max_leaves > MAX_TREE_NODES:
            raise ForestTooLargeError(
                f"A tree on {num_rows:,} rows can have {2 * max_leaves:,} nodes, and the limit is {MAX_TREE_NODES:,}; "
                f"pass a forest_depth of at most {int(math.log2(MAX_TREE_NODES)) - 1}, "
                f"or tree_rows of at most {MAX_TREE_NODES // 2 * self.min_leaf_rows}"
            )
        return 2 * max_leaves

    def fit(self, training_set: Examples, path: str) -> list[Part]:
        sample_size = min(self.tree_rows or training_set.count, training_set.count)
        fits_one_subforest = self.trees * 2 ** (self.depth + 1) <= self.grove_nodes
        if _can_use_mllib(
            training_set, training_set.count if fits_one_subforest else self.mllib_rows
        ):
            return self._fit_by_mllib(training_set, sample_size, path)
        return self._fit_in_blocks(training_set, sample_size, path)

    def _fit_in_blocks(
        self, training_set: Examples, sample_size: int, path: str
    ) -> list[Part]:
        def fit_subforest(tree_ids: range) -> Part:
            def fit_and_save(part_path: str) -> tuple[str, int, int]:
                bins, blocks = training_set.binned()
                features_per_split = (
                    math.ceil(math.sqrt(bins.inputs)) if self.binary else bins.inputs
                )
                params = TreeParams(
                    bins.inputs,
                    len(bins.cuts),
                    features_per_split,
                    self.depth,
                    self.min_leaf_rows,
                    0.0,
                    self.seed,
                )
                subtrees_rdd = groves.grow(
                    blocks,
                    tree_ids,
                    params,
                    sample_size / training_set.count,
                    self.branch_rows,
                )
                return (
                    GROVE,
                    len(tree_ids),
                    saved_trees.save(training_set.spark, subtrees_rdd, bins, part_path),
                )

            return fit_or_reuse_part(
                training_set.spark,
                [GROVE, asdict(self), tree_ids.start, training_set.digest],
                fit_and_save,
                path,
            )

        subforest_size = math.ceil(self.trees / _LARGE_FOREST_SUBFORESTS)
        tree_ranges = (
            range(self.trees)[start : start + subforest_size]
            for start in range(0, self.trees, subforest_size)
        )
        return run_concurrently(
            training_set.spark,
            fit_subforest,
            tree_ranges,
            get_concurrent_subforests(training_set.spark),
        )

    def _fit_by_mllib(
        self, training_set: Examples, sample_size: int, path: str
    ) -> list[Part]:
        """Fit subforests with MLlib, sizing the first for worst-case trees and the rest from its actual node count."""
        max_nodes = self.most_tree_nodes(sample_size)
        # A task with fewer rows than a tree has nodes would spend its time on empty statistics.
        num_partitions = training_set.tasks(max(max_nodes, MIN_TASK_ROWS))

        def fit_subforest(tree_ids: range) -> Part:
            # MLlib adds the partition index to the seed, so subforest seeds must be far apart.
            subforest = replace(
                self, trees=len(tree_ids), seed=self.seed + (tree_ids.start << 32)
            )
            return fit_or_reuse_mllib_part(
                subforest.estimator(sample_size / training_set.count),
                training_set,
                num_partitions,
                path,
            )

        first_part = fit_subforest(
            range(self.trees)[: max(self.grove_nodes // max_nodes, 1)]
        )
        remaining_ids = range(first_part.trees, self.trees)
        num_subforests = math.ceil(
            len(remaining_ids)
            / max(self.grove_nodes * first_part.trees // first_part.nodes, 1)
        )
        tree_ranges = (
            remaining_ids[offset::num_subforests] for offset in range(num_subforests)
        )
        return [
            first_part,
            *run_concurrently(
                training_set.spark,
                fit_subforest,
                tree_ranges,
                get_concurrent_subforests(training_set.spark),
            ),
        ]


@dataclass(frozen=True)
class GBTLearner:
    """Gradient-boosted trees for squared error or, with ``binary``, for log loss.

    ``share`` is both the fraction of rows sampled per tree, without replacement, and the fraction of
    features considered per split.
    """

    trees: int
    depth: int
    learning_rate: float
    share: float = 1.0
    min_leaf_rows: int = 1
    min_leaf_share: float = 0.0
    binary: bool = False
    seed: int = SEED
    mllib_rows: int = 10_000

    def estimator(self) -> GBTClassifier | GBTRegressor:
        return (GBTClassifier if self.binary else GBTRegressor)(
            featuresCol=FEATURES_COL,
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib fits its trees to twice the residual, so halve the step size to match the usual learning rate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.share,
            featureSubsetStrategy=str(float(self.share)),
            minInstancesPerNode=self.min_leaf_rows,
            minWeightFractionPerNode=self.min_leaf_share,
            minInfoGain=_MIN_GAIN,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )

    def fit(self, training_set: Examples, path: str) -> list[Part]:
        if _can_use_mllib(training_set, self.mllib_rows):
            return [
                fit_or_reuse_mllib_part(
                    self.estimator(), training_set, training_set.tasks(), path
                )
            ]
        kind = BOOSTED_ODDS if self.binary else BOOSTED_VALUES

        def fit_and_save(part_path: str) -> tuple[str, int, int]:
            bins, blocks = training_set.binned()
            features_per_split = math.ceil(self.share * bins.inputs)
            min_leaf_rows = max(
                self.min_leaf_rows, self.min_leaf_share * training_set.count
            )
            params = TreeParams(
                bins.inputs,
                len(bins.cuts),
                features_per_split,
                self.depth,
                min_leaf_rows,
                _MIN_GAIN,
                self.seed,
            )
            trees = boosting.fit_boosted_trees(
                blocks,
                self.trees,
                params,
                self.learning_rate / 2,
                self.share,
                self.binary,
            )
            trees_rdd = blocks.context.parallelize(
                [((tree_id, 0), tree) for tree_id, tree in enumerate(trees)], 1
            )
            return (
                kind,
                len(trees),
                saved_trees.save(training_set.spark, trees_rdd, bins, part_path),
            )

        return [
            fit_or_reuse_part(
                training_set.spark,
                [kind, asdict(self), training_set.digest],
                fit_and_save,
                path,
            )
        ]


Learner = LinearLearner | RandomForestLearner | GBTLearner


def limit_forest_size(
    learners: Mapping[str, Learner], max_depth: int, max_tree_rows: int | None = None
) -> dict[str, Learner]:
    """Return the learners with the given depth and per-tree sample size limits set on each random forest."""
    return {
        name: (
            replace(learner, depth=max_depth, tree_rows=max_tree_rows)
            if isinstance(learner, RandomForestLearner)
            else learner
        )
        for name, learner in learners.items()
    }


def _can_use_mllib(training_set: Examples, max_rows: int) -> bool:
    """Check the row and indicator limits. MLlib's trees store rows densely, so indicators are capped even on small data."""
    return (
        training_set.count <= max_rows
        and training_set.indicators <= _MLLIB_MAX_INDICATORS
    )
