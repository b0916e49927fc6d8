"""Exact Shapley (SHAP) values for tree ensembles (Lundberg, Erion and Lee, 2018).

An excluded feature is marginalised by following both branches of its splits, weighted by their
fractions of the training rows. A leaf's weight is then a product with one factor per feature on
its path, and a feature's Shapley value in that product is a polynomial integral, which
Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.models.examples import FEATURES_COL
from pitwall.models.model import Model
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import ship_library, stage

# At most this many nodes are collected and broadcast at a time.
MAX_NODES_PER_BATCH = 500_000

# Rows are processed in blocks whose intermediate arrays have about this many elements.
_BLOCK_ENTRIES = 2_000_000

RANKING_SCHEMA = """
    attribution_rank int, feature string, mean_abs_contribution double, mean_contribution double,
    row_count bigint"""


class LeafGroup(NamedTuple):
    """Leaves whose paths split on the same number of features, with one row per leaf and one column per feature."""

    values: np.ndarray
    inputs: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


def with_contributions(
    df: DataFrame, model: Model, max_nodes: int = MAX_NODES_PER_BATCH
) -> DataFrame:
    """Add a ``baseline`` column and a ``contributions`` array with one Shapley value per feature.

    Together they sum to the row's prediction, in log-odds for boosted classifiers. They are also additive
    across trees, so a model with more than ``max_nodes`` nodes is processed in batches of trees.
    """
    spark = df.sparkSession
    df = model.inputs.with_features(df)
    ship_library(spark)
    nodes_df = model.predictor.nodes(spark)
    features = vector_to_array(F.col(FEATURES_COL))
    baseline = 0.0
    for batch_index, tree_ids in enumerate(_batch_trees(nodes_df, max_nodes)):
        leaf_groups = _group_leaves(
            nodes_df.filter(F.col("tree").isin(tree_ids)).collect()
        )
        baseline += sum(
            float(group.values @ group.shares.prod(axis=1)) for group in leaf_groups
        )
        contributions = _contributions_column(
            features, spark.sparkContext.broadcast(leaf_groups)
        )
        if batch_index:
            df = stage(df, "explained")
            contributions = F.zip_with(
                "contributions", contributions, lambda acc, x: acc + x
            )
        df = df.withColumn("contributions", contributions)
    return df.withColumn("baseline", F.lit(baseline)).drop(FEATURES_COL)


def rank_contributions(contributions_df: DataFrame, model: Model) -> DataFrame:
    """Rank features by mean absolute contribution, given the output of :func:`with_contributions`."""
    means_df = (
        contributions_df.select(F.posexplode("contributions").alias("place", "value"))
        .groupBy("place")
        .agg(F.avg(F.abs("value")), F.avg("value"), F.count("*"))
    )
    feature_names = [name for name, _ in model.inputs.features()]
    ranked = sorted(
        ((feature_names[i], *stats) for i, *stats in means_df.collect()),
        key=lambda row: (-row[1], row[0]),
    )
    return create_small_dataframe(
        contributions_df.sparkSession,
        ((rank, *row) for rank, row in enumerate(ranked, 1)),
        RANKING_SCHEMA,
    )


def _batch_trees(nodes_df: DataFrame, max_nodes: int) -> list[list[int]]:
    batches, remaining_capacity = [], 0
    for tree_id, num_nodes in sorted(nodes_df.groupBy("tree").count().collect()):
        if num_nodes > max_nodes:
            raise ValueError(
                f"A tree of {num_nodes} nodes is too large to explain; the limit is {max_nodes}"
            )
        if num_nodes > remaining_capacity:
            batches.append([])
            remaining_capacity = max_nodes
        batches[-1].append(tree_id)
        remaining_capacity -= num_nodes
    return batches


def _contributions_column(
    features: Column, leaf_groups_bc: Broadcast[list[LeafGroup]]
) -> Column:
    @F.arrow_udf("array<double>")
    def explain_udf(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        group_contributions = (
            _compute_shapley_values(matrix, group)
            for group in leaf_groups_bc.value
            if group.inputs.size
        )
        total = sum(group_contributions, np.zeros(matrix.shape))
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], total.ravel()
        )

    return explain_udf(features)


def _group_leaves(nodes: list[Row]) -> list[LeafGroup]:
    nodes_by_id = {(node.tree, node.node): node for node in nodes}

    def iter_leaves(
        node: Row, conditions: dict[int, tuple[float, float, float]]
    ) -> Iterator[tuple[float, dict]]:
        if node.left < 0:
            yield node.value, conditions
            return
        lower, upper, fraction = conditions.get(node.input, (-np.inf, np.inf, 1.0))
        child_bounds = {
            node.left: (lower, min(upper, node.threshold)),
            node.right: (max(lower, node.threshold), upper),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes_by_id[node.tree, child_id]
            yield from iter_leaves(
                child,
                {
                    **conditions,
                    node.input: (*bounds, fraction * child.weight / node.weight),
                },
            )

    leaves_by_feature_count = defaultdict(list)
    for root in (node for node in nodes if node.node == 0):
        for value, conditions in iter_leaves(root, {}):
            leaves_by_feature_count[len(conditions)].append(
                (value, list(conditions), list(conditions.values()))
            )
    groups = []
    for num_features, leaves in leaves_by_feature_count.items():
        values, feature_indices, conditions = zip(*leaves)
        condition_arrays = np.reshape(
            conditions, (len(leaves), num_features, 3)
        ).transpose(2, 0, 1)
        groups.append(
            LeafGroup(
                np.array(values),
                np.array(feature_indices, dtype=int),
                *condition_arrays,
            )
        )
    return groups


def _compute_shapley_values(vectors: np.ndarray, leaves: LeafGroup) -> np.ndarray:
    """Compute the Shapley values for a leaf group, with one row per vector and one column per feature."""
    points, weights = np.polynomial.legendre.leggauss(leaves.inputs.shape[1] // 2 + 1)
    shapley_values = np.zeros(vectors.shape)
    block_rows = max(_BLOCK_ENTRIES // leaves.inputs.size, 1)
    for start in range(0, len(vectors), block_rows):
        block = shapley_values[start : start + block_rows]
        feature_values = vectors[start : start + block_rows, leaves.inputs]
        effect = (
            (feature_values > leaves.above) & (feature_values <= leaves.up_to)
        ) - leaves.shares
        integral = np.zeros_like(effect)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = leaves.shares + point * effect
            integral += weight * factors.prod(axis=2, keepdims=True) / factors
        flat_indices = (
            np.arange(len(block))[:, None, None] * block.shape[1] + leaves.inputs
        )
        block.flat = np.bincount(
            flat_indices.ravel(),
            (leaves.values[:, None] * effect * integral).ravel(),
            block.size,
        )
    return shapley_values
