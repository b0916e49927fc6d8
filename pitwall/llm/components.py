"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import splitmix64
from pitwall.llm.groups import SkewSafeGroups
from pitwall.sources.storage import ship_library, stage

# Number of Arrow batches a task processes at once: one million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (left, right) to its ``component``, the smallest node id it can reach.

    Self-loops are ignored. In each iteration, tasks merge the components within their own partition and the
    graph is contracted. It shrinks by at least a constant factor, so the number of iterations is logarithmic.
    Each iteration is staged to shared storage. The edges of high-degree nodes are split across tasks.
    """
    ship_library(edges.sparkSession)
    edges = stage(edges.select("left", "right").filter("left != right"), "links")
    labels = _label_components(edges)
    return (
        SkewSafeGroups(labels, ["label"], "node")
        .with_totals(component=F.min("node"))
        .select("node", "component")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Assign each node a ``label`` that uniquely identifies its component."""
    symmetric_edges = edges.union(edges.select("right", "left"))
    neighbourhoods = symmetric_edges.hint("rebalance", "left").sortWithinPartitions(
        "left"
    )
    candidate_labels = neighbourhoods.mapInArrow(
        _merge_locally, "node bigint, label bigint, priority bigint"
    )
    labels = stage(
        candidate_labels.groupBy("node").agg(
            F.min_by("label", "priority").alias("label")
        ),
        "labels",
    )

    for _ in range(2):
        relabelled = SkewSafeGroups(edges, ["left"], "right").lookup(
            labels.toDF("left", "label"), "inner"
        )
        edges = relabelled.select(
            F.col("right").alias("left"), F.col("label").alias("right")
        )
    canonical_edges = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    contracted_edges = stage(
        canonical_edges.filter("left != right").distinct(), "links"
    )
    if contracted_edges.isEmpty():
        return labels
    merged = SkewSafeGroups(labels, ["label"], "node").lookup(
        _label_components(contracted_edges).toDF("label", "merged")
    )
    return stage(
        merged.select("node", F.coalesce("merged", "label").alias("label")), "labels"
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node in its local component. Pseudorandom priorities keep chains short."""
    while buffered := list(itertools.islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in ("left", "right") for batch in buffered]
        ).astype(np.int64)
        hashes = splitmix64(endpoints.view(np.uint64)).view(np.int64)
        priorities, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = _find_roots(len(first_indices), *inverse.reshape(2, -1))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
        )


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using union-find over nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
