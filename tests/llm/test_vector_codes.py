import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import jobs
from pitwall.llm.corpus import read_table
from pitwall.llm.cover_tree import BASE, CoverTree
from pitwall.llm.vector_codes import Codebooks, ProductQuantiser
from pitwall.sources.archive import table_path
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import data_dir

SCHEMA = "vec_id bigint, embedding array<float>, label int"
RNG = np.random.default_rng(13)
CLUSTER_CENTERS = RNG.integers(-5_000, 5_000, (40, 6))
POINT_CLOUDS = {
    "clusters": CLUSTER_CENTERS[RNG.integers(0, 40, 6_000)]
    + RNG.integers(-20, 20, (6_000, 6)),
    "a small grid full of ties": RNG.integers(-3, 4, (3_000, 3)),
    "a third identical": np.vstack(
        [np.full((500, 8), 7), RNG.integers(-99, 99, (1_000, 8))]
    ),
    "all equally far apart": RNG.integers(-99, 99, (600, 400)),
    "too large for floats": 10**8 + RNG.integers(-3, 4, (500, 4)),
    "one point": np.array([[5]]),
}


def find_nearest_centroids(points, centroids):
    distances = np.array([((centroids - point) ** 2).sum(axis=1) for point in points])
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_vector_codes(rows):
    """Compute the expected codes with Lloyd's algorithm, comparing every subvector with every centroid."""
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    fixed_point_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    subspace_assignments, errors, components = [], 0, []
    for points in np.hsplit(fixed_point_vectors, 4):
        codebook = points[:256].copy()
        for _ in range(4):
            assignments, _ = find_nearest_centroids(points, codebook)
            for index in set(assignments):
                codebook[index] = points[assignments == index].sum(
                    axis=0
                ) // np.count_nonzero(assignments == index)
        assignments, distances = find_nearest_centroids(points, codebook)
        subspace_assignments.append(assignments)
        errors, components = errors + distances, components + codebook.ravel().tolist()
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    codes = (
        "".join(f"{index:02x}" for index in centroid_indices)
        for centroid_indices in zip(*subspace_assignments)
    )
    return [
        (key, code, error, error_by_label[label], digest)
        for (key, _, label), code, error in zip(valid_rows, codes, errors)
    ]


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_cover_tree_assignment_matches_brute_force(cloud):
    points = POINT_CLOUDS[cloud]
    centroids = points[np.random.default_rng(1).integers(0, len(points), 60)]
    tree, order = CoverTree.build(points)
    assert sorted(order) == list(range(len(points)))
    expected = find_nearest_centroids(points, centroids)[0]
    assigned_ranges = tree.assign(centroids)
    assert list(assigned_ranges.centres.repeat(assigned_ranges.sizes)) == list(
        expected[order]
    )
    counts, sums = tree.totals(centroids)
    assert list(counts) == list(np.bincount(expected, minlength=60))
    assert sums.tolist() == [
        points[expected == index].sum(axis=0).tolist() for index in range(60)
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(POINT_CLOUDS["clusters"])[0]
    first_child = 1
    for start, size, radius, child_count in zip(
        tree.starts, tree.sizes, tree.radii, tree.child_counts
    ):
        children = slice(first_child, first_child + child_count)
        first_child = first_child + child_count
        assert (
            np.linalg.norm(
                tree.points[start : start + size] - tree.points[start], axis=1
            ).max()
            == radius
        )
        if child_count:
            routing_points = tree.points[tree.starts[children]]
            pairwise_distances = np.linalg.norm(
                routing_points[:, None] - routing_points, axis=2
            )[np.triu_indices(child_count, 1)]
            assert (
                tree.starts[children][0] == start and tree.sizes[children].sum() == size
            )
            assert (
                tree.radii[children].max() <= radius / BASE < pairwise_distances.min()
            )


def test_clusters_are_assigned_as_whole_subtrees():
    assert (
        len(CoverTree.build(POINT_CLOUDS["clusters"])[0].assign(CLUSTER_CENTERS).starts)
        < 150
    )


def test_embedding_codes_match_reference_regardless_of_partitioning(spark, tmp_path):
    rows = [
        tuple(row)
        for row in read_table(spark, data_dir("sf0.01"), "embeddings").collect()
    ]
    base_vector = rows[0][1]
    rows += [
        (-n, [invalid_value, *base_vector[1:]], 1)
        for n, invalid_value in enumerate(
            [None, math.nan, math.inf, -math.inf], start=1
        )
    ]
    rows += [(-9, None, 1), (-8, [-0.0] * 64, None), (-7, [9_000.0] * 64, None)]
    rows += [
        (key, base_vector, None if key % 2 else 0)
        for key in (*range(-30, -20), *range(10_000, 10_250))
    ]
    create_small_dataframe(spark, rows, SCHEMA).repartition(3).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    result_df = jobs.embedding_codes(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(map(tuple, result_df.collect())) == reference_vector_codes(rows)
    assert (
        Codebooks.load(spark, f"{tmp_path}/out/codebooks").sha256()
        == result_df.first().codebooks_sha256
    )


def test_encodes_and_decodes_edge_case_vectors(spark):
    rows = [
        (2, [0.5, -0.25, 3.0], 0),
        (2, [0.5], 1),
        (None, [], 2),
        (1, None, 3),
        (0, [1e30, 0.0, 0.0], 4),
    ]
    vectors_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "code", "key", "vector", "part"
    )
    codebooks = ProductQuantiser(parts=2, rounds=1).fit(vectors_df)
    too_long_df = add_conflicting_columns(
        create_small_dataframe(spark, [(9, [0.0] * 5, 5)], SCHEMA),
        "code",
        "key",
        "vector",
        "part",
    )
    encoded_df = codebooks.encode(vectors_df.union(too_long_df))
    assert encoded_df.columns == [*vectors_df.columns, "error"]
    actual = (
        encoded_df.orderBy("label")
        .select("code", "error", codebooks.decode("code"))
        .collect()
    )
    clip_limit = math.isqrt(2**63 // 16) / 1024
    assert actual == [
        (b"\2\2", 0, [0.5, -0.25, 3, 0]),
        (b"\1\0", 0, [0.5, 0, 0, 0]),
        (b"\3\0", 0, [0, 0, 0, 0]),
        (None, None, None),
        (b"\0\0", 0, [clip_limit, 0, 0, 0]),
        (None, None, None),
    ]


def test_empty_codebooks_encode_to_null_and_oversized_codebooks_are_rejected(spark):
    codebooks = ProductQuantiser().fit(
        create_small_dataframe(spark, [(1, None, 1)], SCHEMA)
    )
    assert (
        codebooks.encode(create_small_dataframe(spark, [(1, [1.0], 1)], SCHEMA))
        .first()
        .code
        is None
    )
    with pytest.raises(ValueError, match="256"):
        ProductQuantiser(entries=257)
