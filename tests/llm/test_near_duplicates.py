import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import near_duplicates
from pitwall.llm.components import connected_components
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.near_duplicates import find_near_duplicates
from pitwall.llm.results import select_kept_documents
from pitwall.llm.set_sketch import SetSketch
from pitwall.session import changed_settings
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SKETCH = SetSketch(250)
NO_COALESCE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def compute_sketches(*sets):
    return SKETCH.registers(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    doc_words = [split_words(text.lower()) for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(range(len(texts)), edges)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    for size, split_index in ((2, 1), (300, 7), (30_000, 11_000)):
        left, right, union, empty = compute_sketches(
            elements[:split_index],
            elements[split_index // 2 : size],
            elements[:size],
            elements[:0],
        )
        assert np.array_equal(SKETCH.merge(left, right), union) and np.array_equal(
            SKETCH.merge(empty, left), left
        )


@pytest.mark.parametrize(
    ("shared", "only_left", "only_right"),
    [(300, 50, 50), (300, 100, 0), (3, 0, 1), (90, 90, 120)],
)
def test_likelihood_estimate_approximates_jaccard_similarity(
    shared, only_left, only_right
):
    union_size = shared + only_left + only_right
    estimates = []
    for elements in np.random.default_rng(2).integers(
        0, 2**64, (100, union_size), np.uint64
    ):
        left = elements[: only_left + shared]
        right = elements[only_left:]
        registers = compute_sketches(left, right)
        comparison = SKETCH.compare(
            registers[0], len(left), registers[1:], np.array([len(right)])
        )
        estimates.extend(comparison.estimate())
        assert comparison.may_reach(0.75, 5.0)[0] == (shared / union_size >= 0.75)
    assert (
        np.mean(estimates) == pytest.approx(shared / union_size, abs=0.015)
        and np.std(estimates) < 0.035
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(-60, 60)]
        + [(900, n) for n in range(500, 900)]
        + [(2**63 - 1, -(2**63))] * 2
    )
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(170)]
    with changed_settings(spark, NO_COALESCE_OR_BROADCAST_CONFIG):
        actual = connected_components(
            create_small_dataframe(
                spark, [*edges, (7_000, 7_000)], "left long, right long"
            )
        ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(set(itertools.chain(*edges)), edges).items()
    )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    with changed_settings(spark, NO_COALESCE_OR_BROADCAST_CONFIG):
        group_sizes_df = SkewSafeGroups(skewed_df, ["key"], "id").with_totals(
            size=F.count("*")
        )
        actual = group_sizes_df.select(
            "key", "size", F.spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(actual) == 6_000
        and (actual["size"] == np.where(actual.key == -1, 3_000, 1)).all()
    )
    assert actual.task.value_counts().max() < 1_500


@pytest.mark.parametrize("block_bytes", [near_duplicates.BLOCK_BYTES, 12_000])
def test_duplicate_groups_match_all_pairs_reference(spark, block_bytes):
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 100)
    variants = [apply_random_edits(base_text, seed, seed % 9) for seed in range(120)]
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, seed: apply_random_edits(text, -seed, 3),
        initial=generate_text("chain", 150),
    )
    shared_passage_texts = [
        f"{generate_text(seed, 5 + seed)} {passage}" for seed in range(60)
    ]
    texts = (
        variants
        + list(edit_chain)
        + shared_passage_texts
        + [generate_text(f"alone {seed}", 1 + seed) for seed in range(40)]
    )
    random.Random(4).shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), block_bytes=block_bytes
    )
    assert dict(
        result_df.select("doc_id", "component_id").collect()
    ) == reference_duplicate_groups(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    candidate_dfs = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda df, *args: candidate_dfs.append(df) or original_links(df, *args),
    )
    texts = [
        f"{generate_text(seed, 30)} {generate_text('passage', 100)}"
        for seed in range(300)
    ]
    assert (
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), block_bytes=30_000
        )
        .where("kept")
        .count()
        == 300
    )
    assert all(
        row["count"] <= 25
        for row in candidate_dfs[-1].groupBy("leader").count().collect()
    )


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\x0bWORDS ", 1, 4),
        (6, "two words more", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (10, "a b c d e f g", 3, 10),
        (11, "a b c d e f g h", 4, 10),
        (12, "p q r s t u", 2, 12),
        (13, "p q r s t u v", 3, 13),
        (14, "z " * 50, 1, 14),
        (14, "z " * 50, 1, 14),
        (15, LONG_TEXT, 30_011, 15),
        (16, f"{LONG_TEXT} and more", 30_013, 15),
        (17, " ".join(LONG_TEXT.split()[:9_000]), 8_996, 17),
        (None, "two words", 1, None),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "node",
        "kept",
        "set",
        "fingerprint",
    )
    result_df = find_near_duplicates(documents_df)
    actual = result_df.drop("fingerprint").orderBy(F.asc_nulls_last("doc_id")).collect()
    assert actual == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in cases
    ]
    deduplicated_df = select_kept_documents(documents_df, result_df).orderBy(
        F.asc_nulls_last("doc_id")
    )
    assert deduplicated_df.columns == documents_df.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
        13,
        14,
        15,
        17,
        None,
    ]
