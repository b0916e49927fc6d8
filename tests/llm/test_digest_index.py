import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies
from pitwall.llm.digest_index import DIGEST_COLUMN, DigestIndex, text_digest
from pitwall.llm.jobs import exact_duplicate_groups
from pitwall.sources.archive import table_path
from tests.llm.support import (
    LONG_TEXT,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)


def collect_dedup_results(df):
    return Counter(
        map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect())
    )


def test_dedup_handles_edge_cases_ties_and_identical_rows(spark, tmp_path):
    cases = [
        (1, None, 3, 3, False),
        (2, "", 3, 3, False),
        (3, "\t\x0b", 3, 3, True),
        (4, "ab", 5, 4, False),
        (5, "a b", 5, 4, True),
        (6, "ab\n", 5, 4, False),
        (None, " ab", 5, 4, False),
        (7, "a\u00a0b", 7, 1, True),
        (8, "AB", 8, 2, True),
        (8, "AB", 8, 2, False),
        (None, "no id", None, 1, True),
        (9, LONG_TEXT, 9, 1, True),
        (10, f"{LONG_TEXT}.", 10, 1, True),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        DIGEST_COLUMN,
        "kept",
        "row",
        "delivery",
    )
    index = DigestIndex(spark, f"{tmp_path}/it's an index")
    result_df = index.add(documents_df, "first")
    assert collect_dedup_results(result_df) == Counter(
        (doc_id, *rest) for doc_id, _, *rest in cases
    )
    assert (
        result_df.filter("doc_id = 5").first()[DIGEST_COLUMN]
        == hashlib.sha256(b"ab").hexdigest()
    )
    deduplicated_df = index.deduplicate(documents_df, "first")
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        case[:2] for case in cases if case[-1]
    )


def generate_whitespace_duplicates(count):
    """Generate rows from a small set of distinct texts, with randomly inserted whitespace."""
    rng = random.Random(count)
    texts = (
        "".join(
            f"{letter}{rng.choice(['', '', ' '])}"
            for letter in generate_text(n % 40, 2)
        )
        for n in range(count)
    )
    return list(zip(rng.sample(range(10 * count), count), texts))


def reference_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(text.split())].append((-len(text), doc_id))
    return Counter(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


@pytest.mark.parametrize("parts", [1, 3])
def test_dedup_results_match_reference(spark, tmp_path, parts):
    rows = generate_whitespace_duplicates(300)
    result_df = DigestIndex(spark, str(tmp_path)).add(
        create_documents_df(spark, rows), "first", parts
    )
    assert collect_dedup_results(result_df) == reference_dedup_results(rows)


def test_second_half_is_aggregated_before_anti_join_with_first_half_index(
    spark, tmp_path, monkeypatch
):
    original_unseen = DigestIndex.unseen
    removed_counts = []
    plans = []

    def spy_unseen(index, digests_df, batch_id):
        unseen_df = original_unseen(index, digests_df, batch_id)
        removed_counts.append(
            digests_df.select(DIGEST_COLUMN).distinct().count() - unseen_df.count()
        )
        plans.append(get_executed_plan(unseen_df))
        return unseen_df

    monkeypatch.setattr(DigestIndex, "unseen", spy_unseen)
    rows = generate_whitespace_duplicates(200)
    expected = reference_dedup_results(generate_whitespace_duplicates(200))
    create_documents_df(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    assert (
        collect_dedup_results(exact_duplicate_groups(spark, str(tmp_path))) == expected
    )
    deduplicated_df = drop_exact_copies(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        result[0] for result in expected if result[-1]
    )
    assert (
        removed_counts[0] == 0
        and removed_counts[1] > 10
        and removed_counts[2:] == removed_counts[:2]
    )
    # Expected plan, top down: anti join, final aggregate, a single shuffle, partial aggregate.
    assert re.search(
        r"SortMergeJoin.*LeftAnti.*min_by.*Exchange.*partial_min_by",
        plans[1],
        re.DOTALL,
    )
    assert plans[1].count("Exchange") == 1 and not re.search(r"Sort \[known", plans[1])


def test_incremental_batches_deduplicate_against_stored_index_idempotently(
    spark, tmp_path
):
    first_df = create_documents_df(spark, [(n, f"text {n}") for n in range(100, 200)])
    DigestIndex(spark, str(tmp_path), buckets=4).add(first_df, "first")
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("digests/*.parquet")
    }
    assert spark.catalog.listTables() == []

    index = DigestIndex(spark, str(tmp_path))
    second_df = create_documents_df(spark, [(1, "text  150"), (2, "new"), (3, "n e w")])
    for _ in range(2):
        result_df = index.add(second_df, "second")
        assert collect_dedup_results(result_df) == Counter(
            [(1, 150, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
        )
        assert index.entries().count() == 101
    assert index.deduplicate(second_df, "third").count() == 0
    assert len(mtimes) == 4 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    for path in tmp_path.glob("digests/*.parquet"):
        digests = pq.read_table(path)[DIGEST_COLUMN].to_pylist()
        assert digests == sorted(digests)

    digests = second_df.select(
        text_digest().alias(DIGEST_COLUMN), "doc_id", F.length("text").alias("length")
    )
    with index.buckets.merging():
        plan = get_executed_plan(index.unseen(digests, "fourth"))
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
