import random
import re
from collections import Counter

import pytest

from pitwall.llm.bucketed import BucketSpec
from pitwall.llm.line_dedup import drop_frequent_lines
from pitwall.llm.line_runs import LineCountStore
from pitwall.operators import keyed
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import force_skew_handling


def reference_line_dedup(texts, min_documents):
    def normalize_line(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    retained_lines = [
        [line for line in lines if doc_frequency[normalize_line(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(doc_lines, retained_lines)
    ]


def hashes(spark, line_hashes):
    return create_small_dataframe(spark, zip(line_hashes), "line_hash string")


def test_drop_frequent_lines_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(5)
    shared_lines = [
        "Home",
        " HOME\r",
        "\thome\x0b",
        "É",
        "é",
        "Éa",
        "ÉA",
        " home",
        "",
        " ",
        *map(str, range(150)),
    ]
    texts = [
        "\n".join(
            rng.choices(shared_lines, k=6) + [generate_text(n, 5), "in every one"]
        )
        for n in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:7] * 3,
        LONG_TEXT.replace(" ", "\nhome\n"),
        "only here\n" * 9,
        "in every one",
    ]
    rows = [
        (None if n % 9 == 0 else n % 50, text, n) for n, text in enumerate(texts)
    ] + [(1, "twin", len(texts))] * 4
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows, "place int"),
        "n_lines",
        "row",
        "hashes",
        "batch",
        "line_hash",
    )
    cleaned_df = drop_frequent_lines(
        documents_df,
        LineCountStore(spark, str(tmp_path), min_documents=4, buckets=3),
        "all",
    )
    assert cleaned_df.columns == [*documents_df.columns, "n_dropped"] and not re.search(
        "Python|Arrow", get_executed_plan(cleaned_df)
    )
    actual_rows = cleaned_df.orderBy("place").collect()
    assert [
        (row.text, row.n_lines, row.n_dropped) for row in actual_rows
    ] == reference_line_dedup([row[1] for row in rows], 4)
    assert {row.line_hash for row in actual_rows} == {"mine"}


@pytest.mark.parametrize("too_many", [False, True], ids=["broadcast", "salted"])
def test_frequent_line_join_shuffles_lines_at_most_once(
    spark, tmp_path, monkeypatch, too_many
):
    texts = [f"Menu\nown line {n}\nshared {n % 90}\nmenu" for n in range(300)] + list(
        EDGE_CASE_TEXTS
    )
    if too_many:
        monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    with force_skew_handling(spark, 100):
        store = LineCountStore(spark, str(tmp_path), min_documents=4, buckets=2)
        cleaned_df = drop_frequent_lines(
            create_documents_df(spark, enumerate(texts)), store, "all", batches=1
        )
        plan = get_executed_plan(cleaned_df)
        actual_rows = cleaned_df.orderBy("doc_id").collect()
    assert [
        (row.text, row.n_lines, row.n_dropped) for row in actual_rows
    ] == reference_line_dedup(texts, 4)
    shuffles = re.findall(r"Exchange hashpartitioning\(line_hash.*", plan)
    # The salted join shuffles each side once: the document lines and the frequent lines.
    assert len(shuffles) == 2 * too_many and all(
        "_salt" in shuffle for shuffle in shuffles
    )


def test_counts_accumulate_across_deliveries_and_reruns_are_idempotent(spark, tmp_path):
    def clean(delivery, *texts, **options):
        store = LineCountStore(spark, str(tmp_path), min_documents=3, buckets=2)
        cleaned_df = drop_frequent_lines(
            create_documents_df(spark, enumerate(texts)),
            store,
            delivery,
            batches=1,
            **options,
        )
        return [row.text for row in cleaned_df.orderBy("doc_id").collect()]

    for _ in range(2):
        assert clean("May", "menu\na", "menu\nb") == ["menu\na", "menu\nb"]
    assert clean("June", "c\nMenu\na") == ["c\na"]
    assert clean(None, "menu\na") == ["a"]
    assert clean(None, "menu\na", min_length=5) == ["menu\na"]
    with pytest.raises(ValueError, match="only up to 3"):
        LineCountStore(spark, str(tmp_path), min_documents=5)


def test_runs_compact_by_level_without_shuffle_and_later_batches_exclude_frequent_lines(
    spark, tmp_path, monkeypatch
):
    plans, original_append = [], BucketSpec.append

    def append_and_capture_plan(bucket_spec, df, path):
        with bucket_spec.merging():
            plans.append(get_executed_plan(df))
        original_append(bucket_spec, df, path)

    monkeypatch.setattr(BucketSpec, "append", append_and_capture_plan)
    store = LineCountStore(spark, str(tmp_path), min_documents=3, buckets=2)
    levels = []
    for batch_index, line_hashes in enumerate(["aaab", "abbc", "abc", "abd", "c"]):
        store.add(hashes(spark, line_hashes), f"batch {batch_index}")
        levels.append([run.level for run in store.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert dict(store.counts().collect()) == {"a": 3, "b": 3, "c": 3, "d": 1}
    assert sorted(store.frequent().collect()) == [("a",), ("b",), ("c",)]

    compaction_plans = [plan for plan in plans if "FullOuter" in plan]
    assert len(compaction_plans) == 3 and not any(
        "Exchange" in plan or "Sort [" in plan for plan in compaction_plans
    )
    two_run_anti_join_plan = next(
        plan for plan in plans if len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
    )
    assert (
        two_run_anti_join_plan.count("Exchange")
        == two_run_anti_join_plan.count("Sort [")
        == 1
    )
    assert two_run_anti_join_plan.rindex(
        "SortMergeJoin"
    ) < two_run_anti_join_plan.index("HashAggregate")


@pytest.mark.parametrize("failing_write", [2, 3], ids=["a batch", "a compaction"])
def test_retry_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch, failing_write
):
    written_paths = []
    original_append = BucketSpec.append

    def flaky_append(bucket_spec, df, path):
        original_append(bucket_spec, df, path)
        written_paths.append(path)
        if len(written_paths) == failing_write:
            raise OSError("made-up outage")

    def add_all_batches():
        store = LineCountStore(spark, str(tmp_path), buckets=2)
        for line_hashes in ("ab", "bc"):
            store.add(hashes(spark, line_hashes), line_hashes)
        return store

    monkeypatch.setattr(BucketSpec, "append", flaky_append)
    with pytest.raises(OSError, match="made-up outage"):
        add_all_batches()
    store = add_all_batches()
    assert (
        dict(store.counts().collect()) == {"a": 1, "b": 2, "c": 1}
        and len(store.runs) == 1
        and len(written_paths) == 4
    )
