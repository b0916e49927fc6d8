import pytest
from pyspark.sql import functions as F

from pitwall.operators import keyed
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.operators.keyed import (
    DuplicateKeyError,
    attach,
    first_per_group,
    lookup,
    require_unique,
    top_n_per_group,
)
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage
from tests.support import assert_same_rows, force_skew_handling


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 10 != 1, F.col("id") % 200)
    return spark.range(6_000).select("id", key.alias("key"))


def test_only_groups_above_skew_threshold_are_hot(spark, skewed):
    assert not find_hot_groups(skewed, ["key"])
    with force_skew_handling(spark, 300):
        hot_groups = find_hot_groups(skewed, ["key"])
    assert {row.key for row in skewed.where(hot_groups.holds_row()).collect()} == {
        1,
        None,
    }
    assert hot_groups.tasks_needed == 7


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join_and_distributes_hot_key(
    spark, skewed, how
):
    names_df = spark.range(150).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    with force_skew_handling(spark, 300):
        salted_df = lookup(
            skewed, names_df, ["key"], find_hot_groups(skewed, ["key"]), "id", how
        )
        assert_same_rows(salted_df, skewed.join(names_df, "key", how))
        salted_pdf = salted_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert salted_pdf.query("key == 1").task.nunique() > 2


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2, "place")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert [(row.id, row.place) for row in top_df.where("key = 1").collect()] == [
        (5997, 1),
        (5994, 2),
    ]
    assert first_per_group(skewed, ["key"], "id").where("key IS NULL").first().id == 1


def test_attach_preserves_left_rows_and_existing_columns(spark):
    left_df = create_small_dataframe(
        spark, [(1, "own"), (2, "own")], "key int, shared string"
    )
    right_df = create_small_dataframe(
        spark, [(1, "other", 5), (3, "other", 6)], "key int, shared string, added int"
    )
    assert sorted(attach(left_df, ["key"], [right_df]).collect()) == [
        (1, "own", 5),
        (2, "own", None),
    ]


def test_require_unique_reports_duplicate_keys(skewed):
    require_unique(skewed, ["id"])
    with pytest.raises(DuplicateKeyError, match="one row per key"):
        require_unique(skewed, ["key"])


@pytest.mark.parametrize(("count", "is_filter"), [(0, True), (3, True), (4, False)])
def test_key_filter_pushes_down_small_key_sets_and_joins_larger_ones(
    spark, skewed, monkeypatch, count, is_filter
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 3)
    filtered_df = keyed.build_key_filter(spark.range(count).toDF("key"))(
        stage(skewed, "rows")
    )
    assert_same_rows(filtered_df, skewed.where(F.col("key") < count))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert ("Join" not in plan) == is_filter and ("In(key" in plan) == (count == 3)


def test_differences_count_duplicates_and_treat_nulls_as_equal(spark):
    new_df = create_small_dataframe(
        spark, [(1, None), (2, "a"), (2, "a"), (3, "new")], "key int, value string"
    )
    old_df = create_small_dataframe(
        spark, [(None, 1), ("a", 2), ("old", 3), ("gone", 4)], "value string, key int"
    )
    diff_df = keyed.differences(new_df, old_df)
    assert sorted(diff_df.collect()) == [
        (2, "a", 1),
        (3, "new", 1),
        (3, "old", -1),
        (4, "gone", -1),
    ]
    assert sorted(keyed.net_differences(diff_df, ["key"]).collect()) == [
        (2, 1),
        (4, -1),
    ]
