import math

import pytest
from pyspark.sql import functions as F

from pitwall.models.model import FeatureSpec
from pitwall.operators import encoding, sampling
from pitwall.plans.quality.profiles import result_row_sample
from pitwall.plans.training.preparation import holdout_split, stratified_splits
from pitwall.sources.archive import Archive
from pitwall.sources.reports import create_small_dataframe
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def reshuffled_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reshuffled")
    Archive(spark, data_dir("sf0.01"))["results"].repartition(
        5, "points"
    ).write.parquet(f"{output_dir}/results.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", [result_row_sample, holdout_split, stratified_splits])
def test_sampling_depends_on_seed_but_not_partitioning(spark, reshuffled_dir, job):
    result_df = job(spark, data_dir("sf0.01"))
    assert_same_rows(job(spark, reshuffled_dir), result_df)
    assert set(job(spark, reshuffled_dir, seed=1).collect()) != set(result_df.collect())


def test_sample_is_drawn_from_entire_table(spark):
    sample_df = result_row_sample(spark, data_dir("sf0.01"))
    source_rows = sorted(
        Archive(spark, data_dir("sf0.01"))["results"]
        .select(sample_df.columns)
        .collect()
    )
    sampled_rows = set(sample_df.collect())
    assert len(sampled_rows) == 200 and sampled_rows <= set(source_rows)
    assert 70 <= len(sampled_rows & set(source_rows[: len(source_rows) // 2])) <= 130
    assert result_row_sample(spark, data_dir("sf0.01"), size=10**6).count() == len(
        source_rows
    )


@pytest.mark.parametrize("share", [0.2, 0.5])
def test_holdout_fraction_is_consistent_across_subsets(spark, share):
    splits = [
        row.split
        for row in sorted(holdout_split(spark, data_dir("sf0.01"), share).collect())
    ]
    for subset in (splits, splits[: len(splits) // 2], splits[len(splits) // 2 :]):
        assert abs(subset.count("test") - share * len(subset)) <= 1 + 2 * math.sqrt(
            len(subset)
        )


@pytest.mark.parametrize(
    "shares", [sampling.SPLIT_FRACTIONS, sampling.NESTED_SPLIT_FRACTIONS]
)
def test_stratified_split_matches_fractions_within_one_row_per_label(spark, shares):
    label = (
        F.when(F.col("id") < 1, "single")
        .when(F.col("id") < 8, "few")
        .when(F.col("id") < 200_000, "many")
    )
    df = spark.range(200_900).withColumn("label", label)
    split_col = sampling.stratified_split(df, ["id"], "label", shares)
    counts = {
        (label, name): count
        for label, name, count in df.groupBy("label", split_col).count().collect()
    }
    for label, size in (("single", 1), ("few", 7), ("many", 199_992), (None, 900)):
        assert all(
            abs(counts.get((label, name), 0) - fraction * size) <= 1
            for name, fraction in shares.items()
        )


def test_stratification_and_encoding_reject_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="too many"):
        sampling.stratified_split(
            spark.range(500), ["id"], "id", sampling.SPLIT_FRACTIONS
        )
    with pytest.raises(ValueError, match="label rates"):
        encoding.get_distinct_levels(spark.range(encoding.MAX_LEVELS + 1), "id")


def test_target_encoding_uses_only_training_data(spark):
    schema = "id int, team int, won int"
    train_df = create_small_dataframe(
        spark, [(0, 1, 1)] * 20 + [(0, 2, 0)] * 60, schema
    )
    scoring_df = create_small_dataframe(
        spark, [(1, 1, 0), (2, 2, 1), (3, 3, 1)], schema
    )
    feature_spec = FeatureSpec({}).and_rate_of(train_df, "team", "won")
    encoded_df = feature_spec.for_scoring(scoring_df).withColumn(
        "rate", *feature_spec.values(scoring_df)
    )
    assert dict(encoded_df.select("team", "rate").collect()) == {
        1: 25 / 40,
        2: 5 / 80,
        3: 0.25,
    }
