"""Jobs that encode, split and balance training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.constructor_tables import (
    CONSTANT_FILLS,
    TARGET,
    UNKNOWN_NATIONALITY,
    with_nationality,
)
from pitwall.features.facts import ENTRY_KEY, RaceFacts
from pitwall.functions.numeric import to_indicator
from pitwall.operators import encoding, oversampling, sampling
from pitwall.operators.sampling import SEED
from pitwall.plans.teams.tables import load_or_build_clean_table
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.storage import (
    load_json,
    resolve_output_folder,
    save_json,
    save_table,
)

__all__ = [
    "holdout_split",
    "minority_oversampling",
    "nationality_one_hot",
    "scoring_level_alignment",
    "stratified_splits",
]

PACE_FEATURES = (
    "grid",
    "quali_position",
    "q1",
    "fastest_lap_seconds",
    "fastest_lap_speed",
)


def nationality_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each result's team nationality, dropping the first level as the reference category."""
    archive = Archive(spark, data_dir)
    results = _with_known_nationality(archive["results"], archive)
    levels = encoding.get_distinct_levels(results, "nationality")[1:]
    return results.select(
        "result_id",
        "nationality",
        encoding.indicator_name("nationality", levels).alias("indicator_name"),
        encoding.one_hot_encode("nationality", levels).alias("indicators"),
    )


def scoring_level_alignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the nationality levels seen in earlier years and use them to one-hot encode the latest year's results."""
    facts = RaceFacts.read(spark, data_dir)
    train_df, scoring_df = split_off_latest_year(
        _with_known_nationality(facts.results, facts.archive)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/nationality_levels"
    save_json(
        spark,
        {"nationality": encoding.get_distinct_levels(train_df, "nationality")},
        path,
    )
    levels = load_json(spark, path)["nationality"]
    return scoring_df.select(
        "result_id",
        "nationality",
        (~F.col("nationality").isin(*levels)).alias("is_unseen"),
        encoding.one_hot_encode("nationality", levels).alias("indicators"),
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random train/test split of the results."""
    split = sampling.holdout(["result_id"], test_share, seed)
    return Archive(spark, data_dir)["results"].select(
        "result_id", *ENTRY_KEY, split.alias("split")
    )


def stratified_splits(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return two reproducible three-way splits of the results, each stratified by the win label."""
    labelled_df = Archive(spark, data_dir)["results"].select(
        "result_id", to_indicator(F.col("position_order") == 1).alias("label")
    )
    split_fractions = {
        "even_split": sampling.SPLIT_FRACTIONS,
        "nested_split": sampling.NESTED_SPLIT_FRACTIONS,
    }
    splits = run_concurrently(
        spark,
        lambda fractions: sampling.stratified_split(
            labelled_df, ["result_id"], "label", fractions, seed
        ),
        split_fractions.values(),
    )
    return labelled_df.withColumns(dict(zip(split_fractions, splits)))


def minority_oversampling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Oversample car results to balance winners and non-winners, save the dataset and return its synthetic rows."""
    cars = load_or_build_clean_table(Archive(spark, data_dir), tables_dir).filter(
        F.col("result_id") != CONSTANT_FILLS["result_id"]
    )
    balanced_df = oversampling.balanced(
        cars.dropna(subset=PACE_FEATURES),
        ["result_id"],
        PACE_FEATURES,
        TARGET,
        seed=seed,
    )
    saved_df = save_table(
        balanced_df, f"{resolve_output_folder(spark, output_dir)}/balanced_cars"
    )
    return saved_df.filter(F.isnotnull("synthetic_id")).select(
        "synthetic_id",
        F.col("parent.result_id").alias("parent_id"),
        F.col("neighbour.result_id").alias("neighbour_id"),
        "weight",
        *PACE_FEATURES,
        TARGET,
    )


def split_off_latest_year(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before the latest ``race_year`` and rows from that year."""
    latest_year = F.lit(df.agg(F.max("race_year")).first()[0])
    return df.filter(F.col("race_year") < latest_year), df.filter(
        F.col("race_year") == latest_year
    )


def _with_known_nationality(results: DataFrame, archive: Archive) -> DataFrame:
    return with_nationality(results, archive).fillna(
        {"nationality": UNKNOWN_NATIONALITY}
    )
