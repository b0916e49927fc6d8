"""Jobs that save the constructor tables and derive training tables from the cleaned table.

Jobs given a ``tables_dir`` read the output of :func:`constructor_clean_table` from it. Otherwise they
first build the table from the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.features import constructor_form, constructor_tables
from pitwall.features.constructor_tables import CAR_KEY, CLEAN_SCHEMA, RACE_SCHEMA
from pitwall.sources.archive import Archive
from pitwall.sources.csv_files import read_saved_csv, save_csv
from pitwall.sources.reports import save_and_describe
from pitwall.sources.storage import resolve_output_folder, stage

__all__ = [
    "constructor_clean_table",
    "constructor_context_features",
    "constructor_form_features",
    "constructor_matched_table",
    "constructor_model_table",
    "constructor_pace_features",
    "constructor_race_table",
    "constructor_season_table",
]

RACE_TABLE = "constructor_race_table"
CLEAN_TABLE = "constructor_clean_table"


def constructor_race_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the merged constructor table as CSV: one row per car and race, with a win label."""
    table = constructor_tables.build_race_table(Archive(spark, data_dir))
    return save_and_describe(
        table, f"{resolve_output_folder(spark, output_dir)}/{RACE_TABLE}", save_csv
    )


def constructor_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the merged constructor table and a cleaned version (parsed, imputed and capped) for modelling."""
    folder = resolve_output_folder(spark, output_dir)
    constructor_race_table(spark, data_dir, folder)
    clean_df = constructor_tables.clean_race_table(
        load_or_build_merged_table(Archive(spark, data_dir), folder)
    )
    return save_and_describe(clean_df, f"{folder}/{CLEAN_TABLE}")


def constructor_matched_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the constructor table restricted to team race weekends with a match in every source table."""
    table = constructor_tables.build_matched_table(Archive(spark, data_dir))
    return save_and_describe(
        table, f"{resolve_output_folder(spark, output_dir)}/constructor_matched_table"
    )


def constructor_season_table(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return one row per team and season, labelled by whether the team reached the top three."""
    return constructor_tables.season_table(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir)
    )


def constructor_form_features(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute each team's form, momentum and reliability features over its recent car results."""
    return constructor_form.with_car_features(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir), ["form"]
    ).select(
        *CAR_KEY,
        "rolling_points_3",
        "rolling_points_5",
        "prev_points",
        "momentum",
        "win_momentum",
        "season_points_so_far",
        "is_dnf",
        "rolling_dnf_rate",
        "previous_season_avg",
    )


def constructor_pace_features(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute each car's qualifying form, positions gained and fastest-lap pace relative to the field."""
    return constructor_form.with_car_features(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir), ["pace"]
    ).select(
        *CAR_KEY,
        "qualifying_score",
        "qualifying_form",
        "grid_vs_finish",
        "sprint_gain",
        "fastlap_norm",
        "fastlap_speed_norm",
    )


def constructor_context_features(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute season progress, championship gap and the team's circuit history for each car."""
    return constructor_form.with_car_features(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir), ["context"]
    ).select(
        *CAR_KEY,
        "race_progress",
        "championship_gap",
        "is_title_contender",
        "last_track_points",
        "track_average_points",
    )


def constructor_model_table(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build the race-level training table: cleaned columns and all 20 form, pace and context features."""
    return constructor_form.model_table(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir)
    )


def load_or_build_merged_table(archive: Archive, tables_dir: str | None) -> DataFrame:
    """Read the merged table from ``tables_dir`` if given, otherwise build it from the archive."""
    if tables_dir:
        return read_saved_csv(archive.spark, f"{tables_dir}/{RACE_TABLE}", RACE_SCHEMA)
    return stage(constructor_tables.build_race_table(archive), RACE_TABLE)


def load_or_build_clean_table(archive: Archive, tables_dir: str | None) -> DataFrame:
    """Read the cleaned table from ``tables_dir`` if given, otherwise build it from the archive."""
    if tables_dir:
        return archive.spark.read.schema(CLEAN_SCHEMA).parquet(
            f"{tables_dir}/{CLEAN_TABLE}"
        )
    return stage(
        constructor_tables.clean_race_table(load_or_build_merged_table(archive, None)),
        CLEAN_TABLE,
    )


def ensure_tables_saved(
    spark: SparkSession, data_dir: str, tables_dir: str | None
) -> str:
    """Return ``tables_dir`` if given, otherwise save both tables to a scratch folder and return its path."""
    if tables_dir is None:
        tables_dir = resolve_output_folder(spark, None)
        constructor_clean_table(spark, data_dir, tables_dir)
    return tables_dir
