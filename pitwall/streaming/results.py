"""Streaming jobs that incrementally update tables from race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import career_totals, driver_race_table
from pitwall.features.driver_form import FORM_RACES
from pitwall.features.facts import ORDER_BY_ROUND, ENTRY_KEY, SEASON_KEY, RaceFacts
from pitwall.functions.status import dnf_unless_finished
from pitwall.operators.keyed import first_per_group, top_n_per_group
from pitwall.sources.archive import Archive
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.schemas import TABLES
from pitwall.sources.storage import save_table
from pitwall.streaming.landing import read_landing_stream, run_micro_batches

__all__ = ["stream_driver_form", "stream_driver_race_base", "stream_season_dnf_rate"]

ENTRY_SCHEMA = (
    f"{driver_race_table.IDENTIFIER_SCHEMA}, race_date date, final_position int"
)
DNF_SCHEMA = "series_id bigint, race_year int, driver_id bigint, result_count bigint, dnf_count bigint, dnf_rate double"
FORM_SCHEMA = """
    driver_id bigint, recent_races int, last_race_id bigint, recent_points double,
    recent_grid_mean double, recent_dnf_rate double,
    races array<struct<race_year: int, race_round: int, race_id: bigint, result_id: bigint,
                       points: double, grid: int, is_dnf: int>>"""

_RACE_RESULT_FIELDS = (*ORDER_BY_ROUND, "result_id", "points", "grid", "is_dnf")


def stream_driver_race_base(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the lowest-ID result per race and driver, regardless of arrival order, enriched with names."""
    job_dir = f"{output_dir}/driver_race_base"
    table = KeyedTable(spark, f"{job_dir}/table", ENTRY_KEY, ENTRY_SCHEMA)
    deduplicated_df = (
        read_landing_stream(spark, landing_dir, TABLES["results"], files_per_batch)
        .groupBy(*ENTRY_KEY)
        .agg(
            *(
                F.min_by(name, "result_id").alias(name)
                for name in driver_race_table.RESULT_COLUMNS
            )
        )
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        """Join the batch to the current names and upsert it. Hot driver and team keys are detected per batch."""
        staged_df = save_table(batch_df, f"{job_dir}/latest_batch")
        facts = RaceFacts(Archive(staged_df.sparkSession, data_dir, results=staged_df))
        table.upsert(batch_id, driver_race_table.with_names(staged_df, facts))

    run_micro_batches(deduplicated_df, upsert_batch, job_dir, interval)
    return table.read()


def stream_season_dnf_rate(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each driver's DNF rate per season. Late results count toward the season of their race."""
    job_dir = f"{output_dir}/season_dnf_rate"
    table = KeyedTable(
        spark, f"{job_dir}/table", (*SEASON_KEY, "driver_id"), DNF_SCHEMA
    )
    results_df = RaceFacts.read(spark, data_dir).dated(
        read_landing_stream(spark, landing_dir, TABLES["results"], files_per_batch)
    )
    run_micro_batches(
        career_totals.season_dnf_rate(results_df), table.upsert, job_dir, interval
    )
    return table.read()


def stream_driver_form(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    races: int = FORM_RACES,
) -> DataFrame:
    """Maintain each driver's form over the latest races. Results are ranked by race order, not arrival order.

    Each stored row includes the races it was computed from. No other state is needed, because a race
    that has left the rolling window can never re-enter it.
    """
    job_dir = f"{output_dir}/driver_form"
    table = KeyedTable(spark, f"{job_dir}/table", ["driver_id"], FORM_SCHEMA)
    results_df = RaceFacts.read(spark, data_dir).dated(
        read_landing_stream(spark, landing_dir, TABLES["results"], files_per_batch)
    )
    outcomes_df = results_df.withColumn(
        "is_dnf", dnf_unless_finished("status_text")
    ).select("driver_id", *_RACE_RESULT_FIELDS)

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        existing_df = table.read(
            keys=batch_df.select("driver_id").distinct(), before=batch_id
        )
        table.upsert(
            batch_id,
            _compute_current_form(
                batch_df.union(existing_df.select("driver_id", F.inline("races"))),
                races,
            ),
        )

    run_micro_batches(outcomes_df, upsert_batch, job_dir, interval)
    return table.read().drop("races")


def _compute_current_form(outcomes_df: DataFrame, races: int) -> DataFrame:
    deduplicated_df = first_per_group(outcomes_df, ENTRY_KEY, "result_id")
    latest_df = top_n_per_group(
        deduplicated_df,
        ["driver_id"],
        [F.desc(name) for name in ORDER_BY_ROUND],
        races,
        "place",
    )
    return latest_df.groupBy("driver_id").agg(
        F.max("place").alias("recent_races"),
        F.min_by("race_id", "place").alias("last_race_id"),
        F.sum("points").alias("recent_points"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("recent_grid_mean"),
        F.avg("is_dnf").alias("recent_dnf_rate"),
        F.collect_list(F.struct(*_RACE_RESULT_FIELDS)).alias("races"),
    )
