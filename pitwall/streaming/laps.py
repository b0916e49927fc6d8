"""Streaming aggregation of lap times into a summary per race and driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.facts import ENTRY_KEY
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.schemas import TABLES
from pitwall.streaming.landing import read_landing_stream, run_micro_batches

__all__ = ["stream_lap_summary"]

SUMMARY_SCHEMA = "race_id bigint, driver_id bigint, stretch int, lap_count int, laps_led int, best_lap_ms bigint"

# Laps are grouped into buckets of 2 ** 6 (the "stretch" column), each a 64-bit bitmap with one bit per lap.
_STRETCH_BITS = 6


def stream_lap_summary(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each driver's lap count, laps led and best lap per race. Duplicate laps are counted once.

    Storing every lap would make the state as large as the input. Instead, each lap sets one bit in a
    bitmap, which is idempotent, so the state and the table need one row per race entry and 64 laps.
    """
    job_dir = f"{output_dir}/lap_summary"
    key_columns = (*ENTRY_KEY, "stretch")
    table = KeyedTable(spark, f"{job_dir}/table", key_columns, SUMMARY_SCHEMA)
    # shiftleft uses only the low six bits of the shift amount, so no modulo is needed.
    lap_bit = F.expr("shiftleft(1L, lap)")
    lap_buckets_df = (
        read_landing_stream(spark, landing_dir, TABLES["lap_times"], files_per_batch)
        .withColumn("stretch", F.shiftright("lap", _STRETCH_BITS))
        .groupBy(*key_columns)
        .agg(
            F.bit_count(F.bit_or(lap_bit)).alias("lap_count"),
            F.bit_count(
                F.bit_or(F.when(F.col("lap_position") == 1, lap_bit).otherwise(0))
            ).alias("laps_led"),
            F.min("lap_ms").alias("best_lap_ms"),
        )
    )
    run_micro_batches(lap_buckets_df, table.upsert, job_dir, interval)
    totals = (
        F.sum("lap_count").alias("lap_count"),
        F.sum("laps_led").alias("laps_led"),
    )
    return (
        table.read()
        .groupBy(*ENTRY_KEY)
        .agg(*totals, F.min("best_lap_ms").alias("best_lap_ms"))
    )
