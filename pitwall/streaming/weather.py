"""Streaming job that incrementally updates the weather archive from timing service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import timing_feed
from pitwall.features.timing_feed import (
    WEATHER_ENDPOINTS,
    WEATHER_SCHEMA,
    weather_request_params,
)
from pitwall.operators.keyed import filter_by_keys
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.responses import (
    RECORD_SCHEMAS,
    REQUEST_KEY,
    counting_responses,
    skipped_responses,
    parse_typed_records,
)
from pitwall.sources.schemas import TABLES
from pitwall.sources.storage import save_table
from pitwall.streaming.landing import read_landing_stream, run_micro_batches

__all__ = ["stream_weather_archive"]

_RESPONSE_SCHEMA = "endpoint string, params string, response_id bigint, body string"
_LISTING_SCHEMA = (
    f"response_id bigint, params string, record_index int, {RECORD_SCHEMAS['meetings']}"
)


def stream_weather_archive(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the weather records of all listed meetings, with newer responses replacing older ones.

    Weather data may arrive before its meeting, so the latest valid responses and the meetings they
    list are also stored. Each batch recomputes only the affected meetings. Responses without records
    are quarantined under ``skipped``.
    """
    job_dir = f"{output_dir}/weather_archive_current"
    responses_table = KeyedTable(
        spark, f"{job_dir}/responses", REQUEST_KEY, _RESPONSE_SCHEMA
    )
    listings_table = KeyedTable(
        spark, f"{job_dir}/listings", ["params"], _LISTING_SCHEMA
    )
    archive_table = KeyedTable(
        spark,
        f"{job_dir}/table",
        ["meeting_key"],
        f"{WEATHER_SCHEMA}, response_id bigint",
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        save_table(skipped_responses(batch_df), f"{job_dir}/skipped/batch={batch_id}")
        existing_df = responses_table.read(
            keys=batch_df.select(*REQUEST_KEY), before=batch_id
        )
        responses_table.upsert(
            batch_id, _filter_newer_responses(existing_df, counting_responses(batch_df))
        )
        updates_df = responses_table.written_in(batch_id)

        listing_keys_df = updates_df.filter(F.col("endpoint") == "meetings").select(
            "params"
        )
        listings_table.upsert(
            batch_id,
            parse_typed_records(updates_df, "meetings"),
            replacing=listing_keys_df,
        )
        affected_keys_df = (
            updates_df.select(
                F.substring_index("params", "meeting_key=", -1)
                .try_cast("bigint")
                .alias("meeting_key")
            )
            .union(
                listings_table.read(keys=listing_keys_df, before=batch_id).select(
                    "meeting_key"
                )
            )
            .union(listings_table.written_in(batch_id).select("meeting_key"))
            .dropna()
            .distinct()
        )
        requests_df = affected_keys_df.select(
            F.lit("weather").alias("endpoint"),
            weather_request_params("meeting_key").alias("params"),
        )
        meetings_df = timing_feed.get_distinct_meetings(
            filter_by_keys(listings_table.read(), affected_keys_df)
        )
        archive_table.upsert(
            batch_id,
            timing_feed.weather_records(
                meetings_df, responses_table.read(keys=requests_df)
            ),
            replacing=affected_keys_df,
        )

    responses_df = read_landing_stream(
        spark, landing_dir, TABLES["api_responses"], files_per_batch
    )
    run_micro_batches(
        responses_df.filter(F.col("endpoint").isin(*WEATHER_ENDPOINTS)),
        upsert_batch,
        job_dir,
        interval,
    )
    return archive_table.read()


def _filter_newer_responses(
    existing_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    existing_ids_df = existing_df.select(
        *REQUEST_KEY, F.col("response_id").alias("stored_id")
    )
    is_newer = F.isnull("stored_id") | (F.col("response_id") > F.col("stored_id"))
    return (
        responses_df.join(existing_ids_df, list(REQUEST_KEY), "left")
        .filter(is_newer)
        .drop("stored_id")
    )
