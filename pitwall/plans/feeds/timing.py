"""Jobs that transform raw live-timing API responses into saved tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import race_dynamics, timing_feed
from pitwall.features.car_traces import build_car_traces
from pitwall.features.timing_feed import WEATHER_ENDPOINTS, WEATHER_SCHEMA
from pitwall.functions.numeric import is_in_range
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.csv_files import read_saved_csv, save_csv_by_year, write_csv
from pitwall.sources.reports import (
    log,
    save_and_describe,
    save_report,
    create_small_dataframe,
)
from pitwall.sources.responses import (
    get_effective_records,
    counting_responses,
    has_records,
    skipped_responses,
    parse_text_records,
)
from pitwall.sources.storage import (
    exists,
    list_folder,
    resolve_output_folder,
    save_table,
    stage,
    touch,
)

__all__ = [
    "session_calendar",
    "session_car_traces",
    "session_feed_export",
    "session_laps_table",
    "session_race_dynamics",
    "skipped_response_report",
    "weather_archive_backfill",
]

# Field names come from the API. Exceeding this limit indicates that it is using data values as JSON keys.
MAX_EXPORTED_FIELDS = 10_000


def session_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the session calendar as CSV partitioned by year, with UTC and local start and end times."""
    calendar = timing_feed.session_calendar(Archive(spark, data_dir)["api_responses"])
    path = f"{resolve_output_folder(spark, output_dir)}/session_calendar"
    return save_and_describe(
        calendar, path, partial(save_csv_by_year, year="session_year")
    )


def session_laps_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the API's lap records as a typed table, with driver and team names."""
    laps = timing_feed.session_laps(Archive(spark, data_dir)["api_responses"])
    return save_and_describe(
        laps, f"{resolve_output_folder(spark, output_dir)}/session_laps"
    )


def session_race_dynamics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save lap records enriched with tyres, track conditions, gap to the leader and overtakes."""
    laps = race_dynamics.build_lap_dynamics(Archive(spark, data_dir)["api_responses"])
    return save_and_describe(
        laps, f"{resolve_output_folder(spark, output_dir)}/session_race_dynamics"
    )


def session_car_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each car's position samples with distance covered, speed and lap number."""
    traces = build_car_traces(Archive(spark, data_dir)["api_responses"])
    return save_and_describe(
        traces, f"{resolve_output_folder(spark, output_dir)}/session_car_traces"
    )


def weather_archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Backfill weather records joined to their meetings as CSV partitioned by year, and return the archive.

    Each completed year gets a marker file named with a fingerprint of its meetings and response ids. Later
    runs parse weather response bodies only for years with a new fingerprint, so the job resumes after an
    interruption and picks up corrections. Responses without records are listed under ``weather_skipped``.
    """
    folder = resolve_output_folder(spark, output_dir)
    path = f"{folder}/weather_archive"
    responses = Archive(spark, data_dir)["api_responses"]
    meeting_responses, weather_responses = (
        responses.filter(F.col("endpoint") == endpoint)
        for endpoint in WEATHER_ENDPOINTS
    )
    in_range = is_in_range("meeting_year", first_year, last_year)
    meetings = stage(
        timing_feed.get_distinct_meetings(
            get_effective_records(meeting_responses, "meetings")
        ).filter(in_range),
        "meetings",
    )
    meeting_weather = meetings.join(weather_responses, "params")

    # Include existing partitions so that a year is emptied if all of its meetings were removed upstream.
    existing_partitions = create_small_dataframe(
        spark, zip(list_folder(spark, path)), "name string"
    ).filter(F.col("name").startswith("year="))
    existing_years = existing_partitions.select(
        F.substring_index("name", "=", -1).try_cast("int").alias("meeting_year")
    )
    hashed_df = meeting_weather.withColumn(
        "hash", F.xxhash64(F.to_json(F.struct(*meetings.columns, "response_id")))
    )
    year_hashes = hashed_df.select("meeting_year", "hash").unionByName(
        existing_years.filter(in_range), allowMissingColumns=True
    )
    fingerprints = (
        year_hashes.groupBy("meeting_year").agg(F.hex(F.bit_xor("hash"))).collect()
    )
    markers = {
        year: f"{path}/{_year_partition_dir(year)}/_complete-{fingerprint or 'empty'}"
        for year, fingerprint in fingerprints
    }

    def save_year(year: int | None) -> None:
        year_responses = stage(
            meeting_weather.filter(F.col("meeting_year").eqNullSafe(year)).select(
                *weather_responses.columns
            ),
            "weather",
        )
        save_table(
            skipped_responses(year_responses),
            f"{folder}/weather_skipped/{_year_partition_dir(year)}",
        )
        effective_responses = counting_responses(year_responses, "weather")
        year_folder = f"{path}/{_year_partition_dir(year)}"
        if (
            exists(spark, year_folder)
            or not effective_responses.filter(has_records()).isEmpty()
        ):
            write_csv(
                timing_feed.weather_records(meetings, effective_responses).drop(
                    "response_id"
                ),
                year_folder,
            )
            touch(spark, markers[year])
            log.info("Saved %s", year_folder)

    steps = [
        partial(save_year, year)
        for year, marker in markers.items()
        if not exists(spark, marker)
    ]
    steps.append(
        partial(
            save_table,
            skipped_responses(meeting_responses),
            f"{folder}/weather_skipped/year=all",
        )
    )
    run_concurrently(spark, lambda step: step(), steps)
    if not exists(spark, path):
        return create_small_dataframe(spark, [], WEATHER_SCHEMA)
    return read_saved_csv(spark, path, WEATHER_SCHEMA)


def session_feed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all records as one CSV dataset per endpoint, and return a manifest of request outcomes.

    Columns are derived from the records' fields, and every value is kept as its JSON text.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/feed_export"
    responses = Archive(spark, data_dir)["api_responses"]
    parsed_df = stage(parse_text_records(counting_responses(responses)), "records")
    manifest = stage(
        timing_feed.build_request_manifest(responses, parsed_df), "manifest"
    )
    fields = _fields_by_endpoint(parsed_df)

    def export_endpoint(endpoint: str) -> None:
        records = parsed_df.filter(F.col("endpoint") == endpoint).select(
            F.explode("records").alias("record")
        )
        flattened_df = records.select(
            *(F.try_element_at("record", F.lit(name)) for name in fields[endpoint])
        )
        export_df = flattened_df.toDF(*_deduplicate_headers(fields[endpoint]))
        write_csv(
            export_df, f"{path}/{_sanitize_folder_name(endpoint)}", mode="errorifexists"
        )

    # Write the manifest first: it overwrites the export folder that the endpoint datasets are written into.
    write_csv(manifest, path)
    run_concurrently(spark, export_endpoint, fields)
    log.info(
        "Requests by outcome: %s", dict(manifest.groupBy("outcome").count().collect())
    )
    return manifest


def skipped_response_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a report of raw responses that produced no records, classified as failed, malformed or empty."""
    skipped_df = skipped_responses(Archive(spark, data_dir)["api_responses"])
    return save_report(
        skipped_df, resolve_output_folder(spark, output_dir), "skipped_responses"
    )


def _year_partition_dir(year: int | None) -> str:
    return f"year={'unknown' if year is None else year}"


def _fields_by_endpoint(parsed_df: DataFrame) -> dict[str, list[str]]:
    field_rows = (
        parsed_df.select("endpoint", F.explode("fields"))
        .distinct()
        .take(MAX_EXPORTED_FIELDS + 1)
    )
    if len(field_rows) > MAX_EXPORTED_FIELDS:
        raise ValueError(
            f"The responses have over {MAX_EXPORTED_FIELDS} different fields, too many for CSV columns"
        )
    fields: dict[str, list[str]] = {}
    for endpoint, name in sorted(field_rows):
        fields.setdefault(endpoint, []).append(name)
    return fields


def _deduplicate_headers(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to names that differ only in case, which Spark treats as duplicate columns."""
    seen: Counter[str] = Counter()
    headers = []
    for name in names:
        seen[name.lower()] += 1
        headers.append(
            name if seen[name.lower()] == 1 else f"{name}#{seen[name.lower()]}"
        )
    return headers


def _sanitize_folder_name(endpoint: str) -> str:
    """URL-encode the endpoint so that it is safe to use as a single path segment."""
    return f"{quote(endpoint, safe='')}.csv"
