"""Tables built from the raw responses of the live-timing API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import format_local_time, offset_seconds
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.operators.keyed import lookup
from pitwall.sources.responses import (
    HTTP_INVALID_REQUEST,
    REQUEST_KEY,
    get_effective_records,
    get_latest_records,
    parse_typed_records,
)
from pitwall.sources.schemas import column_names
from pitwall.sources.storage import stage

WEATHER_ENDPOINTS = ("meetings", "weather")
WEATHER_SCHEMA = """
    meeting_key bigint, record_index int, session_key bigint, measured_at timestamp,
    air_temperature double, track_temperature double, humidity double, pressure double,
    rainfall double, wind_direction double, wind_speed double, dew_point double,
    meeting_year int, meeting_name string, country_name string, location string"""

# Exceeds the interval between any two dates, but does not overflow a bigint when converted to microseconds.
_UNBOUNDED_SECONDS = 1e12


def session_calendar(responses: DataFrame) -> DataFrame:
    """Return one row per session, with its start and end as both timestamps and local time strings."""
    sessions = get_latest_records(
        get_effective_records(responses, "sessions"), ["session_key"]
    )
    return (
        sessions.drop("response_id", "params", "record_index")
        .withColumnRenamed("year", "session_year")
        .withColumn("offset_seconds", offset_seconds(F.col("gmt_offset")))
        .withColumn(
            "local_start",
            format_local_time(F.col("date_start"), F.col("offset_seconds")),
        )
        .withColumn(
            "local_end", format_local_time(F.col("date_end"), F.col("offset_seconds"))
        )
    )


def session_laps(responses: DataFrame) -> DataFrame:
    """Return all lap records, enriched with the driver and team names for that session."""
    join_keys = ["session_key", "driver_number"]
    laps = stage(get_effective_records(responses, "laps").drop("params"), "lap-records")
    drivers = get_latest_records(
        get_effective_records(responses, "drivers"), join_keys
    ).select(*join_keys, "full_name", "team_name")
    enriched_laps = lookup(
        laps,
        drivers,
        join_keys,
        find_hot_groups(laps, join_keys),
        spread_by="response_id",
    )
    return enriched_laps.select(*laps.columns, "full_name", "team_name")


def lap_bounds() -> tuple[Column, Column]:
    """Return a lap's start (inclusive) and end (exclusive) in epoch microseconds, or null where unknown."""
    duration_seconds = F.least(
        F.greatest("lap_duration", F.lit(0.0)), F.lit(_UNBOUNDED_SECONDS)
    )
    start_micros = F.unix_micros("date_start")
    return start_micros, F.when(
        F.isnotnull("lap_duration"),
        start_micros + F.round(duration_seconds * 1e6).cast("bigint"),
    )


def weather_request_params(meeting_key: str) -> Column:
    """Build the ``params`` string of a meeting's weather request."""
    return F.concat(F.lit("meeting_key="), F.col(meeting_key).cast("string"))


def get_distinct_meetings(meeting_records: DataFrame) -> DataFrame:
    """Return the latest record for each meeting, with the ``params`` of its weather request."""
    return get_latest_records(meeting_records, ["meeting_key"]).select(
        weather_request_params("meeting_key").alias("params"),
        "meeting_key",
        F.col("year").alias("meeting_year"),
        "meeting_name",
        "country_name",
        "location",
    )


def weather_records(meetings: DataFrame, effective_responses: DataFrame) -> DataFrame:
    """Return weather records for the output of :func:`get_distinct_meetings`, with meeting columns and ``response_id``."""
    # Join before exploding the response bodies. The hint prevents a broadcast join, because Spark's
    # size estimates don't account for the number of records each body explodes into.
    matched_responses = effective_responses.join(meetings.hint("merge"), "params")
    records = parse_typed_records(matched_responses, "weather").withColumnRenamed(
        "date", "measured_at"
    )
    return records.select(*column_names(WEATHER_SCHEMA), "response_id")


def build_request_manifest(
    responses: DataFrame, parsed_responses: DataFrame
) -> DataFrame:
    """Summarise the outcome of each request, given the effective responses parsed by ``parse_text_records``."""
    attempts = responses.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("response_count"),
        F.bool_or(F.col("http_status") == HTTP_INVALID_REQUEST).alias("refused"),
    )
    has_records = F.col("row_count") > 0
    outcome = (
        F.when(has_records, "saved")
        .when(F.col("response_id").isNotNull(), "empty")
        .when(F.col("refused"), "invalid")
        .otherwise("failed")
    )
    return attempts.join(parsed_responses, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        outcome.alias("outcome"),
        "response_count",
        "response_id",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.when(has_records, F.array_join("fields", ",")).alias("field_names"),
    )
