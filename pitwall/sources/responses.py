"""Deduplicate raw responses from the live timing API and parse their records.

Every attempt is stored, so a request (``endpoint`` and ``params``) can have failures, truncated
bodies and later corrections. Its effective response is the latest usable one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from pitwall.functions.json_values import is_array_of_objects, cast_variant
from pitwall.operators.keyed import first_per_group
from pitwall.sources.storage import repartition_small_input

REQUEST_KEY = ("endpoint", "params")

HTTP_OK = 200
HTTP_INVALID_REQUEST = 422

# The fields that are read from each endpoint's records.
RECORD_SCHEMAS = {
    "meetings": "meeting_key bigint, year int, meeting_name string, country_name string, location string",
    "sessions": """
        session_key bigint, meeting_key bigint, location string, date_start timestamp,
        date_end timestamp, session_type string, session_name string, country_key bigint,
        country_code string, country_name string, circuit_key bigint, circuit_short_name string,
        gmt_offset string, year int""",
    "weather": """
        session_key bigint, date timestamp, air_temperature double, track_temperature double,
        humidity double, pressure double, rainfall double, wind_direction double,
        wind_speed double, dew_point double""",
    "laps": """
        meeting_key bigint, session_key bigint, driver_number int, lap_number int,
        date_start timestamp, lap_duration double, duration_sector_1 double,
        duration_sector_2 double, duration_sector_3 double, st_speed double,
        is_pit_out_lap boolean, segments_sector_1 array<int>""",
    "drivers": "session_key bigint, driver_number int, full_name string, team_name string",
    "stints": """
        session_key bigint, driver_number int, lap_start int, lap_end int, compound string,
        tyre_age_at_start int""",
    "intervals": "session_key bigint, driver_number int, date timestamp, gap_to_leader double",
    "location": "session_key bigint, driver_number int, date timestamp, x double, y double, z double",
    "overtakes": "session_key bigint, date timestamp, overtaking_driver_number int, overtaken_driver_number int",
}


def is_usable() -> Column:
    """Return whether a response succeeded and contains a complete JSON array of records. Never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & is_array_of_objects("body")


def has_records() -> Column:
    """Return whether a usable response contains at least one record."""
    return F.col("body").contains("{")


def counting_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Return the latest usable response for each request. Pass ``endpoint`` to filter out the others before parsing."""
    key = REQUEST_KEY
    if endpoint is not None:
        responses = responses.filter(F.col("endpoint") == endpoint)
        key = ["params"]
    usable_df = responses.filter(is_usable()).select(
        *REQUEST_KEY, "response_id", "body"
    )
    return first_per_group(usable_df, key, F.desc("response_id"))


def skipped_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yield no records, each with a ``reason``: failed, malformed or empty."""
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(~is_array_of_objects("body"), "malformed")
        .when(~has_records(), "empty")
    )
    return responses.select(
        "response_id", *REQUEST_KEY, "http_status", reason.alias("reason")
    ).dropna(subset="reason")


def parse_typed_records(effective_responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's responses into typed rows, each with its ``record_index`` and response metadata.

    Fields that are missing or cannot be cast to their declared type become null. The record is kept.
    """
    schema = StructType.fromDDL(RECORD_SCHEMAS[endpoint])
    variant_schema = ArrayType(
        StructType([StructField(name, VariantType()) for name in schema.names])
    )
    metadata_columns = effective_responses.drop("endpoint", "body").columns
    records_df = repartition_small_input(
        effective_responses.filter(F.col("endpoint") == endpoint)
    ).select(
        *metadata_columns,
        F.posexplode(F.from_json("body", variant_schema)).alias(
            "record_index", "record"
        ),
    )
    typed_columns = (
        cast_variant(F.col("record")[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return records_df.select(*metadata_columns, "record_index", *typed_columns)


def get_effective_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's effective responses with :func:`parse_typed_records`."""
    return parse_typed_records(counting_responses(responses, endpoint), endpoint)


def get_latest_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last record of the latest response. Rows with a null key column are dropped."""
    return first_per_group(
        records.dropna(subset=list(key)),
        key,
        F.desc("response_id"),
        F.desc("record_index"),
    )


def parse_text_records(effective_responses: DataFrame) -> DataFrame:
    """Parse each body into ``records`` as string maps, and add their ``row_count`` and sorted ``fields``."""
    parsed_df = (
        repartition_small_input(effective_responses)
        .withColumn("records", F.from_json("body", "array<map<string, string>>"))
        .drop("body")
    )
    field_names = F.sort_array(
        F.array_distinct(F.flatten(F.transform("records", F.map_keys)))
    )
    return parsed_df.withColumns(
        {"row_count": F.size("records").cast("bigint"), "fields": field_names}
    )
