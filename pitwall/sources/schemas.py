"""Declared schemas of the archive's tables."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

TABLES = {
    "races": """
        race_id bigint, series_id bigint, race_year int, race_round int, circuit_id bigint,
        circuit_name string, circuit_location string, circuit_country string, race_name string,
        race_date date, race_time string, url string, fp1_date string, fp1_time string,
        fp2_date string, fp2_time string, fp3_date string, fp3_time string, quali_date string,
        quali_time string, sprint_date string, sprint_time string""",
    "results": """
        result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint,
        car_number string, grid int, finish_position string, position_text string,
        position_order int, points double, laps int, finish_time string, finish_ms string,
        fastest_lap string, fastest_lap_rank string, fastest_lap_time string,
        fastest_lap_speed string, status_id bigint, status_text string, loaded_at timestamp""",
    "lap_times": """
        race_id bigint, driver_id bigint, lap int, lap_position int, lap_time string,
        lap_ms bigint, loaded_at timestamp""",
    "qualifying": """
        qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint,
        quali_position int, q1 string, q2 string, q3 string""",
    "pit_stops": """
        race_id bigint, driver_id bigint, stop_number int, lap int, stop_duration string,
        stop_ms bigint""",
    "sprint_results": """
        sprint_result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int,
        finish_position string, position_order int, points double, laps int, finish_time string,
        finish_ms string, fastest_lap string""",
    "driver_standings": """
        race_id bigint, driver_id bigint, standings_points double, standings_position int,
        season_wins int""",
    "constructor_standings": """
        race_id bigint, constructor_id bigint, race_points double, standings_points double,
        standings_position int, season_wins int""",
    "drivers": "driver_id bigint, driver_ref string, forename string, surname string",
    "constructors": """
        constructor_id bigint, constructor_ref string, constructor_name string,
        nationality string""",
    "race_weather": """
        series_id bigint, race_round int, observed_at timestamp, temperature double,
        precipitation double, windspeed double""",
    "api_responses": """
        response_id bigint, endpoint string, params string, attempt int, http_status int,
        fetched_at timestamp, body string""",
}

# The tables that are delivered as CSV. Timing-service responses are landed separately.
CSV_TABLES = tuple(name for name in TABLES if name != "api_responses")


def table_schema(name: str) -> StructType:
    """The declared schema of an archive table."""
    if name not in TABLES:
        raise ValueError(
            f"Unknown table {name!r}. The archive has: {', '.join(TABLES)}"
        )
    return StructType.fromDDL(TABLES[name])


def column_names(schema: str) -> tuple[str, ...]:
    """The column names of a schema written as ``name type, ...``. No session is needed."""
    flat = re.sub(r"<[^>]*>+", "", schema)
    return tuple(column.split()[0] for column in flat.split(","))
