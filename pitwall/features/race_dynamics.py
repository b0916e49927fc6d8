"""Enrich each lap in the timing feed with tyres, weather, the gap to the leader and overtake counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.timing_feed import lap_bounds, session_laps
from pitwall.operators.as_of import as_of_join
from pitwall.operators.history import WindowOrdering, add_history, trailing_rows
from pitwall.operators.hot_groups import HotGroups, find_hot_groups
from pitwall.operators.keyed import first_per_group, lookup
from pitwall.session import run_concurrently
from pitwall.sources.responses import get_effective_records, get_latest_records
from pitwall.sources.storage import stage

_SESSION_KEY = ("session_key",)
_CAR_KEY = ("session_key", "driver_number")
_RECORD_KEY = ("response_id", "record_index")
_LAP_COLUMNS = (
    *_RECORD_KEY,
    *_CAR_KEY,
    "full_name",
    "team_name",
    "lap_number",
    "date_start",
    "lap_duration",
)
_OVERTAKE_DRIVER_COLUMNS = {
    "overtakes_made": "overtaking_driver_number",
    "overtakes_suffered": "overtaken_driver_number",
}


def build_lap_dynamics(responses_df: DataFrame) -> DataFrame:
    """Build one row per lap record, with the weather and gap as of the lap's start and the overtakes during it."""
    feed_dfs = [session_laps(responses_df).select(*_LAP_COLUMNS)]
    feed_dfs += [
        get_effective_records(responses_df, endpoint)
        for endpoint in ("stints", "weather", "intervals", "overtakes")
    ]
    laps_df, stints_df, weather_df, gaps_df, overtakes_df = run_concurrently(
        responses_df.sparkSession, partial(stage, label="feed"), feed_dfs
    )
    hot_sessions = find_hot_groups(
        laps_df.select(*_SESSION_KEY).union(weather_df.select(*_SESSION_KEY)),
        _SESSION_KEY,
    )
    hot_cars = find_hot_groups(
        laps_df.select(*_CAR_KEY).union(gaps_df.select(*_CAR_KEY)), _CAR_KEY
    )

    start_time = F.col("date_start")
    readings_df = weather_df.select(
        *_SESSION_KEY, "date", *_RECORD_KEY, "track_temperature", "rainfall"
    )
    df = as_of_join(
        _with_tyres(laps_df, stints_df, hot_cars),
        start_time,
        readings_df,
        _SESSION_KEY,
        "weather",
        hot_sessions,
    )
    df = as_of_join(
        df,
        start_time,
        gaps_df.select(*_CAR_KEY, "date", *_RECORD_KEY, "gap_to_leader"),
        _CAR_KEY,
        "gap",
        hot_cars,
    )
    as_of_columns = (
        "weather.track_temperature",
        "weather.rainfall",
        "gap.gap_to_leader",
    )
    return _with_overtakes(df, overtakes_df, hot_cars).select(
        *_LAP_COLUMNS, "compound", "tyre_age", *as_of_columns, *_OVERTAKE_DRIVER_COLUMNS
    )


def _with_tyres(
    laps_df: DataFrame, stints_df: DataFrame, hot_keys: HotGroups
) -> DataFrame:
    """Add the tyre compound and age. Lap numbers and stints are deduplicated before the join to limit fan-out."""
    lap_key = (*_CAR_KEY, "lap_number")
    joined_df = (
        laps_df.select(*lap_key)
        .distinct()
        .join(
            get_latest_records(stints_df, [*_CAR_KEY, "lap_start", "lap_end"]),
            list(_CAR_KEY),
        )
    )
    matched_df = joined_df.filter(
        F.col("lap_number").between(F.col("lap_start"), F.col("lap_end"))
    )
    tyre_age = (
        F.col("tyre_age_at_start").cast("bigint")
        + F.col("lap_number")
        - F.col("lap_start")
    )
    tyres_df = first_per_group(matched_df, lap_key, *map(F.desc, _RECORD_KEY)).select(
        *lap_key, "compound", tyre_age.alias("tyre_age")
    )
    return lookup(
        laps_df, tyres_df, lap_key, hot_keys, spread_by=F.struct(*_RECORD_KEY)
    )


def _with_overtakes(
    laps_df: DataFrame, overtakes_df: DataFrame, hot_keys: HotGroups
) -> DataFrame:
    """Count each lap's overtakes as the car's running total just before its end minus that just before its start."""
    role_structs = (
        F.struct(F.lit(role).alias("role"), F.col(driver_col).alias("driver_number"))
        for role, driver_col in _OVERTAKE_DRIVER_COLUMNS.items()
    )
    counts_df = (
        overtakes_df.select(*_SESSION_KEY, "date", *_OVERTAKE_DRIVER_COLUMNS.values())
        .distinct()
        .select(
            *_SESSION_KEY,
            F.unix_micros("date").alias("moment"),
            F.inline(F.array(*role_structs)),
        )
        .groupBy(*_CAR_KEY, "moment")
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(role)
                for role in _OVERTAKE_DRIVER_COLUMNS
            )
        )
    )
    running_totals_df = add_history(
        counts_df,
        {
            role: WindowOrdering(_CAR_KEY, ("moment",)).sum(role, trailing_rows())
            for role in _OVERTAKE_DRIVER_COLUMNS
        },
    )

    start_time, end_time = lap_bounds()
    for name, bound in (("at_start", start_time), ("at_end", end_time)):
        laps_df = as_of_join(
            laps_df, bound - 1, running_totals_df, _CAR_KEY, name, hot_keys
        )
    deltas = {
        role: F.zeroifnull(F.col("at_end")[role])
        - F.zeroifnull(F.col("at_start")[role])
        for role in _OVERTAKE_DRIVER_COLUMNS
    }
    return laps_df.withColumns(
        {role: F.when(end_time.isNotNull(), delta) for role, delta in deltas.items()}
    )
