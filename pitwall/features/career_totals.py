"""Full-history aggregates for exploration. They leak future races, so never use them for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.circuit_records import (
    DRIVER_CIRCUIT_KEY,
    RECENT_YEARS,
    TEAM_CIRCUIT_KEY,
)
from pitwall.features.facts import ENTRY_KEY, SEASON_KEY, RaceFacts
from pitwall.functions.status import dnf_if_known
from pitwall.operators.history import WindowOrdering, add_history, trailing_rows
from pitwall.operators.keyed import first_per_group, lookup, filter_by_keys

RECENT_LED_RACES = 3


def aggregate_grid_by_circuit(facts: RaceFacts) -> DataFrame:
    """Return the start count and mean grid position per driver and circuit. Pit-lane starts count as grid 0."""
    return facts.results.groupBy(*DRIVER_CIRCUIT_KEY).agg(
        F.count("*").alias("start_count"), F.bround(F.avg("grid"), 2).alias("grid_mean")
    )


def aggregate_pit_stops_by_circuit(facts: RaceFacts) -> DataFrame:
    """Return pit stops per race for each driver and circuit, counting only races with at least one stop."""
    return (
        facts.dated(facts.car_stops)
        .groupBy(*DRIVER_CIRCUIT_KEY)
        .agg(F.sum("stop_count").alias("stop_count"), F.count("*").alias("race_count"))
        .withColumn("stops_per_race", F.col("stop_count") / F.col("race_count"))
    )


def dnf_fraction(results: DataFrame) -> DataFrame:
    """Return the fraction of each driver's distinct races that have a known status other than finished."""
    return (
        results.groupBy(*ENTRY_KEY)
        .agg(F.max(dnf_if_known("status_text")).alias("is_dnf"))
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("race_count"),
            F.count_if(F.col("is_dnf") == 1).alias("dnf_race_count"),
        )
        .withColumn("dnf_fraction", F.col("dnf_race_count") / F.col("race_count"))
    )


def season_dnf_rate(dated_results: DataFrame) -> DataFrame:
    """Return the result count, DNF count and DNF rate per season and driver, excluding null statuses.

    ``dated_results`` may be a streaming DataFrame.
    """
    return (
        dated_results.filter(F.col("status_text").isNotNull())
        .groupBy(*SEASON_KEY, "driver_id")
        .agg(
            F.count("*").alias("result_count"),
            F.sum(dnf_if_known("status_text")).alias("dnf_count"),
        )
        .withColumn("dnf_rate", F.col("dnf_count") / F.col("result_count"))
    )


def aggregate_recent_laps_led_by_circuit(
    facts: RaceFacts, years: int = RECENT_YEARS
) -> DataFrame:
    """Return laps led per driver and circuit over the latest years with lap data, including driver and circuit names."""
    archive = facts.archive
    races_with_laps = filter_by_keys(
        archive["races"], archive["lap_times"].select("race_id").distinct()
    )
    latest_years = (
        races_with_laps.select("race_year")
        .distinct()
        .orderBy(F.desc("race_year"))
        .limit(years)
    )
    recent_races = filter_by_keys(archive["races"], F.broadcast(latest_years)).select(
        "race_id", "circuit_id"
    )
    totals = (
        facts.leaders.join(recent_races, "race_id")
        .groupBy(*DRIVER_CIRCUIT_KEY)
        .agg(F.sum("laps_led").alias("laps_led"))
    )
    circuits = first_per_group(archive["races"], ["circuit_id"], F.desc("race_id"))
    totals_with_circuit = lookup(
        totals,
        circuits,
        ["circuit_id"],
        facts.hot("races", "circuit_id"),
        spread_by="driver_id",
    )
    return totals_with_circuit.join(archive["drivers"], "driver_id", "left").select(
        *DRIVER_CIRCUIT_KEY,
        "forename",
        "surname",
        "driver_ref",
        "circuit_name",
        "circuit_country",
        "laps_led",
    )


def build_full_history_table(
    facts: RaceFacts, led_races: int = RECENT_LED_RACES
) -> DataFrame:
    """Join each result to all-time circuit records, recent laps led and the season's DNF rate.

    Counts are null rather than 0 when there are no matching rows.
    """
    hot_drivers = facts.hot("results", "driver_id")
    hot_teams = facts.hot("results", "constructor_id")
    wins = facts.results.filter(F.col("position_order") == 1)
    best_laps = facts.car_laps.groupBy(*DRIVER_CIRCUIT_KEY).agg(
        F.min("best_lap_ms").alias("best_lap_ms")
    )
    driver_wins = wins.groupBy(*DRIVER_CIRCUIT_KEY).agg(
        F.count("*").alias("driver_wins_at_circuit")
    )
    team_wins = wins.groupBy(*TEAM_CIRCUIT_KEY).agg(
        F.count("*").alias("team_wins_at_circuit")
    )

    df = facts.results
    for lookup_df, join_key, hot_groups in (
        (_rolling_laps_led(facts, led_races), ENTRY_KEY, hot_drivers),
        (season_dnf_rate(facts.results), (*SEASON_KEY, "driver_id"), hot_drivers),
        (best_laps, DRIVER_CIRCUIT_KEY, hot_drivers),
        (driver_wins, DRIVER_CIRCUIT_KEY, hot_drivers),
        (team_wins, TEAM_CIRCUIT_KEY, hot_teams),
    ):
        df = lookup(df, lookup_df, join_key, hot_groups, spread_by="result_id")
    return df.select(
        "result_id",
        "race_id",
        "circuit_id",
        "race_year",
        "driver_id",
        "constructor_id",
        "grid",
        "position_order",
        "laps_led_last3",
        "best_lap_ms",
        "driver_wins_at_circuit",
        "team_wins_at_circuit",
        F.col("dnf_rate").alias("season_dnf_rate"),
    )


def _rolling_laps_led(facts: RaceFacts, races: int) -> DataFrame:
    """Compute a rolling sum of laps led over the races a driver led, ordered by race id and including the current race."""
    rolling_sum = WindowOrdering(("driver_id",), ("race_id",)).sum(
        "laps_led", trailing_rows(races)
    )
    leaders = filter_by_keys(facts.leaders, facts.archive["races"].select("race_id"))
    hot_drivers = facts.long_careers("lap_times", "driver_id")
    return add_history(leaders, {"laps_led_last3": rolling_sum}, hot_drivers).drop(
        "laps_led"
    )
