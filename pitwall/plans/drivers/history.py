"""Standalone driver history features, with one row per race and driver.

Where a job accepts ``fill``, it is the default for rows with no history; ``None`` leaves them null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import (
    championship,
    circuit_records,
    driver_form,
    driver_race_table,
    season_state,
)
from pitwall.features.circuit_records import RECENT_YEARS
from pitwall.features.driver_form import FORM_RACES, PLACES_GAINED_RACES
from pitwall.features.driver_season_table import CIRCUIT_TOTALS
from pitwall.features.facts import ENTRY_KEY, RaceFacts
from pitwall.functions.status import FINISHED
from pitwall.operators.history import add_history

__all__ = [
    "circuit_history_before_year",
    "circuit_laps_led_prior_years",
    "circuit_points_prior_years",
    "circuit_prior_best_lap",
    "circuit_prior_driver_record",
    "driver_rank_before_race",
    "official_standings_features",
    "prior_dnf_rate",
    "prior_grid_average",
    "prior_laps_led",
    "prior_pit_stop_average",
    "prior_places_gained",
    "prior_points",
    "prior_qualifying_average",
    "race_completion_ratio",
    "season_form_carried",
    "standings_carried",
]


def prior_grid_average(
    spark: SparkSession, data_dir: str, races: int = FORM_RACES, min_races: int = 1
) -> DataFrame:
    """Return each driver's rolling mean starting position before each race."""
    return driver_form.compute_grid_form(
        RaceFacts.read(spark, data_dir), races, min_races
    )


def prior_laps_led(
    spark: SparkSession,
    data_dir: str,
    races: int = FORM_RACES,
    min_races: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Return each driver's rolling total of laps led before each race."""
    measures = {"prior_laps_led": driver_form.laps_led(races, min_races, fill)}
    return (
        RaceFacts.read(spark, data_dir)
        .entry_history(measures)
        .select(*ENTRY_KEY, *measures)
    )


def prior_points(
    spark: SparkSession,
    data_dir: str,
    races: int = FORM_RACES,
    min_races: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Return each driver's recent points before each race, as both the training feature and a simple rolling sum."""
    facts = RaceFacts.read(spark, data_dir)
    measures = {"prior_points_plain": driver_form.points(races, min_races, fill)}
    form = driver_form.compute_result_form(facts, races, fill=fill)
    history = add_history(form, measures, facts.long_careers("results", "driver_id"))
    return history.select(*ENTRY_KEY, "prior_points", *measures)


def prior_qualifying_average(
    spark: SparkSession, data_dir: str, races: int = FORM_RACES, min_races: int = 1
) -> DataFrame:
    """Return each driver's rolling mean qualifying position before each race."""
    return driver_form.qualifying_form(
        RaceFacts.read(spark, data_dir), races, min_races
    )


def prior_dnf_rate(
    spark: SparkSession,
    data_dir: str,
    races: int = FORM_RACES,
    min_races: int = 1,
    finished: str = FINISHED,
    fill: int | None = 0,
) -> DataFrame:
    """Return each driver's career-to-date and rolling DNF rates before each race."""
    form = driver_form.compute_result_form(
        RaceFacts.read(spark, data_dir), races, min_races, finished, fill
    )
    return form.select(
        *ENTRY_KEY,
        "prior_dnf_rate",
        F.col("recent_dnf_rate").alias(f"last{races}_dnf_rate"),
    )


def prior_pit_stop_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's mean pit stop count over all prior races."""
    history = RaceFacts.read(spark, data_dir).entry_history(
        {"prior_pit_stop_mean": driver_form.pit_stop_mean()}
    )
    return history.select(*ENTRY_KEY, "prior_pit_stop_mean")


def prior_places_gained(
    spark: SparkSession,
    data_dir: str,
    races: int = PLACES_GAINED_RACES,
    min_races: int = 1,
) -> DataFrame:
    """Return each driver's rolling mean of places gained from grid to finish before each race."""
    measures = {"prior_places_gained": driver_form.places_gained(races, min_races)}
    return (
        RaceFacts.read(spark, data_dir)
        .entry_history(measures)
        .select(*ENTRY_KEY, *measures)
    )


def race_completion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the race distance each driver completed. Only known after the race."""
    return driver_race_table.compute_completion_ratio(RaceFacts.read(spark, data_dir))


def driver_rank_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each race's starters by points scored earlier in the season."""
    return championship.compute_driver_ranks(RaceFacts.read(spark, data_dir))


def circuit_prior_best_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best lap from prior races at the same circuit."""
    return circuit_records.compute_prior_best_lap(RaceFacts.read(spark, data_dir))


def circuit_prior_driver_record(
    spark: SparkSession, data_dir: str, fill: int | None = 0
) -> DataFrame:
    """Count each driver's wins and starts in prior races at the same circuit."""
    measures = circuit_records.driver_circuit_measures(fill)
    return (
        RaceFacts.read(spark, data_dir)
        .entry_history(measures)
        .select(*ENTRY_KEY, "circuit_id", *measures)
    )


def circuit_laps_led_prior_years(
    spark: SparkSession,
    data_dir: str,
    years: int = RECENT_YEARS,
    min_years: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Sum each driver's laps led at a circuit over the previous ``years`` years with lap data there."""
    facts = RaceFacts.read(spark, data_dir)
    circuit_totals = circuit_records.with_recent_circuit_totals(
        facts.entries, facts.car_laps, facts, years, min_years, fill
    )
    return circuit_totals.select(*ENTRY_KEY, "circuit_laps_led_3y")


def circuit_points_prior_years(
    spark: SparkSession,
    data_dir: str,
    years: int = RECENT_YEARS,
    min_years: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Sum each driver's points at a circuit over the previous ``years`` years raced there."""
    facts = RaceFacts.read(spark, data_dir)
    circuit_totals = circuit_records.with_recent_circuit_totals(
        facts.entries, facts.results, facts, years, min_years, fill
    )
    return circuit_totals.select(*ENTRY_KEY, "circuit_points_3y")


def circuit_history_before_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total wins, starts, laps and laps led at a race's circuit over all prior years."""
    facts = RaceFacts.read(spark, data_dir)
    history = facts.results.unionByName(facts.car_laps, allowMissingColumns=True)
    return circuit_records.with_prior_year_totals(facts.entries, history, facts).select(
        *ENTRY_KEY, *CIRCUIT_TOTALS
    )


def official_standings_features(
    spark: SparkSession, data_dir: str, fill: int | None = 0
) -> DataFrame:
    """Return the driver's and team's previous official position and top-three count for each entry."""
    facts = RaceFacts.read(spark, data_dir)
    entries = championship.with_official_standing(
        facts.entries, facts, championship.DRIVERS, fill
    )
    return championship.with_official_standing(
        entries, facts, championship.TEAMS, fill
    ).select(
        *ENTRY_KEY,
        "constructor_id",
        "driver_top_three_standings",
        "team_top_three_standings",
        "driver_previous_standing",
        "team_previous_standing",
    )


def season_form_carried(
    spark: SparkSession, data_dir: str, races: int = FORM_RACES
) -> DataFrame:
    """Return each driver's post-race season form, carried forward to the season's next race."""
    return season_state.form_before_race(RaceFacts.read(spark, data_dir), races)


def standings_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official post-race driver standings, carried forward to the season's next race."""
    return season_state.standings_before_race(RaceFacts.read(spark, data_dir))
