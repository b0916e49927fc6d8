"""Human-readable reports on driver careers and laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import career_totals, championship, lap_pace
from pitwall.features.circuit_records import RECENT_YEARS
from pitwall.features.facts import RaceFacts
from pitwall.sources.archive import Archive

__all__ = [
    "driver_career_dnf_fraction",
    "driver_circuit_grid_average",
    "driver_circuit_pit_stop_average",
    "driver_season_dnf_rate",
    "driver_standings_history",
    "lap_trailing_pace",
    "laps_led_by_track_recent",
]


def driver_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver standings by race, with names, previous rank and career top-three count."""
    return championship.build_standings_history(
        RaceFacts.read(spark, data_dir), championship.DRIVERS
    )


def laps_led_by_track_recent(
    spark: SparkSession, data_dir: str, years: int = RECENT_YEARS
) -> DataFrame:
    """Return laps led per circuit and driver in the latest years with lap data, descending within each circuit."""
    report = career_totals.aggregate_recent_laps_led_by_circuit(
        RaceFacts.read(spark, data_dir), years
    )
    return report.orderBy(
        F.asc_nulls_last("circuit_name"), F.desc("laps_led"), "circuit_id", "driver_id"
    )


def driver_circuit_grid_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's all-time mean starting position at each circuit."""
    return career_totals.aggregate_grid_by_circuit(RaceFacts.read(spark, data_dir))


def driver_circuit_pit_stop_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's all-time mean number of pit stops per race at each circuit."""
    return career_totals.aggregate_pit_stops_by_circuit(RaceFacts.read(spark, data_dir))


def driver_career_dnf_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career did-not-finish (DNF) rate."""
    return career_totals.dnf_fraction(Archive(spark, data_dir)["results"])


def driver_season_dnf_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each driver's results in each season that were DNFs."""
    return career_totals.season_dnf_rate(RaceFacts.read(spark, data_dir).results)


def lap_trailing_pace(
    spark: SparkSession, data_dir: str, laps: int = lap_pace.PACE_LAPS
) -> DataFrame:
    """Return the rolling sum, mean and minimum of each car's lap times at every lap."""
    return lap_pace.compute_rolling_pace(Archive(spark, data_dir)["lap_times"], laps)
