"""Constructor tables: joined per car, cleaned, aggregated per season, and inner-joined across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.championship import TOP_POSITIONS
from pitwall.features.facts import SEASON_KEY, TEAM_ENTRY_KEY
from pitwall.functions.numeric import clip_upper, to_indicator
from pitwall.functions.text import parse_lap_seconds, number, parse_unsigned_int
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.operators.imputation import fill_nulls
from pitwall.operators.keyed import attach, left_join_one_to_many, lookup
from pitwall.operators.quantiles import compute_medians
from pitwall.sources.archive import Archive
from pitwall.sources.schemas import column_names

CAR_KEY = (*TEAM_ENTRY_KEY, "result_id")
TEAM_SEASON_KEY = (*SEASON_KEY, "constructor_id")
STAGES = ("q1", "q2", "q3")
STANDING_COLUMNS = ("standings_points", "standings_position", "season_wins")
TARGET = "target"

RACE_SCHEMA = """
    race_id bigint, constructor_id bigint, result_id bigint, series_id bigint, race_year int,
    race_round int, circuit_id bigint, race_month int, race_weekday int, race_points double,
    grid int, finish_position string, position_order int, points double, fastest_lap string,
    fastest_lap_seconds double, fastest_lap_speed string, standings_points double,
    standings_position int, season_wins int, nationality string, quali_position double,
    q1 double, q2 double, q3 double, sprint_grid double, sprint_position double,
    sprint_points double, target int"""

CLEAN_SCHEMA = """
    race_id bigint, constructor_id bigint, result_id bigint, series_id bigint, race_year int,
    race_round int, circuit_id bigint, race_month int, race_weekday int, race_points double,
    grid int, finish_position int, position_order int, points double, fastest_lap int,
    fastest_lap_seconds double, fastest_lap_speed double, standings_points double,
    standings_position int, season_wins int, nationality string, quali_position int,
    q1 double, q2 double, q3 double, sprint_grid int, sprint_position int,
    sprint_points double, target int"""

MATCHED_SCHEMA = """
    result_id bigint, qualify_id bigint, race_id bigint, constructor_id bigint, race_points double,
    standings_points double, standings_position int, season_wins int, quali_position int,
    q1 string, q2 string, q3 string, grid int, position_order int, points double, laps int,
    finish_time string, finish_ms string, fastest_lap string, fastest_lap_rank string,
    fastest_lap_time string, fastest_lap_speed string, constructor_ref string,
    constructor_name string, nationality string, race_year int, race_round int, circuit_id bigint,
    race_name string"""

UNKNOWN_NATIONALITY = "Unknown"

# Cleaning: constant fill values for nulls. Position 40 ranks behind any classified car.
CONSTANT_FILLS = {
    "constructor_id": -1,
    "result_id": -1,
    "finish_position": 40,
    "fastest_lap": 0,
    "standings_points": 0,
    "season_wins": 0,
    "nationality": UNKNOWN_NATIONALITY,
    "sprint_points": 0,
}
# Cleaning: columns imputed with the median. Integer columns are truncated after imputation.
INTEGER_MEDIAN_FILLS = (
    "grid",
    "position_order",
    "standings_position",
    "quali_position",
    "sprint_grid",
    "sprint_position",
)
MEDIAN_FILLS = (
    *INTEGER_MEDIAN_FILLS,
    "race_points",
    "points",
    "fastest_lap_seconds",
    "fastest_lap_speed",
    *STAGES,
)
# Cleaning: maximum plausible values. Anything higher is a data entry or timing error.
UPPER_BOUNDS = {
    "fastest_lap_seconds": 200,
    "fastest_lap_speed": 400,
    "standings_points": 500,
    "standings_position": 21,
    "season_wins": 25,
}

# Aggregate function applied to each cleaned column per team and season.
SEASON_AGGREGATIONS = {
    "race_points": F.sum,
    "grid": F.avg,
    "finish_position": F.avg,
    "position_order": F.avg,
    "points": F.sum,
    "fastest_lap": F.sum,
    "fastest_lap_seconds": F.avg,
    "fastest_lap_speed": F.avg,
    "standings_points": F.max,
    "standings_position": F.min,
    "season_wins": F.max,
    "quali_position": F.avg,
    "q1": F.avg,
    "q2": F.avg,
    "q3": F.avg,
    "sprint_grid": F.avg,
    "sprint_position": F.avg,
    "sprint_points": F.sum,
}


def build_race_table(archive: Archive) -> DataFrame:
    """Return one row per car for each team with non-null ``race_points``, labelled 1 for the winner.

    Races with no such teams and teams with no cars each keep one null-padded row. Qualifying and
    sprint columns are the team's averages for the race weekend.
    """
    cars = archive["results"].select(
        *CAR_KEY,
        "grid",
        "finish_position",
        "position_order",
        "points",
        "fastest_lap",
        parse_lap_seconds("fastest_lap_time").alias("fastest_lap_seconds"),
        "fastest_lap_speed",
    )
    qualifying = (
        archive["qualifying"]
        .groupBy(*TEAM_ENTRY_KEY)
        .agg(
            F.avg("quali_position").alias("quali_position"),
            *(F.avg(parse_lap_seconds(q)).alias(q) for q in STAGES),
        )
    )
    sprints = (
        archive["sprint_results"]
        .groupBy(*TEAM_ENTRY_KEY)
        .agg(
            F.avg("grid").alias("sprint_grid"),
            F.avg(number("finish_position")).alias("sprint_position"),
            F.avg("points").alias("sprint_points"),
        )
    )
    standings = archive["constructor_standings"].filter(
        F.col("race_points").isNotNull()
    )
    team_entries = attach(
        with_nationality(standings, archive), TEAM_ENTRY_KEY, [qualifying, sprints]
    )
    team_cars = left_join_one_to_many(
        team_entries,
        cars,
        TEAM_ENTRY_KEY,
        find_hot_groups(cars, TEAM_ENTRY_KEY),
        spread_by="result_id",
    )
    hot_races = find_hot_groups(cars, ["race_id"])
    derived_columns = {
        "race_month": F.month("race_date"),
        "race_weekday": F.weekday("race_date"),
        TARGET: to_indicator(number("finish_position") == 1),
    }
    joined = left_join_one_to_many(
        archive["races"], team_cars, ["race_id"], hot_races, spread_by="result_id"
    )
    return joined.withColumns(derived_columns).select(*column_names(RACE_SCHEMA))


def with_nationality(df: DataFrame, archive: Archive) -> DataFrame:
    """Add the constructor's ``nationality``, or null if it is missing from the constructors table."""
    join_key = ["constructor_id"]
    nationalities = archive["constructors"].select(*join_key, "nationality")
    return lookup(
        df, nationalities, join_key, find_hot_groups(df, join_key), spread_by="race_id"
    )


def clean_race_table(race_table: DataFrame) -> DataFrame:
    """Parse, impute and clip the output of :func:`build_race_table`. The input is scanned twice, so materialize it first.

    A mean position that overflows an int becomes null instead of failing the job.
    """
    parsed = race_table.withColumns(
        {
            "finish_position": parse_unsigned_int("finish_position"),
            "fastest_lap": parse_unsigned_int("fastest_lap"),
            "fastest_lap_speed": number("fastest_lap_speed"),
        }
    )
    return (
        fill_nulls(parsed, {**CONSTANT_FILLS, **compute_medians(parsed, MEDIAN_FILLS)})
        .withColumns(
            {name: F.col(name).try_cast("int") for name in INTEGER_MEDIAN_FILLS}
        )
        .withColumns(
            {
                name: clip_upper(F.col(name), upper_bound)
                for name, upper_bound in UPPER_BOUNDS.items()
            }
        )
    )


def season_table(clean: DataFrame) -> DataFrame:
    """Aggregate to one row per team and season, labelled 1 if the team reached the top three in that season's standings."""
    return (
        clean.groupBy(*TEAM_SEASON_KEY, "nationality")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in SEASON_AGGREGATIONS.items()
            )
        )
        .withColumn(TARGET, to_indicator(F.col("standings_position") <= TOP_POSITIONS))
    )


def build_matched_table(archive: Archive) -> DataFrame:
    """Join each result to every qualifying row for the same team and race, keeping only rows matched in all sources."""
    standings = archive["constructor_standings"].dropna(
        subset=["race_points", "standings_points"]
    )
    join_key = ["constructor_id"]
    team_entries = lookup(
        standings,
        archive["constructors"],
        join_key,
        find_hot_groups(standings, join_key),
        "race_id",
        "inner",
    )
    team_qualifying = team_entries.join(archive["races"], "race_id").join(
        archive["qualifying"], list(TEAM_ENTRY_KEY)
    )
    results = archive["results"]
    matched = lookup(
        results,
        team_qualifying,
        TEAM_ENTRY_KEY,
        find_hot_groups(results, TEAM_ENTRY_KEY),
        "result_id",
        "inner",
    )
    return matched.select(*column_names(MATCHED_SCHEMA))
