"""End-to-end job tests on a small archive, with hand-computed expected results."""

from datetime import date

import pytest

from pitwall.plans.drivers.history import (
    circuit_history_before_year,
    official_standings_features,
)
from pitwall.plans.quality.checks import join_coverage_audit
from pitwall.plans.training.preparation import (
    nationality_one_hot,
    scoring_level_alignment,
)
from pitwall.sources.schemas import TABLES
from tests.support import write_archive

# Race 9 is missing from the races table, and constructor 4 from the constructors table.
EXAMPLE_TABLES = {
    "races": (
        "race_id series_id race_year race_round race_date circuit_id",
        (3, 1, 2020, 1, date(2020, 3, 1), 1),
        (2, 1, 2020, 2, date(2020, 4, 1), 1),
        (1, 1, 2021, 1, date(2021, 3, 1), 1),
    ),
    "results": (
        "result_id race_id driver_id constructor_id finish_position",
        (1, 3, 1, 1, "1"),
        (2, 2, 1, 1, "1"),
        (3, 2, 1, 2, " 1"),
        (4, 1, 1, 1, "5"),
        (5, 1, 2, 3, "1"),
        (6, 9, 1, 4, "1"),
    ),
    "lap_times": (
        "race_id driver_id lap lap_position",
        (3, 1, 1, 1),
        (3, 1, 1, 1),
        (2, 1, 1, 2),
        (2, 2, 1, 1),
    ),
    "driver_standings": (
        "race_id driver_id standings_points standings_position",
        (3, 1, 9.0, 2),
        (2, 1, 9.0, 4),
        (1, 1, 0.0, 1),
        (2, 2, 9.0, 1),
    ),
    "constructor_standings": (
        "race_id constructor_id standings_points standings_position",
        (3, 1, None, 1),
        (2, 1, 9.0, 3),
        (1, 1, 0.0, 7),
    ),
    "constructors": (
        "constructor_id nationality",
        (1, "oz"),
        (2, None),
        (3, "Oz"),
        (5, "Unused"),
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(header.split(), row)) for row in rows]
        for name, (header, *rows) in EXAMPLE_TABLES.items()
    }
    return write_archive(
        spark, tmp_path_factory.mktemp("worked"), **dict.fromkeys(TABLES, []) | tables
    )


def test_official_standings_features_use_prior_career_and_season_races(spark, folder):
    assert sorted(official_standings_features(spark, folder).collect()) == [
        (1, 1, 1, 1, 1, 0, 0),
        (1, 2, 3, 0, 0, 0, 0),
        (2, 1, 1, 1, 0, 2, 0),
        (3, 1, 1, 0, 0, 0, 0),
    ]
    unfilled_df = official_standings_features(spark, folder, fill=None).filter(
        "race_id = 2"
    )
    assert unfilled_df.collect() == [(2, 1, 1, 1, None, 2, None)]


def test_circuit_history_counts_prior_years_after_driver_first_start(spark, folder):
    assert sorted(circuit_history_before_year(spark, folder).collect()) == [
        (1, 1, 2, 3, 3, 2),
        (1, 2, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
        (3, 1, 0, 0, 0, 0),
    ]


def test_join_coverage(spark, folder):
    audit = {
        table: tuple(counts)
        for table, *counts in join_coverage_audit(spark, folder).collect()
    }
    assert audit["races"] == (3, 0, 0, 1, 6) and audit["constructors"] == (
        4,
        0,
        1,
        1,
        6,
    )
    assert audit["results"] == (5, 1, 0, 0, 8) and audit["lap_times"] == (3, 1, 1, 3, 7)
    assert audit["constructor_standings"] == (3, 0, 0, 3, 6) and audit["drivers"] == (
        0,
        0,
        0,
        6,
        6,
    )


def test_one_hot_drops_first_level_in_code_point_order(spark, folder):
    assert sorted(
        nationality_one_hot(spark, folder).filter("result_id > 2").collect()
    ) == [
        (3, "Unknown", "nationality_Unknown", [1, 0]),
        (4, "oz", "nationality_oz", [0, 1]),
        (5, "Oz", None, [0, 0]),
        (6, "Unknown", "nationality_Unknown", [1, 0]),
    ]


def test_latest_year_is_encoded_with_levels_from_prior_years(spark, folder):
    encoded_df = scoring_level_alignment(spark, folder)
    assert sorted(encoded_df.collect()) == [
        (4, "oz", False, [0, 1]),
        (5, "Oz", True, [0, 0]),
    ]
