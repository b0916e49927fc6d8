"""Tests for the constructor tables and features against hand-computed expected values."""

import pytest

from pitwall.features import constructor_tables
from pitwall.features.constructor_tables import RACE_SCHEMA
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.schemas import column_names
from tests.support import create_archive

DEFAULT_ROW = {"constructor_id": 1, "series_id": 1, "race_year": 2020, "circuit_id": 1}


def table(spark, schema, **columns):
    """Create a DataFrame from column lists. race_id, race_round and result_id default to the 1-based row number."""
    num_rows = len(next(iter(columns.values())))
    default_ids = dict.fromkeys(
        ("race_id", "race_round", "result_id"), range(1, num_rows + 1)
    )
    data = (
        {name: [value] * num_rows for name, value in DEFAULT_ROW.items()}
        | default_ids
        | columns
    )
    return create_small_dataframe(
        spark,
        zip(*(data.get(name, [None] * num_rows) for name in column_names(schema))),
        schema,
    )


def assert_column_values(df, **expected):
    actual = df.orderBy("race_id", "result_id").toArrow().to_pydict()
    for name, expected_values in expected.items():
        assert actual[name] == pytest.approx(expected_values), name


def test_clean_race_table_parses_imputes_truncates_and_caps_in_order(spark):
    raw_df = table(
        spark,
        RACE_SCHEMA,
        constructor_id=[1, 2, None, 3],
        finish_position=["7", " 3", None, "1234567890"],
        fastest_lap=["12", "2.0", None, "007"],
        fastest_lap_speed=[" 2.1e2 ", "198,442", None, "900"],
        fastest_lap_seconds=[90.0, 250.0, None, 100.0],
        grid=[1, 4, None, None],
        standings_points=[1200.0, 10.0, None, 500.0],
        standings_position=[30, 20, None, 26],
        season_wins=[90, 1, None, 25],
        sprint_position=[1e12, -2.9, None, 3.9],
        nationality=["Oz", "", None, " oz"],
    )
    assert_column_values(
        constructor_tables.clean_race_table(raw_df),
        constructor_id=[1, 2, -1, 3],
        finish_position=[7, 40, 40, 40],
        fastest_lap=[12, 0, 0, 7],
        fastest_lap_speed=[210, 400, 400, 400],
        fastest_lap_seconds=[90, 200, 100, 100],
        grid=[1, 4, 2, 2],
        standings_points=[500, 10, 0, 500],
        standings_position=[21, 20, 21, 21],
        season_wins=[25, 1, 0, 25],
        sprint_position=[None, -2, 3, 3],
        nationality=["Oz", "", "Unknown", " oz"],
        q3=[None] * 4,
        sprint_points=[0] * 4,
    )


def test_matched_table_joins_results_to_qualifying_for_complete_weekends(spark):
    def make_row(team, **fields):
        return {"race_id": 1, "constructor_id": team, **fields}

    # Team 2 has null standings points, team 3 is missing from constructors and team 4 has no qualifying rows.
    archive = create_archive(
        spark,
        races=[{"race_id": 1}],
        constructors=[{"constructor_id": team} for team in (1, 2, 4)],
        constructor_standings=[
            make_row(n, race_points=1.0, standings_points=None if n == 2 else 1.0)
            for n in range(5)
        ],
        results=[make_row(team, result_id=n) for n, team in enumerate((1, 1, 2, 3, 4))],
        qualifying=[
            make_row(team, qualify_id=n) for n, team in enumerate((2, 3, 1, 1))
        ],
    )
    pairs_df = constructor_tables.build_matched_table(archive).select(
        "result_id", "qualify_id"
    )
    assert sorted(pairs_df.collect()) == [(0, 2), (0, 3), (1, 2), (1, 3)]
