"""Tests for column functions. The malformed strings are synthetic test data."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pitwall.functions import clock, json_values, numeric, status, text
from pitwall.sources.reports import create_small_dataframe


def check(spark, expression, cases, input_type="string"):
    result_df = create_small_dataframe(spark, zip(cases), f"value {input_type}").select(
        "value", expression.alias("result")
    )
    assert dict(zip(*result_df.toArrow().to_pydict().values())) == cases


def test_number_parsing(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "\\N",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1,5",
            "1\n",
            "\t1",
            "1 2",
            ".",
            "٣",
        ]
    )
    check(
        spark,
        text.number("value"),
        {"12": 12, " 12 ": 12, "1e3": 1000, "-.5": -0.5, "+2.": 2, **invalid_cases},
    )


def test_unsigned_int_parsing(spark):
    invalid_cases = dict.fromkeys([None, "", " 3 ", "2.0", "-1", "R", "1234567890"])
    check(
        spark,
        text.parse_unsigned_int("value"),
        {"1": 1, "007": 7, "999999999": 999_999_999, **invalid_cases},
    )


def test_lap_time_parsing(spark):
    invalid_cases = dict.fromkeys([None, "\\N", "25.6", "1:02:03", "a:b", ":5", "1:"])
    check(
        spark,
        text.parse_lap_seconds("value"),
        {"1:25.664": 85.664, " 0:00.000 ": 0, "1.5: 3": 93, **invalid_cases},
    )


def test_dnf_flag_definitions(spark):
    statuses = ["Finished", "FINISHED", "unfinished", "+1 Lap", "", None]
    check(
        spark,
        status.dnf_unless_finished("value"),
        dict(zip(statuses, [0, 0, 0, 1, 1, 1])),
    )
    check(
        spark, status.dnf_if_known("value"), dict(zip(statuses, [0, 1, 1, 1, 1, None]))
    )
    check(
        spark,
        status.dnf_if_unclassified("value"),
        {"3": 0, " 2.0": 0, "R": 1, "NaN": 1, None: 1},
    )


def test_clip_upper_preserves_null(spark):
    check(
        spark,
        numeric.clip_upper(F.col("value"), 200),
        {150: 150, 250: 200, None: None},
        "int",
    )


def test_mean_of_positive(spark):
    df = create_small_dataframe(
        spark, [(2.0, 4.0), (2.0, 0.0), (None, 3.0), (-1.0, None)], "a double, b double"
    )
    assert [
        mean for (mean,) in df.select(numeric.mean_of_positive("a", "b")).collect()
    ] == [3, 2, 3, None]


def test_offset_sign_applies_to_all_components(spark):
    cases = {
        "03:00:00": 10_800,
        "+05:45:30": 20_730,
        "-00:30:00": -1_800,
        "3:00:00": None,
        "03:00": None,
        None: None,
    }
    check(spark, clock.offset_seconds(F.col("value")), cases)


def test_clock_functions_ignore_session_time_zone(spark):
    timestamp = clock.parse_iso_timestamp(F.col("value"))
    check(
        spark,
        clock.utc_year(timestamp),
        {"2024-01-01T00:00:00Z": 2024, "2024-01-01T00:30:00+01:00": 2023},
    )
    local_times = {
        "2024-03-10T03:00:00.75+00:00": "2024-03-10 02:30:00",
        "1970-01-01T00:00:00.5Z": "1969-12-31 23:30:00",
        "2024-03-09T17:05+00:00": "2024-03-09 16:35:00",
        "2024-03-09T17:05Z": "2024-03-09 16:35:00",
        "2024-03-10T03:00:00": None,
        "2024-02-30T03:00:00Z": None,
    }
    check(spark, clock.format_local_time(timestamp, F.lit(-1_800)), local_times)


def test_accepts_only_well_formed_json_arrays_of_objects(spark):
    valid = ["[]", " [ ]\n", "[{}]", '[{"a": [1, {"b": null}], "_": 2}, {"a": "]"}]']
    invalid = [
        None,
        "",
        "null",
        "{}",
        '{"a": []}',
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{},]",
        "[null]",
        "[1]",
        "[[]]",
        '[{}, ""]',
    ]
    invalid += ["[{'a': 1}]", '[{"a": NaN}]', '""', "<html>"]
    invalid += [
        '[{"a":1}],"x":1',
        '[{"a":1}],"complete":true} junk',
        "[{}],[{}]",
        '[{}],[{"_":"0"}]] junk',
    ]
    check(
        spark,
        json_values.is_array_of_objects("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "bigint",
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                '"1"': None,
                "1.5": None,
            },
        ),
        ("int", {"-7": -7, "2147483648": None, "true": None, "null": None}),
        (
            "double",
            {
                "1": 1.0,
                "0.1": 0.1,
                "1e-3": 0.001,
                '"NaN"': None,
                '"1.5"': None,
                "false": None,
            },
        ),
        ("string", {'"\\u00e9"': "é", '""': "", "12": None, "[]": None}),
        ("boolean", {"false": False, "0": None, '"true"': None}),
        (
            "array<int>",
            {"[3, null, 1]": [3, None, 1], "[]": [], '[1, "x"]': None, "1": None},
        ),
        (
            "timestamp",
            {
                '"2024-01-02T04:00:00+01:00"': datetime(
                    2024, 1, 2, 3, tzinfo=timezone.utc
                ),
                "1700": None,
            },
        ),
    ],
)
def test_cast_variant_enforces_strict_types(spark, kind, cases):
    check(
        spark,
        json_values.cast_variant(F.parse_json("value"), DataType.fromDDL(kind)),
        cases,
    )
