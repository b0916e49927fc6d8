"""The edge-case CSV fields in this module are synthetic test data."""

import csv

import numpy as np
import pytest

from pitwall.plans.feeds.deliveries import profile_csv, profile_csv_folder
from pitwall.plans.quality.checks import stray_value_report
from pitwall.sources.undeclared_csv import read_csv_with_inferred_schema
from tests.support import assert_same_rows

# Column name -> (three raw fields, expected type, expected parsed values).
COLUMN_CASES = {
    "whole": (["+7", " -08 ", "\\N"], "bigint", [7, -8, None]),
    "limits": (
        [str(2**63 - 1), str(-(2**63)), ""],
        "bigint",
        [2**63 - 1, -(2**63), None],
    ),
    "too large": (["1", "NaN", str(2**63)], "double", [1, None, 2.0**63]),
    "decimal.point": (["1", "n/a", "2.0"], "double", [1, None, 2]),
    "numerals": ([".5", "3.", " -2.1e2 "], "double", [0.5, 3, -210]),
    "mixed": ([" 3 ", "\\N", "R"], "string", [" 3 ", None, "R"]),
    "overflow": (["1", "2", "1e999"], "string", ["1", "2", "1e999"]),
    "infinity": (["1", "2", "Infinity"], "string", ["1", "2", "Infinity"]),
    "suffix": (["1", "2", "3d"], "string", ["1", "2", "3d"]),
    "other `digits`": (["1", "2", "٣"], "string", ["1", "2", "٣"]),
    "line break": (["1", "2", "3\n"], "string", ["1", "2", "3\n"]),
    "nearly missing": ([" ", "nan", " \\N"], "string", [" ", "nan", " \\N"]),
    "dates": (
        ["2024-03-01", 'a,"b"', "true"],
        "string",
        ["2024-03-01", 'a,"b"', "true"],
    ),
    "nothing": (["", "\\N", "NaN"], "double", [None, None, None]),
}


def write(path, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def test_schema_inference_uses_all_fields_of_all_files(spark, tmp_path):
    fields, types, expected = zip(*COLUMN_CASES.values())
    for index, row in enumerate(zip(*fields)):
        write(tmp_path / f"{index}.csv", COLUMN_CASES, row)
    df = read_csv_with_inferred_schema(spark, str(tmp_path))
    assert df.dtypes == list(zip(COLUMN_CASES, types))
    assert set(map(tuple, df.collect())) == set(zip(*expected))


def test_tables_are_stored_and_profiled_regardless_of_file_layout(spark, tmp_path):
    header = ["lap.ms", "note", "void"]
    rows = [[3, "a", ""], [3, "a", "n/a"], [10, "A", ""], ["\\N", "", ""], [4, "", ""]]
    write(tmp_path / "in" / "laps.csv", header, *rows)
    write(tmp_path / "in" / "names.csv", ["name"], ["x"], ["y"])
    write(tmp_path / "in" / "empty.csv", ["id"])
    profile_df = profile_csv_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    null_stats = (None,) * 7
    expected_stddev = pytest.approx(np.std([3, 3, 10, 4], ddof=1))
    assert sorted(profile_df.collect()) == [
        ("empty", "id", "double", 0, 0, 0, 0, 0, *null_stats),
        (
            "laps",
            "lap.ms",
            "bigint",
            5,
            5,
            1,
            1,
            3,
            5,
            expected_stddev,
            3,
            3,
            3.5,
            5.5,
            10,
        ),
        ("laps", "note", "string", 5, 5, 1, 2, 2, *null_stats),
        ("laps", "void", "double", 5, 5, 1, 5, 0, *null_stats),
        ("names", "name", "string", 2, 0, 0, 0, 2, *null_stats),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/laps.parquet").dtypes == list(
        zip(header, ["bigint", "string", "double"])
    )

    write(tmp_path / "laps.csv" / "b.csv", header, *rows[:1])
    write(tmp_path / "laps.csv" / "a.csv", header, *rows[:0:-1])
    assert_same_rows(
        profile_csv(spark, f"{tmp_path}/laps.csv", str(tmp_path)),
        profile_df.filter("table_name = 'laps'"),
    )


@pytest.mark.parametrize(
    ("header", "names"), [("abc", list("abc")), (["", "x", "X"], ["_c0", "x1", "X2"])]
)
def test_accepts_any_header_if_consistent_across_files(spark, tmp_path, header, names):
    for filename in ("1.csv", "2.csv"):
        write(tmp_path / filename, header, [1, 2.5, "z"])
    df = read_csv_with_inferred_schema(spark, str(tmp_path))
    assert (df.columns, df.collect()) == (names, [(1, 2.5, "z")] * 2)
    write(tmp_path / "3.csv", header[::-1], ["z", 2.5, 1])
    with pytest.raises(Exception, match="header"):
        read_csv_with_inferred_schema(spark, str(tmp_path))


def test_treating_reported_non_numeric_values_as_null_yields_reported_types(
    spark, tmp_path
):
    columns = {
        "place": "1 2 R 4 R \\N",
        "km/h.top": "198.4 201 2e2 - 7 9",
        "name": "a b c d 1 2",
        "lap": "1 2 3 4 5 6",
    }
    path = write(
        tmp_path / "cars.csv", columns, *zip(*map(str.split, columns.values()))
    )
    profile_csv(spark, path, str(tmp_path))
    report = stray_value_report(spark, str(tmp_path), ["cars"]).collect()
    assert sorted(report) == [
        ("cars", "km/h.top", "-", 1, 5 / 6, "double"),
        ("cars", "place", "R", 2, 0.6, "bigint"),
    ]
    retyped_df = read_csv_with_inferred_schema(
        spark, path, ["\\N", *(row.value_text for row in report)]
    )
    assert {(row.column_name, row.type_without) for row in report} < set(
        retyped_df.dtypes
    )
