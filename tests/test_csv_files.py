"""Tests for reading and writing CSV files. The edge-case strings are synthetic."""

import random
from datetime import date, datetime, timezone

import pytest

from pitwall.plans.feeds.deliveries import load_csv_archive, read_csv_table
from pitwall.sources.archive import Archive
from pitwall.sources.csv_files import (
    MISSING_MARKER,
    MissingColumnsError,
    read_source_csv,
    save_csv,
    save_csv_by_year,
    write_csv,
)
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.schemas import CSV_TABLES
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def awkward(spark):
    rng = random.Random(3)
    fragments = [
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "𝄞",
        "N",
        "a",
        "'",
    ]
    texts = [None, "", "\\N", '""', "x" * 70_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(400)]
    timestamp = datetime(2024, 11, 3, 4, 0, 0, 123_456, tzinfo=timezone.utc)
    leap_day = date(2024, 2, 29)
    rows = [
        (text, index, rng.choice([None, 0.1 + 0.2]), leap_day, timestamp, text)
        for index, text in enumerate(texts)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "first string, id bigint, share double, day date, moment timestamp, last string",
    )


def nullify_missing_markers(df):
    return df.replace({"": None, MISSING_MARKER: None})


def test_save_csv_round_trip_is_lossless(awkward, tmp_path):
    assert_same_rows(save_csv(awkward, f"{tmp_path}/table"), awkward)


def test_read_source_csv_nullifies_only_empty_strings_and_missing_markers(
    spark, awkward, tmp_path
):
    write_csv(awkward, f"{tmp_path}/table", MISSING_MARKER)
    assert_same_rows(
        read_source_csv(spark, f"{tmp_path}/table", awkward.schema),
        nullify_missing_markers(awkward),
    )


def test_save_csv_by_year_overwrites_year_range_or_whole_table(spark, tmp_path):
    def save(rows, **options):
        df = create_small_dataframe(spark, rows, "race_year int, run string")
        return sorted(
            save_csv_by_year(df, f"{tmp_path}/table", "race_year", **options).collect()
        )

    save([(2023, "first"), (2024, "first")])
    assert save([(2024, "second")], first_year=2024) == [
        (2023, "first"),
        (2024, "second"),
    ]
    assert save([(2022, "early")], last_year=2023) == [
        (2022, "early"),
        (2024, "second"),
    ]
    assert save([(2025, "third")]) == [(2025, "third")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_are_resolved_by_header_name(spark, tmp_path, line_end):
    lines = ["surname,extra,driver_id", '"Day, Jr",x,7', "\\N,,8", ""]
    (tmp_path / "drivers.csv").write_bytes(line_end.join(lines).encode())
    drivers_df = read_csv_table(
        spark, str(tmp_path), "drivers", ["driver_id", "surname"]
    )
    assert drivers_df.dtypes == [("driver_id", "bigint"), ("surname", "string")]
    assert drivers_df.collect() == [(7, "Day, Jr"), (8, None)]


def test_read_fails_on_missing_column_malformed_value_or_unknown_table(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text("driver_id,surname\nseven,Day\n")
    with pytest.raises(MissingColumnsError, match="driver_ref, forename"):
        read_csv_table(spark, str(tmp_path), "drivers")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv_table(spark, str(tmp_path), "drivers", ["driver_id"]).collect()
    with pytest.raises(ValueError, match="Unknown table"):
        read_csv_table(spark, str(tmp_path), "marshals")


def test_load_csv_archive_is_idempotent_and_reports_column_stats(
    spark, messy_dir, tmp_path
):
    source = Archive(spark, messy_dir)
    loaded = Archive(spark, f"{tmp_path}/archive")
    for name in CSV_TABLES:
        write_csv(source[name], f"{tmp_path}/csv/{name}.csv", MISSING_MARKER)
    load_csv_archive(spark, f"{tmp_path}/csv", f"{tmp_path}/archive")
    report_df = load_csv_archive(spark, f"{tmp_path}/csv", f"{tmp_path}/archive")

    expected = []
    for name in CSV_TABLES:
        assert_same_rows(loaded[name], nullify_missing_markers(source[name]))
        columns = loaded[name].toArrow().to_pydict()
        expected += [
            (
                name,
                column,
                dtype,
                len(columns[column]),
                columns[column].count(None),
                len(set(columns[column]) - {None}),
            )
            for column, dtype in loaded[name].dtypes
        ]
    assert sorted(report_df.collect()) == sorted(expected)
