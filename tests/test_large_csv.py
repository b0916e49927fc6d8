"""Test that reading a large CSV file in parallel returns the same rows as a single task. The test data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.session import changed_settings
from pitwall.sources.csv_files import read_csv_as_text, read_source_csv

SCHEMA = StructType().add("id", "string").add("note", "string")
FIELDS = [
    "",
    '""',
    "\\N",
    " é𝄞 ",
    '"a,b"',
    '"say ""so"""',
    '""""',
    "#",
    "\\",
    "note",
    '"' + '""x' * 20_000 + '"',
]
READERS = [read_csv_as_text, lambda spark, path: read_source_csv(spark, path, SCHEMA)]


def read_whole_and_split(spark, reader, path, text):
    """Assert that split and unsplit reads match, then return the rows and the split read's non-empty partition count."""
    path.write_bytes(text.encode())
    unsplit_rows = reader(spark, str(path)).collect()
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        split_rows = (
            reader(spark, str(path)).select("*", F.spark_partition_id()).collect()
        )
    assert sorted((row[:-1] for row in split_rows), key=repr) == sorted(
        map(tuple, unsplit_rows), key=repr
    )
    return unsplit_rows, len({row[-1] for row in split_rows})


@pytest.mark.parametrize("reader", READERS)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_single_line_records_is_split(spark, tmp_path, reader, line_end):
    lines = [
        "id,note",
        *(f"{n},{field}" for n, field in enumerate(FIELDS + FIELDS[:-1] * 400)),
        "",
        "id,note",
    ]
    rows, num_partitions = read_whole_and_split(
        spark, reader, tmp_path / "notes.csv", line_end.join(lines)
    )
    assert len(rows) == len(lines) - 2 and num_partitions > 3


@pytest.mark.parametrize(
    "record", ['1,"two\n2,lines"', '5","two\nlines"', '1,"two\rlines"']
)
def test_file_with_possible_multiline_record_is_not_split(spark, tmp_path, record):
    text = "\n".join(["id,note", *["0,plain"] * 3_000, record])
    assert (
        read_whole_and_split(spark, read_csv_as_text, tmp_path / "notes.csv", text)[1]
        == 1
    )


def test_whitespace_only_record_is_preserved(spark, tmp_path):
    text = "\n".join(["note", *["plain"] * 3_000, "  ", "last"])
    assert ("  ",) in read_whole_and_split(
        spark, read_csv_as_text, tmp_path / "notes.csv", text
    )[0]


def test_split_read_allows_duplicate_column_names_and_rejects_header_mismatch(
    spark, tmp_path
):
    for name, num_rows in (("small.csv", 2), ("large.csv", 9_000)):
        (tmp_path / name).write_text(
            "\n".join(["x,x", *(f"{n},{name}" for n in range(num_rows))])
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv_as_text(spark, str(tmp_path))
        assert df.columns == ["x0", "x1"] and df.distinct().count() == 9_002
        (tmp_path / "other.csv").write_text("x,y\n1,2")
        with pytest.raises(ValueError, match="different headers"):
            read_csv_as_text(spark, str(tmp_path))
