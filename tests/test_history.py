import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from pitwall.operators.history import (
    LOWER_VALUES,
    WHOLE_GROUP,
    WindowOrdering,
    add_history,
    add_sliced_history,
    preceding_rows,
    preceding_rows_between,
    trailing_rows,
)
from pitwall.operators.hot_groups import HotGroups, find_hot_groups
from pitwall.sources.reports import create_small_dataframe
from tests.support import force_skew_handling, values

SCHEMA = "id int, team int, track int, day int, value double"
TEAM_TIMELINE = WindowOrdering(("team",), ("day", "id"))
TEAM_TRACK_TIMELINE = WindowOrdering(("team", "track"), ("day", "id"))
TEAM_TRACK_TIMELINE_DESC = WindowOrdering(
    ("team", "track"), ("day", "id"), descending=True
)
MEASURES = {
    "recent_mean": TEAM_TIMELINE.mean("value", preceding_rows(3)),
    "recent_sum": TEAM_TIMELINE.sum("value", trailing_rows(4)).at_least(3).or_else(-1),
    "distant_max": TEAM_TIMELINE.max("value", preceding_rows_between(20, 70)),
    "last": TEAM_TIMELINE.lag("value"),
    "career_mean": TEAM_TIMELINE.mean("value", preceding_rows()),
    "career_count": TEAM_TIMELINE.count("value", trailing_rows()),
    "career_low": TEAM_TIMELINE.min("value", preceding_rows()),
    "total": TEAM_TIMELINE.sum("value", WHOLE_GROUP),
    "high": TEAM_TIMELINE.max("value", WHOLE_GROUP),
    "number": TEAM_TIMELINE.rank(),
    "next_at_track": TEAM_TRACK_TIMELINE_DESC.lag("value"),
    "later_at_track": TEAM_TRACK_TIMELINE_DESC.sum("value", preceding_rows()),
    "recent_at_track": TEAM_TRACK_TIMELINE.sum("value", preceding_rows(2)),
    "best_at_track": TEAM_TRACK_TIMELINE.max("value", preceding_rows()),
    "value_rank": WindowOrdering(("team",), ("value",), descending=True).rank(),
    "lower_tracks": WindowOrdering(("team",), ("track",)).sum("value", LOWER_VALUES),
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    teams = (
        [1] * 200 + [None] * 60 + [2] * 35 + [rng.randint(3, 40) for _ in range(200)]
    )
    data = [
        (
            index,
            team,
            rng.randint(1, 12),
            rng.choice([None, *range(30)]),
            rng.choice([None, *map(float, range(9))]),
        )
        for index, team in enumerate(teams)
    ]
    return create_small_dataframe(spark, data, SCHEMA)


def compute_brute_force(records, row, measure):
    window, frame = measure.timeline, measure.span
    sign = -1 if window.descending else 1

    def sort_key(other):
        return [
            (other[name] is None, sign * (other[name] or 0)) for name in window.order
        ]

    partition = sorted(
        (
            other
            for other in records
            if all(other[name] == row[name] for name in window.key)
        ),
        key=sort_key,
    )
    if measure.statistic == "rank":
        return 1 + sum(sort_key(other) < sort_key(row) for other in partition)
    if frame.by_value:
        frame_rows = [other for other in partition if sort_key(other) < sort_key(row)]
    else:
        index = partition.index(row)
        start = 0 if frame.first is None else max(index + frame.first, 0)
        frame_rows = partition[
            start : None if frame.last is None else max(index + frame.last + 1, 0)
        ]
    non_null_values = [
        other[measure.column]
        for other in frame_rows
        if other[measure.column] is not None
    ]
    if measure.statistic == "count":
        return len(non_null_values)
    if len(non_null_values) < measure.min_values:
        return measure.default
    return {"sum": sum, "mean": fmean, "min": min, "max": max}[measure.statistic](
        non_null_values
    )


def assert_matches_brute_force(result_df, measures, row_count):
    records = result_df.toArrow().to_pylist()
    assert sorted(row["id"] for row in records) == list(range(row_count))
    for name, measure in measures.items():
        expected = [compute_brute_force(records, row, measure) for row in records]
        assert [row[name] for row in records] == pytest.approx(expected), name


def test_unsliced_groups_match_brute_force(rows):
    assert_matches_brute_force(add_history(rows, MEASURES), MEASURES, rows.count())


def test_hot_groups_match_brute_force_when_frames_exceed_slice_size(spark, rows):
    with force_skew_handling(spark, 30):
        assert len(find_hot_groups(rows, ["team"]).hashes) == 3
        result_df = add_history(rows, MEASURES)
        assert_matches_brute_force(result_df, MEASURES, rows.count())
    assert result_df.dtypes == add_history(rows, MEASURES).dtypes


@pytest.mark.parametrize("hot_rows", [30, 500_000])
def test_filtered_measures_ignore_unmarked_rows(spark, rows, hot_rows):
    base_measures = {
        name: MEASURES[name]
        for name in ("recent_sum", "career_mean", "recent_at_track")
    }
    filtered_measures = {
        name: measure.among("is_marked") for name, measure in base_measures.items()
    }
    unmarked_df = rows.withColumns(
        {"id": -1 - F.col("id"), "is_marked": F.when(F.col("track") > 6, False)}
    )
    combined_df = rows.withColumn("is_marked", F.lit(True)).unionByName(unmarked_df)
    with force_skew_handling(spark, hot_rows):
        result_df = add_history(
            combined_df, {**filtered_measures, "last": MEASURES["last"]}
        )
        assert_matches_brute_force(
            result_df.where("is_marked"), base_measures, rows.count()
        )
        assert result_df.where("is_marked IS NOT TRUE").select(
            *base_measures
        ).distinct().collect() == [(None, None, None)]


def test_unpartitioned_window_matches_brute_force(spark, rows):
    global_window = WindowOrdering((), ("day", "id"))
    measures = {
        "sum": global_window.sum("value", trailing_rows()),
        "last": global_window.lag("value"),
        "rank": global_window.rank(),
    }
    with force_skew_handling(spark, 30):
        assert_matches_brute_force(
            add_sliced_history(rows, measures), measures, rows.count()
        )


def test_hot_group_is_split_across_partitions(spark):
    df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("team")
    )
    with force_skew_handling(spark, 1_000):
        result_df = add_history(
            df,
            {
                "before": WindowOrdering(("team",), ("id",)).count(
                    "id", preceding_rows()
                )
            },
        )
        hot_group_pdf = (
            result_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .query("team == 0")
        )
    assert sorted(hot_group_pdf.before) == list(range(len(hot_group_pdf)))
    assert hot_group_pdf.task.value_counts().max() < 0.2 * len(hot_group_pdf)


def test_windows_with_common_partition_key_share_one_shuffle(rows, capsys):
    add_history(rows, MEASURES).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_nulls_count_toward_frame_and_groups_are_independent(spark):
    data = [
        (1, 1, 0, 1, 4.0),
        (2, 1, 0, 2, None),
        (3, 1, 0, 3, 6.0),
        (4, 1, 0, 4, 8.0),
        (5, 2, 0, 5, 1.0),
    ]
    result_df = add_history(
        create_small_dataframe(spark, data, SCHEMA),
        {"mean": TEAM_TIMELINE.mean("value", preceding_rows(2))},
    )
    assert values(result_df, "mean", "id") == [None, 4, 4, 6, None]


def test_invalid_window_specs_raise_value_error(rows):
    with pytest.raises(ValueError, match="rows back"):
        preceding_rows(0)
    with pytest.raises(ValueError, match="in common"):
        add_history(
            rows,
            {
                "a": TEAM_TIMELINE.rank(),
                "b": WindowOrdering(("track",), ("id",)).rank(),
            },
        )
    with pytest.raises(ValueError, match="cut across"):
        add_history(rows, {"a": TEAM_TIMELINE.rank()}, HotGroups(("track",)))
