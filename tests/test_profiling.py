import math

import numpy as np
import pytest

from pitwall.operators import profiling
from pitwall.plain_sql import render_sql
from pitwall.plans.quality.checks import lap_time_median_fill_approx
from pitwall.plans.quality.profiles import (
    constructor_histograms,
    distinct_counts_approx,
    lap_time_quartiles_approx,
)
from pitwall.sources.reports import create_small_dataframe
from tests.support import data_dir, run_sql, write_archive

SCHEMA = "whole bigint, fraction double, text string, nothing int"
ROWS = [
    (10, 0.0, "a", None),
    (10, 0.0, "a", None),
    (9, -0.0, "a", None),
    (None, math.inf, "a", None),
]


def test_column_profile(spark):
    assert sorted(
        profiling.profile_columns(create_small_dataframe(spark, ROWS, SCHEMA)).collect()
    ) == [
        ("fraction", "double", 4, 0, 2, False, None),
        ("nothing", "int", 4, 4, 0, False, None),
        ("text", "string", 4, 0, 1, True, "a"),
        ("whole", "bigint", 4, 1, 2, False, "9|10"),
    ]


def test_data_quality_metrics(spark):
    df = create_small_dataframe(spark, ROWS, SCHEMA).drop("nothing")
    assert profiling.health(df).collect() == [(4, 3, 1, 1, 1, 1)]
    assert profiling.rows_with_nulls(df).collect() == [(None, math.inf, "a")]


def test_profiling_handles_empty_table(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert profiling.health(empty_df).collect() == [(0, 4, 0, 0, 0, 0)]
    assert [row[2:] for row in profiling.profile_columns(empty_df).collect()] == [
        (0, 0, 0, False, None)
    ] * 4
    assert [
        row[1:] for row in profiling.approximate_column_counts(empty_df).collect()
    ] == [(0, 0, 0)] * 4
    assert profiling.numeric_summary(empty_df, ["whole"]).collect() == [
        ("whole", 0, *[None] * 7, 0)
    ]
    assert profiling.histograms(empty_df, ["whole"]).isEmpty()


def test_histogram_bins_are_exact_at_any_magnitude(spark):
    df = create_small_dataframe(
        spark,
        [(value, 7) for value in (-(2**62), -1, 0, 2**62)],
        "wide bigint, same int",
    )
    counts = (
        profiling.histograms(df, ["wide", "same"], bins=2)
        .orderBy("measure", "bin_index")
        .collect()
    )
    assert [row.row_count for row in counts] == [4, 0, 2, 2]


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir("sf0.01")


def test_constructor_histograms_match_numpy_for_every_measure(spark, folder):
    constructor_pdf = run_sql(render_sql("constructor_race_table"), folder).to_pandas()
    histograms = (
        constructor_histograms(spark, folder)
        .orderBy("bin_index")
        .toPandas()
        .groupby("measure")
    )
    assert len(histograms) == 20
    for name, bins in histograms:
        values = constructor_pdf[name].dropna()
        edges = [*bins.lower_edge, bins.upper_edge.max()]
        assert edges == pytest.approx(np.linspace(values.min(), values.max(), 21))
        assert list(bins.row_count) == list(np.histogram(values, edges)[0])


def assert_near_quantile(value, lap_times, probability):
    assert value in lap_times
    assert np.sum(lap_times < value) <= (probability + 0.001) * len(lap_times) + 1
    assert np.sum(lap_times <= value) >= (probability - 0.001) * len(lap_times) - 1


def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, folder
):
    query = "SELECT circuit_id, lap_ms FROM lap_times JOIN races USING (race_id) WHERE lap_ms IS NOT NULL"
    lap_times_by_circuit = dict(
        list(run_sql(query, folder).to_pandas().groupby("circuit_id").lap_ms)
    )
    report = lap_time_quartiles_approx(spark, folder).collect()
    assert sorted(row.circuit_id for row in report) == sorted(lap_times_by_circuit)
    for circuit_id, lap_count, q1, median, q3, outlier_count in report:
        lap_times = lap_times_by_circuit[circuit_id].to_numpy()
        iqr_margin = 1.5 * (q3 - q1)
        for value, probability in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_quantile(value, lap_times, probability)
        assert (lap_count, outlier_count) == (
            len(lap_times),
            np.sum((lap_times < q1 - iqr_margin) | (lap_times > q3 + iqr_margin)),
        )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    report = distinct_counts_approx(spark, folder).collect()
    assert len(report) == 41
    for table, column, row_count, null_count, approx_distinct in report:
        values = run_sql(f"SELECT {column} FROM {table}", folder)[column]
        exact_distinct = len(values.drop_null().unique())
        assert (row_count, null_count) == (len(values), values.null_count)
        assert abs(approx_distinct - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_null_lap_times_are_imputed_with_global_approx_median(spark, folder):
    laps_pdf = run_sql(
        "SELECT * FROM lap_times ORDER BY race_id, driver_id, lap", folder
    ).to_pandas()
    imputed_pdf = (
        lap_time_median_fill_approx(spark, folder)
        .orderBy("race_id", "driver_id", "lap")
        .toPandas()
    )
    assert list(imputed_pdf.was_filled) == list(laps_pdf.lap_ms.isna())
    assert list(imputed_pdf.clean_ms[~imputed_pdf.was_filled]) == list(
        laps_pdf.lap_ms.dropna().clip(upper=200_000)
    )
    (fill_value,) = imputed_pdf.clean_ms[imputed_pdf.was_filled].unique()
    assert_near_quantile(fill_value, laps_pdf.lap_ms.dropna().to_numpy(), 0.5)


def test_imputation_returns_null_when_all_lap_times_are_null(spark, tmp_path):
    archive_dir = write_archive(
        spark, tmp_path, lap_times=[{"race_id": 1, "driver_id": 2, "lap": 3}]
    )
    assert lap_time_median_fill_approx(spark, archive_dir).collect() == [
        (1, 2, 3, True, None)
    ]


@pytest.mark.parametrize(("most_hashes", "compared_rows"), [(100, 7), (0, 1_007)])
def test_duplicate_detection_prefilters_rows_by_hash(
    spark, monkeypatch, most_hashes, compared_rows
):
    # Hashing ignores nulls, so the last two rows collide even though they are not duplicates.
    data = (
        [(n, 10**9 + n % 7) for n in range(1_000)]
        + [(-1, 10**9)] * 3
        + [(None, None)] * 2
    )
    df = create_small_dataframe(
        spark, [*data, (None, 10**9), (10**9, None)], "a bigint, b bigint"
    ).selectExpr("*", "0.1D AS c")
    compared_counts = []
    original_health = profiling.health
    monkeypatch.setattr(profiling, "MAX_REPEATED_HASHES", most_hashes)
    monkeypatch.setattr(
        profiling,
        "health",
        lambda rows: compared_counts.append(rows.count()) or original_health(rows),
    )
    report = profiling.describe(df).collect()
    pdf = df.toPandas()
    assert (
        compared_counts == [compared_rows]
        and [row[2:5] for row in report] == [(1_007, 4, 3)] * 3
    )
    for row in report:
        assert row[7:] == pytest.approx(
            tuple(pdf[row.column_name].describe()[1:]), rel=1e-9
        )
