import random

import numpy as np
import pytest

from pitwall.operators import quantiles
from pitwall.operators.imputation import fill_with_saved_medians, save_medians
from pitwall.operators.quantiles import (
    compute_group_medians,
    compute_medians,
    numeric_value_counts,
    quantiles_from_counts,
)
from pitwall.sources.reports import create_small_dataframe
from tests.support import force_skew_handling


@pytest.mark.parametrize("hot_rows", [20, 1_000_000])
def test_quantiles_match_numpy(spark, hot_rows):
    rng = random.Random(5)
    data = [
        (rng.gauss(0, 50), rng.choice([None, 3, 3, 3, rng.randint(-9, 9)]))
        for _ in range(502)
    ]
    probabilities = {
        "lowest": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    with force_skew_handling(spark, hot_rows):
        counts_df = numeric_value_counts(
            create_small_dataframe(spark, data, "spread double, tied int"),
            ["spread", "tied"],
        )
        actual = sorted(quantiles_from_counts(counts_df, probabilities).collect())
    for row, values in zip(actual, zip(*data), strict=True):
        assert row[1:] == pytest.approx(
            np.quantile(
                [x for x in values if x is not None], list(probabilities.values())
            )
        )


@pytest.mark.parametrize("guess", [(40, 60), (50, 60), (0, 10), (49, 49)])
def test_medians_are_exact_regardless_of_estimated_bounds(spark, monkeypatch, guess):
    monkeypatch.setattr(quantiles, "_likely_middles", lambda *_: {"id": guess})
    assert compute_medians(spark.range(100), ["id"]) == {"id": 49.5}


def test_median_is_exact_for_large_input(spark):
    squares_df = spark.range(3_000_000).selectExpr("id * id AS square")
    assert compute_medians(squares_df, ["square"]) == {
        "square": (1_499_999**2 + 1_500_000**2) / 2
    }


def test_medians_handle_small_groups_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, None), (1, 4, None), (2, 9, None), (3, None, None)],
        "race int, a int, b int",
    )
    assert compute_medians(df, ["a", "b"]) == {"a": 4, "b": None}
    assert sorted(compute_group_medians(df, ["a", "b"], ["race"]).collect()) == [
        (1, 2.5, None),
        (2, 9, None),
    ]


def test_scoring_data_is_imputed_with_saved_training_medians(spark, tmp_path):
    schema = "a int, b double"
    save_medians(
        create_small_dataframe(spark, [(1, None), (2, None)], schema),
        ["a", "b"],
        f"{tmp_path}/medians",
    )
    scoring_df = create_small_dataframe(spark, [(None, None), (90, 5.0)], schema)
    assert fill_with_saved_medians(scoring_df, f"{tmp_path}/medians").collect() == [
        (1.5, None),
        (90, 5),
    ]
