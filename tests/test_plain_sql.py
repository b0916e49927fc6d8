"""Check that every job with an exact result matches its reference SQL query."""

from functools import partial
from pathlib import Path

import pytest

import pitwall
from pitwall.cli import discover_jobs
from pitwall.plain_sql import render_sql
from pitwall.session import run_concurrently
from tests.support import assert_same_rows, data_dir, run_sql, force_skew_handling

JOBS = discover_jobs()
EXACT_JOBS = sorted(
    JOBS.keys() & {path.stem for path in Path(pitwall.__file__).parent.rglob("*.sql")}
)

# Together, these jobs cover every history window and every salted join.
SKEW_SENSITIVE_JOBS = [
    "circuit_prior_team_wins_by_car",
    "constructor_matched_table",
    "constructor_model_table",
    "constructor_value_counts",
    "driver_full_history_table",
    "driver_race_feature_table",
    "driver_rank_before_race",
    "driver_season_table",
    "lap_trailing_pace",
    "laps_led_by_track_recent",
    "session_laps_table",
    "team_standings_history",
]


def assert_agrees(spark, name, folder):
    assert_same_rows(JOBS[name](spark, folder), run_sql(render_sql(name), folder))


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_and_messy_data(spark, messy_dir, name):
    run_concurrently(
        spark, partial(assert_agrees, spark, name), [data_dir("sf0.001"), messy_dir]
    )


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_job_matches_sql_with_skew_handling(spark, messy_dir, name):
    with force_skew_handling(spark, 5):
        assert_agrees(spark, name, messy_dir)
