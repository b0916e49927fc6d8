import pytest

from pitwall.plans.training.championships import championship_forecast
from tests.support import data_dir, write_archive


def test_forecast_extrapolates_constant_scoring_rate_to_season_end(spark, tmp_path):
    def make_standing(race, competitor, points):
        return {
            "race_id": race,
            "driver_id": competitor,
            "constructor_id": competitor,
            "standings_points": points,
        }

    races = [
        {
            "race_id": 9 - n,
            "series_id": 1,
            "race_year": 2020 + n // 4,
            "race_round": n % 4,
        }
        for n in range(8)
    ]
    past_standings = [
        make_standing(9 - n, rate, rate * (n + 1.0))
        for n in range(4)
        for rate in (1, 3, 8)
    ]
    current_standings = [
        make_standing(*row)
        for row in [(5, 1, 2.0), (4, 1, 10.0), (5, 2, 6.0), (2, 3, 7.0), (99, 4, 1.0)]
    ]
    team_standings = [
        make_standing(4, 6, 5.0),
        make_standing(4, 5, 5.0),
        make_standing(3, 5, None),
    ]
    tables = {
        "races": races,
        "driver_standings": past_standings + current_standings,
        "constructor_standings": team_standings,
    }
    forecast_df = championship_forecast(
        spark, write_archive(spark, tmp_path, **tables)
    ).drop("series_id", "race_year")
    assert sorted(forecast_df.collect()) == [
        ("driver", 1, 4, 2, 2, 10, pytest.approx(20), 2),
        ("driver", 2, 5, 1, 3, 6, pytest.approx(24), 1),
        ("driver", 3, 2, 4, 0, 7, 7, 3),
        ("team", 5, 4, 2, 2, 5, 5, 1),
        ("team", 6, 4, 2, 2, 5, 5, 2),
    ]


def test_predicted_gains_correlate_with_current_scoring_rate(spark):
    forecast_pdf = championship_forecast(spark, data_dir("sf0.01")).toPandas()
    for _, group in forecast_pdf.groupby("championship"):
        gains = group.predicted_points - group.standings_points
        baseline_gains = group.standings_points * group.races_left / group.races_done
        assert (
            gains.min() >= 0
            and gains.corr(baseline_gains) > 0.8
            and 0.7 < gains.sum() / baseline_gains.sum() < 1.5
        )
