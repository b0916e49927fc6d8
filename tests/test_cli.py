import pytest

from pitwall import cli
from pitwall.plans.drivers.history import prior_grid_average
from tests.support import assert_same_rows


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *zip(cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage: pitwall" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "prior_grid_average",
            "--data-dir",
            messy_dir,
            "--races",
            "2",
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        prior_grid_average(spark, messy_dir, races=2),
    )
