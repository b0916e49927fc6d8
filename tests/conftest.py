from __future__ import annotations

import pytest

from pitwall import build_session
from tests.messy_archive import generate_messy_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving time and a half-hour offset exposes code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Return an archive directory whose data is far dirtier and more skewed than real data."""
    return write_archive(
        spark, tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )
