"""Fixtures shared by all tests."""

from __future__ import annotations

from functools import partial

import pytest

from freshet import build_session
from freshet.sources.local import local_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with temporary checkpoint and warehouse directories."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Dates and hours must be computed in UTC regardless of the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return partial(local_rows, spark)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    originals = {}

    def override_settings(settings):
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in originals.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs spread across shuffle partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
