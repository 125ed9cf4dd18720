"""Local Spark session fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from roadpulse.session import build_session, configure
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "roadpulse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone. This zone has a DST transition on 9 March 2025.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_spark(spark) -> SparkSession:
    """Return a session that uses the large-data code paths even for small inputs."""
    session = configure(spark.newSession())
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session
