"""Spark session fixtures for the test suite."""

import pytest

from sirenlake.session import start_local_session
from tests.support import LOW_LIMIT_SETTINGS, create_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving, to catch results that depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": 3,
        "spark.default.parallelism": 3,
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = start_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Provide a session with per-task limits low enough for a few dozen rows to exceed them."""
    return create_isolated_session(spark, LOW_LIMIT_SETTINGS)


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the default and low-limit sessions."""
    return request.getfixturevalue(request.param)
