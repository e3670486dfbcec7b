import os
from contextlib import contextmanager

import pytest

from recordsync.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession. Its time zone observes daylight saving, which must not affect any result."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Run the test against both the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def nothing_is_small(setting):
    """Force the large-table code paths: no broadcasts, salted joins, one step per pass."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
