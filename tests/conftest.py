import os
import tempfile

import pytest

from tagtally.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given by TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return value


@pytest.fixture(scope="session")
def spark():
    # Hundreds of queries share one session: room for them, and no history of their plans.
    conf = {"spark.driver.memory": "4g", "spark.sql.ui.retainedExecutions": "10", "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50", "spark.ui.retainedTasks": "1000"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tagtally-tests-")
    session = build_session("local[4]", app_name="tagtally-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tagtally-test-")
