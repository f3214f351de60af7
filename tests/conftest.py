import os
import tempfile

import pytest

from tessera.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        app_name="tessera-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": scratch + "/checkpoints",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")
