import os
import tempfile
import time

import pytest

from lakecurate.schema import CDC_SCHEMA, CUSTOMER_SCHEMA
from lakecurate.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "lakecurate-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture
def customers(spark):
    def make(rows):
        return spark.createDataFrame(rows, CUSTOMER_SCHEMA)

    return make


@pytest.fixture
def change_log(spark):
    def make(rows):
        return spark.createDataFrame(rows, CDC_SCHEMA)

    return make
