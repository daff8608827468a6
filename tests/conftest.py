import os
import time
import tempfile

import pytest

# Collected timestamps are rendered in the process zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

from barflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="barflow-test-")
    s = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.barflow.warehouse.dir": f"{work}/warehouse",
               "spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/spark-warehouse",
               "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barflow-run-")
