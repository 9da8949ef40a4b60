import os
from pathlib import Path

import pytest

from sparksieve.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("sparksieve-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return Tables(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
