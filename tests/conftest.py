import os
from pathlib import Path

import pytest

from martflow.session import build_session
from martflow.sinks.warehouse import Warehouse
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose code that assumes UTC."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return str(
        write_tables(
            tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(1).tables()
        )
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse")
