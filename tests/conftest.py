import os
from pathlib import Path

import pytest

from airloom.plans.workspace import Workspace
from airloom.session import build_session
from tests.builders import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The test data has timestamps in this time zone's spring DST gap, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Paris",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset, adding nulls, duplicates, 64-bit codes and timestamps that are not hour-aligned."""
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
