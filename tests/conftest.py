import os
from pathlib import Path

import pytest

from lockweave.session import RECOMMENDED_SETTINGS, get_session
from tests import odd_data
from tests.support import write_datasets

# Test inputs are tiny, so code generation and compilation would take longer than execution.
SMALL_INPUT_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    ),
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session(
        "lockweave-tests", SMALL_INPUT_SETTINGS, RECOMMENDED_SETTINGS | dir_settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("odd"), **odd_data.build_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))
