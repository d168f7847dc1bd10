import os
from pathlib import Path

import pytest

from flagfall.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing JIT compiler, which would only compete for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case input datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_folder(tmp_path_factory):
    """Return a factory that writes the given rows as input tables; unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
