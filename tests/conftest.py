import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from venuelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Fail any job whose plan contains an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Avoid the 40 ms that TCP delayed ACKs add to every Python task.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("venuelens-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(tables) -> str:
    return str(tables / "sf0.001")


@pytest.fixture(scope="session")
def medium(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties and malformed records, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
