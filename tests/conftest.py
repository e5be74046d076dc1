import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_market import write_edge_case_market, write_market_tables
from tests.builders import collect_sorted_rows
from tickloom.operators.scan import SKEW_THRESHOLD_BYTES, SLICE_SECONDS
from tickloom.session import ONE_TASK_BYTES, get_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with an unusual UTC offset and short time slices, so that any dependence on
    # either setting produces a wrong result.
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ui.retainedExecutions": "10",
        SLICE_SECONDS: "45",
    }
    session = get_session("tickloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_market() -> str:
    """Return the directory containing three hours of recorded market data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the directory of a small dataset with ties, extreme values and malformed rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def guarded(spark: SparkSession) -> SparkSession:
    """Return a session that treats every input as large: skew handling on, single-task mode off."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_BYTES, -1)
    session.conf.set(ONE_TASK_BYTES, -1)
    return session


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a query on given tables and collects the named columns, sorted."""

    def run_query(query: Callable, columns: str, **tables: list[tuple]) -> list[tuple]:
        write_market_tables(tmp_path, **tables)
        return collect_sorted_rows(query(spark, str(tmp_path)), *columns.split())

    return run_query
