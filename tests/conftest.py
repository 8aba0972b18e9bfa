import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.skew import ROWS_PER_TASK_CONF
from ledgerlake.session import build_local_session, create_report_df
from ledgerlake.tables.table import Table
from tests.awkward_data import generate_edge_case_rows, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4, 2]",
        # Low enough to trigger hot key detection on small test tables.
        ROWS_PER_TASK_CONF: "100",
        # Tests look up stage metrics, and Spark evicts even recent stages beyond this limit.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_report_df(spark, rows, schema)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}/", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})
