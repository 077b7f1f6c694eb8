import pytest

from flagfall.session import build_session, session_settings
from flagfall.sources.workspace import work_scope
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    """Create the shared SparkSession. Its non-UTC time zone must not affect any result."""
    spark = build_session(
        "flagfall-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with work_scope(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
