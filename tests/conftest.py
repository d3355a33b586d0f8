import os

import pytest

from rowtrail.operators.ordered import SLICE_ROWS_SETTING
from rowtrail.session import build_session, session_settings
from tests.support.odd_tables import write_edge_case_tables
from tests.support.topics import FakeTopic


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(data_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_folder, folder)
    return folder


@pytest.fixture
def small_slices(spark):
    """Treat keys with a few dozen rows as skewed, so that small inputs exercise the hot-key plan."""
    with session_settings(spark, {SLICE_ROWS_SETTING: "12"}):
        yield


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path)
