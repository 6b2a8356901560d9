import os

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
