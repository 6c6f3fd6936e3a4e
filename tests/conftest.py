import os
import tempfile

import pytest

from linkrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="linkrank-tests-")
    s = build_session("local[4]", "linkrank-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="linkrank-out-")
