import os
import tempfile

import pytest

from gradebook.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="gradebook-test-")
    session = build_session(app="gradebook-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoint,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
