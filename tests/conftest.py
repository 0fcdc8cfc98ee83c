import os
import tempfile

import pytest

from chanlake.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chanlake-tests-")
    session = build_session("local[4]", app_name="chanlake-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return tables_root()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="chanlake-case-")
