import os
import tempfile

import pytest

from payerlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="payerlens-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="payerlens-test-ckpt-")
        session.sparkContext.setCheckpointDir(ckpt)
    out = tempfile.mkdtemp(prefix="payerlens-test-out-")
    session.conf.set("spark.payerlens.output.dir", out)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
