import os
import tempfile

import pytest

from tessella.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="tessella-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessella-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="tessella-test-out-")
