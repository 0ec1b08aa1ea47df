import os

import pytest

from panelkit.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8, app_name="panelkit-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def test_data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root):
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(test_data_root):
    return os.path.join(test_data_root, "sf0.001")
