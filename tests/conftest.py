import os

import pytest

from downfield.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("downfield-tests", cores="*", shuffle_partitions=8,
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
