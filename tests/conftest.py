import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from jamwatch.session import local_session

    session = local_session(
        "jamwatch-tests", cores="4", shuffle_partitions=4, checkpoint_dir=str(tmp_path_factory.mktemp("ckpt"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
