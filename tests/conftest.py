import os

import pytest

from fieldkit.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="fieldkit-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def tiny():
    """Folder of the smallest scale of the input tables."""
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def small():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{DATA_DIR}/odd"
