import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from invoicelake.session import build_session

    session = build_session("local[4]", app_name="invoicelake-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(data_root(), "sf0.001")
