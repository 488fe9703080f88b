import pytest

from tests.conftest import get_test_data_dir


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_test_data_dir() / "sf0.001")
