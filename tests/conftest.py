import os

import pytest

from tests.helpers import local_session


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that queries are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
