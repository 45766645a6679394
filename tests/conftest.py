import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from rinkspark.session import build_session
    return build_session("local[4]", shuffle_partitions=8, app_name="rinkspark-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
