import importlib
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = importlib.import_module("paysift.session").build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("paysift-tests", cores="*", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"
