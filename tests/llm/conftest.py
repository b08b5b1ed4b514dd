import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parent))

import os

import pytest


@pytest.fixture(scope="session")
def data_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
