"""The test data folders below ``TEST_DATA_DIR``."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
