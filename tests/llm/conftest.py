import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory of the corpus tables used to test the built-in queries."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SAMPLE", "sf0.01"))
    )
