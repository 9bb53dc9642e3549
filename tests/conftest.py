"""Shared fixtures for the Spark session and the sample tables.

``TEST_DATA_DIR`` contains the directories sf0.001, sf0.01 and sf0.1. By default, queries are tested on the smallest
with edge-case rows added. If ``TEST_SAMPLE`` names a directory, that dataset is used unmodified instead.
"""

import os
from pathlib import Path

import pytest

from netloft import build_session
from tests.sample import SampleData


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(tmp_path_factory) -> SampleData:
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    if sample_name := os.environ.get("TEST_SAMPLE"):
        return SampleData(data_dir / sample_name)
    return SampleData.with_odd_rows(
        data_dir / "sf0.001", tmp_path_factory.mktemp("tables")
    )
