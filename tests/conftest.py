"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from salesmart.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="salesmart-test-warehouse-")
    session = build_session("local[4]", app_name="salesmart-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="salesmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="salesmart-test-")
