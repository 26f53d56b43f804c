"""Shared fixtures: one local Spark session per test run and the sample table folders.

The sample tables live in the folder named by the environment variable ``TEST_DATA_DIR``
(holding ``sf0.001``, ``sf0.01`` and ``sf0.1``); tests that read them are skipped when it is
unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopkpi.session import apply_recommended_conf


@pytest.fixture(scope="session")
def scratch_dir():
    """A new folder for this test run; it is left in place for inspection."""
    return tempfile.mkdtemp(prefix="shopkpi-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shopkpi-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch_dir, "warehouse"))
        .getOrCreate()
    )
    apply_recommended_conf(session)
    use_own_checkpoint_dir(session, os.path.join(scratch_dir, "checkpoints"))
    yield session
    session.stop()


def use_own_checkpoint_dir(session: SparkSession, folder: str) -> None:
    """Checkpoint into the test's own folder only when the session names no shared one."""
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(folder)


def _data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    folder = os.path.join(_data_dir(), "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no odd tables in {folder}")
    return folder


@pytest.fixture()
def fresh_dir(scratch_dir):
    """A new, empty folder under the run's scratch folder."""
    return tempfile.mkdtemp(dir=scratch_dir)
