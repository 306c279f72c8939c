"""Shared test fixtures."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark.sql import DataFrameWriter, SparkSession

from shelfwatch.session import build_session
from shelfwatch.sources import store
from shelfwatch.sources.filesystem import FileSystem

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def start_new_run() -> Callable[[], None]:
    """Return a function that clears the store's record of written paths to simulate a new process."""
    return store._own_paths.clear


@pytest.fixture
def saved_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each saved DataFrame, keyed by output path."""
    original_save, plans = DataFrameWriter.save, {}

    def save(self, path, **options):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        original_save(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save)
    return plans


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_before_write(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes the next file write to a path containing a given substring fail before commit."""
    original_rename = FileSystem.rename
    pending_failures = []

    def rename(self, source, target, replace=False):
        if pending_failures and pending_failures[0] in target:
            raise Stopped(pending_failures.pop())
        original_rename(self, source, target, replace)

    monkeypatch.setattr(FileSystem, "rename", rename)
    return pending_failures.append
