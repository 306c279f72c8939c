"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions, since these operators incur Python worker overhead per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="package")
def samples(data_root) -> str:
    """Return the directory of the 1,000-document sample dataset."""
    return str(data_root / "sf0.01")
