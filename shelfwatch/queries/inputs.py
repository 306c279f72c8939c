"""Input time series shared by multiple queries."""

from pyspark.sql import SparkSession

from shelfwatch.operators.series import WeeklySeries
from shelfwatch.sources import tables


def category_series(spark: SparkSession, data_dir: str) -> WeeklySeries:
    """The weekly medians of all categories."""
    return WeeklySeries.from_observations(tables.price_history(spark, data_dir))
