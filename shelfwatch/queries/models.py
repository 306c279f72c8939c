"""Machine learning queries. Predictive models run with holdout data so that their results can be evaluated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from shelfwatch.models.categoriser import categorise_products
from shelfwatch.models.clustering import cluster_trajectories
from shelfwatch.models.forecast import HORIZON_WEEKS, forecast_prices
from shelfwatch.models.imputation import impute_prices
from shelfwatch.queries.inputs import category_series
from shelfwatch.sources import tables

# Test sets: products first seen on or after this date, and prices dated on this day of any month.
FIRST_TEST_PRODUCT_DATE = date(2025, 7, 1)
TEST_DAY_OF_MONTH = 15


def forecast_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last eight weeks of category medians and return their forecasts alongside the actuals."""
    return forecast_prices(
        category_series(spark, data_dir), held_out_weeks=HORIZON_WEEKS
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name so that statistics can include uncategorised products."""
    return categorise_products(
        tables.price_history(spark, data_dir), test_from=FIRST_TEST_PRODUCT_DATE
    )


def cluster_price_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories into five clusters by price trajectory."""
    return cluster_trajectories(category_series(spark, data_dir))


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or zero prices, along with the prices held out on one day of each month."""
    return impute_prices(
        tables.price_history(spark, data_dir),
        dayofmonth("price_date") == TEST_DAY_OF_MONTH,
    )
