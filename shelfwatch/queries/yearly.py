"""Queries for the 2024-2026 yearly price analysis and each category's representative product."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import representatives, yearly
from shelfwatch.sources import tables


def _load_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.yearly_prices(tables.price_history(spark, data_dir))


def yearly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price and its year-over-year change per category and calendar year."""
    return yearly.year_on_year(_load_yearly_prices(spark, data_dir)).drop("mean_price")


def mean_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category-year pairs by how far the mean exceeds the median, to show where outliers skew the mean."""
    return yearly.mean_median_gap(_load_yearly_prices(spark, data_dir))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories whose prices rose, fell or stayed stable, for the final year and for the full period."""
    return yearly.direction_counts(
        yearly.compare_years(_load_yearly_prices(spark, data_dir))
    )


def top_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by percentage price increase over the full period."""
    return yearly.top_yearly_change(
        yearly.compare_years(_load_yearly_prices(spark, data_dir))
    )


def yearly_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's yearly medians, percentage changes, CAGR and monthly mean price trend."""
    return yearly.yearly_study(tables.price_history(spark, data_dir))


def steady_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories whose mean price rises steadily by more than ten cents per month."""
    return yearly.filter_rising_trends(
        yearly.mean_price_trend(tables.price_history(spark, data_dir))
    )


def reliable_growers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with a CAGR above 5% and a good linear fit."""
    return yearly.filter_steady_growth(yearly_price_analysis(spark, data_dir))


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories separately by CAGR and by monthly slope."""
    return yearly.rank_by_metrics(yearly_price_analysis(spark, data_dir))


def distance_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between each baseline-period price and its category median."""
    distances = representatives.distance_to_median(
        tables.price_history(spark, data_dir)
    )
    return distances.select(
        "category",
        "product_id",
        "merchant",
        "price_date",
        "price",
        "category_median",
        "dist",
    )


def representative_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product priced closest to each category's median during the baseline period."""
    return representatives.representative_products(
        tables.price_history(spark, data_dir)
    )


def representative_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly cost of a fixed basket of the representative products."""
    return representatives.representative_basket_cost(
        tables.price_history(spark, data_dir)
    )
