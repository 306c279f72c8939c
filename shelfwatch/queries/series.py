"""Weekly and monthly series built from the price history, and their long-run statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.dates import year_week
from shelfwatch.operators import calendar, growth, series
from shelfwatch.operators.frames import round_columns
from shelfwatch.operators.levels import segment_price_levels
from shelfwatch.plans.exports import export_weekly_matrix
from shelfwatch.queries.inputs import category_series
from shelfwatch.session import new_scratch_path
from shelfwatch.sources import tables


def weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per category and ISO week, the dashboard's base aggregate."""
    medians = series.weekly_medians(tables.price_history(spark, data_dir))
    weekly = medians.withColumn("year_week", year_week("week_start"))
    return weekly.select(
        "category", "week_start", "year_week", "observation_count", "median_price"
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data coverage for every week in the history's date range, flagging missing weeks."""
    return calendar.week_coverage(tables.price_history(spark, data_dir))


def fill_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category and calendar week, with null prices in gaps, so all series share a time axis."""
    dense = series.fill_week_gaps(category_series(spark, data_dir)).withColumn(
        "year_week", year_week("week_start")
    )
    return dense.select(
        "category", "week_start", "year_week", "week_index", "median_price"
    )


def weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly medians with one row per category, also exported as a wide CSV for spreadsheets."""
    return export_weekly_matrix(
        category_series(spark, data_dir), new_scratch_path(spark, "weekly-matrix")
    )


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly median, mean and median of weekly medians, used to fit trends."""
    monthly = series.monthly_prices(tables.price_history(spark, data_dir))
    return monthly.filter("median_price IS NOT NULL OR median_of_weeks IS NOT NULL")


def baseline_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard heatmap: percent change from the baseline price per category and post-baseline week."""
    cells = growth.heatmap(category_series(spark, data_dir)).withColumn(
        "year_week", year_week("week_start")
    )
    heatmap = cells.select(
        "category", "week_start", "year_week", "baseline", "pct_from_baseline"
    )
    return round_columns(heatmap, pct_from_baseline=1)


def baseline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's total, median and annualised price growth since the baseline period."""
    return growth.baseline_growth(category_series(spark, data_dir))


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `baseline_growth` per product, across all merchants."""
    product_series = series.WeeklySeries.of_fine_keys(
        tables.price_history(spark, data_dir), ["product_id"]
    )
    return growth.baseline_growth(product_series).drop("direction")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per category and monthly basis; return the slope in euros per month and R-squared."""
    return growth.trends_by_basis(tables.price_history(spark, data_dir))


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each category's history by price level, with the shift between consecutive segments."""
    return segment_price_levels(
        series.weekly_medians(tables.price_history(spark, data_dir))
    )
