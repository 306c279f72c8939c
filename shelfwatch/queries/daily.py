"""Data quality checks and change logs for the daily price files."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import categories, daily
from shelfwatch.operators.observations import latest_date
from shelfwatch.sources import tables


def normalize_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row with its grouping keys and its first validation error, if any."""
    normalized_df = daily.normalize(tables.daily_prices(spark, data_dir))
    return normalized_df.select(
        "row_id",
        "price_date",
        "year_week",
        "week_start",
        "month_num",
        "category",
        "price",
        "problem",
    )


def newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest daily file, based on the date in the file name."""
    snapshot_df = daily.newest_snapshot(tables.daily_prices(spark, data_dir))
    return snapshot_df.select(
        "row_id",
        "file_name",
        "file_date",
        "product_id",
        "merchant",
        "category_name",
        "price_date",
        "price",
    )


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the history covers each daily file. A refresh can be skipped if it covers the latest one."""
    return daily.check_freshness(
        tables.daily_prices(spark, data_dir),
        latest_date(tables.price_history(spark, data_dir)),
    )


def dominant_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily file's most frequent week and latest dates, to detect stale or misnamed files."""
    return daily.file_summaries(tables.daily_prices(spark, data_dir))


def dominant_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each file to its most frequent week, dropping stale rows and rows across a week boundary."""
    dominant_week_df = daily.dominant_week_rows(tables.daily_prices(spark, data_dir))
    return dominant_week_df.select(
        "row_id",
        "file_name",
        "price_date",
        "year_week",
        "week_start",
        "file_latest_date",
    )


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the earliest arrival and counting how many times each was fetched."""
    return daily.deduplicate_observations(
        daily.valid_rows(tables.daily_prices(spark, data_dir))
    ).drop("landed_at")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and new rows in each daily file, and the categories and weeks it covers."""
    return daily.load_audit(tables.daily_prices(spark, data_dir))


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that appear in the daily files but not in the price history."""
    incoming_df = daily.valid_rows(tables.daily_prices(spark, data_dir))
    return categories.new_categories(incoming_df, tables.price_history(spark, data_dir))


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices republished with a different value for the same date, which a freshness check cannot detect."""
    return daily.price_corrections(tables.daily_prices(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full daily snapshots into a change log of added, removed and repriced offers."""
    return daily.snapshot_changes(tables.daily_prices(spark, data_dir))
