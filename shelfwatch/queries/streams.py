"""The streaming jobs, backfilled from the input tables. Each query returns its job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.dates import year_week
from shelfwatch.operators.growth import baseline_prices
from shelfwatch.operators.observations import OBSERVATION_KEYS
from shelfwatch.plans.history import observation_table, series_table
from shelfwatch.session import materialize, new_scratch_path
from shelfwatch.sources import tables
from shelfwatch.streaming import ingest, medians, monitor, offers
from shelfwatch.streaming.runner import StreamingJob, replay


def _replay_daily_rows(
    spark: SparkSession, data_dir: str, job: StreamingJob, *columns: str
) -> str:
    """Replay `landed_at` and the given columns of the daily rows through a job, and return its scratch directory."""
    scratch_dir = new_scratch_path(spark, "stream")
    replay(
        tables.daily_prices(spark, data_dir).select("landed_at", *columns),
        "landed_at",
        job,
        scratch_dir,
    )
    return scratch_dir


def stream_ingest_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price documents as they arrive, and return the deduplicated observations."""
    scratch_dir = new_scratch_path(spark, "stream")
    replay(
        tables.price_feeds(spark, data_dir),
        "fetched_at",
        ingest.start_price_ingest,
        scratch_dir,
    )
    return observation_table(spark, scratch_dir).read()


def stream_weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly category medians from deduplicated daily rows, finalising each week seven days after it ends."""
    columns = ("row_id", "file_name", *tables.OBSERVATION_COLUMNS)
    scratch_dir = _replay_daily_rows(
        spark, data_dir, medians.start_weekly_medians, *columns
    )
    weekly = (
        series_table(spark, scratch_dir)
        .read()
        .withColumn("year_week", year_week("week_start"))
    )
    return weekly.select(
        "category", "week_start", "year_week", "observation_count", "median_price"
    )


def stream_baseline_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track inflation as data arrives by comparing daily category medians with their historical baselines."""
    baselines = materialize(baseline_prices(tables.price_history(spark, data_dir)))
    job = partial(medians.start_baseline_changes, baselines=baselines)
    return medians.daily_change_table(
        spark, _replay_daily_rows(spark, data_dir, job, *OBSERVATION_KEYS)
    ).read()


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price per product and merchant."""
    scratch_dir = _replay_daily_rows(
        spark,
        data_dir,
        offers.start_current_prices,
        *OBSERVATION_KEYS,
        "row_id",
        "promo"
    )
    current = offers.current_prices(spark, scratch_dir)
    return current.select(
        "product_id",
        "merchant",
        "price_date",
        "price",
        "promo",
        "category_name",
        "row_id",
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for every incoming row that changes an offer's last known price."""
    scratch_dir = _replay_daily_rows(
        spark,
        data_dir,
        offers.start_price_changes,
        *OBSERVATION_KEYS,
        "row_id",
        "promo"
    )
    return offers.price_change_table(spark, scratch_dir).read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and data quality metrics per merchant over a seven-day sliding window."""
    scratch_dir = _replay_daily_rows(
        spark, data_dir, monitor.start_load_monitor, "merchant", "price_date", "price"
    )
    return monitor.read_load_health(spark, scratch_dir)
