"""Incremental jobs that apply the daily files to stored state. Each query initialises it in a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.daily import valid_rows
from shelfwatch.operators.frames import round_columns
from shelfwatch.operators.observations import OBSERVATION_KEYS
from shelfwatch.operators.series import weekly_medians
from shelfwatch.plans import history, lossless, reconcile, refresh
from shelfwatch.session import run_concurrently, new_scratch_path
from shelfwatch.sources import tables
from shelfwatch.sources.report_document import REPORT_FILE
from shelfwatch.streaming.runner import replay_deliveries


def accumulate_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate the active week's rows file by file, and return its category medians after each file."""
    return refresh.accumulate_week(
        tables.daily_prices(spark, data_dir), new_scratch_path(spark, "active-week")
    )


def upsert_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical weekly series, upsert the daily files' medians, and return the action taken for each row."""
    scratch_dir = new_scratch_path(spark, "weekly-upsert")
    history.series_table(spark, scratch_dir).overwrite(
        weekly_medians(tables.price_history(spark, data_dir))
    )
    incoming = (
        valid_rows(tables.daily_prices(spark, data_dir))
        .select(*OBSERVATION_KEYS)
        .distinct()
    )
    return history.upsert_weekly_cells(weekly_medians(incoming), scratch_dir)


def merge_daily_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price history, append new observations from the daily files, and read the table back."""
    scratch_dir = new_scratch_path(spark, "history-merge")
    history.store_history(tables.price_history(spark, data_dir), scratch_dir)
    history.merge_daily_files(tables.daily_prices(spark, data_dir), scratch_dir)
    return history.history_table(spark, scratch_dir).read()


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run the lightweight refresh over the daily files, and return the series rounded to cents."""
    scratch_dir = new_scratch_path(spark, "refresh")
    refresh.start_from_history(tables.price_history(spark, data_dir), scratch_dir)
    refresh.refresh_report(
        tables.daily_prices(spark, data_dir), scratch_dir, date.today()
    )
    return round_columns(
        history.read_stored_series(spark, scratch_dir).drop("observation_count"),
        median_price=2,
    )


def refresh_report_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run the lossless refresh on each batch of daily files, and return the stored series."""
    scratch_dir = new_scratch_path(spark, "lossless-refresh")
    lossless.add_history(tables.price_history(spark, data_dir), scratch_dir)
    for batch in replay_deliveries(tables.daily_prices(spark, data_dir), "landed_at"):
        lossless.refresh_lossless(batch, scratch_dir, date.today())
    return history.read_stored_series(spark, scratch_dir)


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the refreshed report against a full rebuild: which published weekly medians would be revised or added."""
    scratch_dir = new_scratch_path(spark, "reconcile")
    prices = tables.price_history(spark, data_dir)
    daily = tables.daily_prices(spark, data_dir)

    def publish_report() -> None:
        refresh.start_from_history(prices, f"{scratch_dir}/dashboard")
        refresh.refresh_report(daily, f"{scratch_dir}/dashboard", date.today())

    def merge_history() -> None:
        history.store_history(prices, scratch_dir)
        history.merge_daily_files(daily, scratch_dir)

    run_concurrently(spark, publish_report, merge_history)
    return reconcile.audit_report(
        f"{scratch_dir}/dashboard/{REPORT_FILE}",
        history.history_table(spark, scratch_dir).read(),
    )
