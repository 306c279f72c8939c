"""Full rebuild and publication of the report from the merged price table or the CSV archive."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfwatch.operators.calendar import BASELINE_WEEKS, week_label
from shelfwatch.operators.observations import latest_date
from shelfwatch.operators.series import WeeklySeries, weekly_and_monthly_prices
from shelfwatch.plans.merge import (
    MergeSummary,
    merge_basket_archive,
    merge_price_archive,
    merged_prices,
)
from shelfwatch.session import materialize
from shelfwatch.sources.filesystem import FileSystem
from shelfwatch.sources.report_document import REPORT_FILE, write_report

log = logging.getLogger(__name__)


class RebuildSummary(NamedTuple):
    """The date coverage of a rebuilt report. `missing_weeks` holds the labels of calendar weeks with no data."""

    week_count: int
    missing_weeks: list[str]
    last_data_date: date | None


class PublishSummary(NamedTuple):
    """The result of each stage of a rebuild from the archive, and the path of the published report."""

    prices: MergeSummary
    baskets: MergeSummary
    report: RebuildSummary
    published_path: str


def rebuild_report(
    history: DataFrame, path: str, run_date: date, baseline_weeks: int = BASELINE_WEEKS
) -> RebuildSummary:
    """Build the report from all observations, with trends from monthly medians, and write it to `path`."""
    prices = materialize(weekly_and_monthly_prices(history).drop("mean_price"))
    weekly = prices.filter("period = 'week'").selectExpr(
        "category", "period_start AS week_start", "median_price"
    )
    month_rows = prices.filter("period = 'month'")
    monthly = month_rows.selectExpr(
        "category", "period_start AS month_start", "median_price AS price"
    )
    series = WeeklySeries.from_cells(weekly, baseline_weeks=baseline_weeks)

    missing_weeks = [week_label(week_start) for week_start in series.missing_weeks()]
    summary = RebuildSummary(
        series.calendar.week_count,
        missing_weeks,
        latest_date(history, series.calendar.last),
    )
    if summary.missing_weeks:
        log.warning("Weeks without data: %s", ", ".join(summary.missing_weeks))
    write_report(series, monthly, summary.last_data_date, run_date, path)
    return summary


def rebuild_from_archive(
    archive_files: DataFrame, folder: str, publish_folder: str, run_date: date
) -> PublishSummary:
    """Merge both archives into `folder`, rebuild the report from the merged prices, and publish it.

    Publishing runs last and replaces a single file, so a failure at any stage leaves the published report unchanged.
    """
    spark = archive_files.sparkSession
    prices = merge_price_archive(archive_files, folder, "parquet")
    baskets = merge_basket_archive(archive_files, folder)
    report_path = f"{folder}/{REPORT_FILE}"
    published_path = f"{publish_folder}/{REPORT_FILE}"
    report_summary = rebuild_report(
        merged_prices(spark, folder, "parquet").read(), report_path, run_date
    )
    with FileSystem(spark).create(published_path, replace=True) as output_file:
        output_file.copy_from(report_path)
    return PublishSummary(
        prices.summary, baskets.summary, report_summary, published_path
    )
