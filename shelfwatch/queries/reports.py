"""Full builds of the dashboard report. Each query writes to a new scratch directory and reads its output back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwatch.operators import report
from shelfwatch.operators.observations import CATEGORY_KEYS, pre_aggregate
from shelfwatch.plans import chains, ingest, merge, rebuild, refresh
from shelfwatch.queries.inputs import category_series
from shelfwatch.session import new_scratch_path
from shelfwatch.sources import tables
from shelfwatch.sources.report_document import (
    REPORT_FILE,
    read_report,
    extract_report_series,
    extract_report_statistics,
    write_series_document,
)


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report header: the latest data date, the comparison weeks and the baseline period."""
    return report.report_header(tables.price_history(spark, data_dir))


def rebuild_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole report from the price history, and return each category's statistics from the document."""
    path = f"{new_scratch_path(spark, 'rebuild')}/{REPORT_FILE}"
    rebuild.rebuild_report(tables.price_history(spark, data_dir), path, date.today())
    return extract_report_statistics(read_report(spark, path))


def restore_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly series as a report document, then restore it from that document alone."""
    path = f"{new_scratch_path(spark, 'series-document')}/{REPORT_FILE}"
    write_series_document(category_series(spark, data_dir), path)
    return extract_report_series(read_report(spark, path))


def archive_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV archive, rebuild the report from it and publish it; return the published statistics."""
    scratch_dir = new_scratch_path(spark, "archive-rebuild")
    files = tables.archive_files(spark, data_dir)
    summary = rebuild.rebuild_from_archive(
        files, f"{scratch_dir}/work", f"{scratch_dir}/published", date.today()
    )
    return extract_report_statistics(read_report(spark, summary.published_path))


def bootstrap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial report directly from the daily files, as a refresh does when there is no stored state."""
    scratch_dir = new_scratch_path(spark, "bootstrap")
    refresh.refresh_report(
        tables.daily_prices(spark, data_dir), scratch_dir, date.today()
    )
    return extract_report_statistics(read_report(spark, f"{scratch_dir}/{REPORT_FILE}"))


def ingest_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end: ingest the price feed and build the report from the stored snapshots."""
    scratch_dir = new_scratch_path(spark, "ingest-to-report")
    ingest.ingest_feed(
        ingest.PRICE_FEED, tables.price_feeds(spark, data_dir), f"{scratch_dir}/feeds"
    )
    refresh.refresh_report(
        ingest.snapshots_as_daily_files(spark, f"{scratch_dir}/feeds"),
        f"{scratch_dir}/state",
        date.today(),
    )
    return extract_report_statistics(
        read_report(spark, f"{scratch_dir}/state/{REPORT_FILE}")
    )


def ingest_merge_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, merge with the archive, rebuild and analyse; return report statistics and yearly changes per category."""
    scratch_dir = new_scratch_path(spark, "price-chain")
    fetches = tables.price_feeds(spark, data_dir)
    files = tables.archive_files(spark, data_dir)
    chains.run_price_pipeline(fetches, files, scratch_dir, date.today())

    partial_counts = pre_aggregate(
        merge.merged_prices(spark, scratch_dir, "parquet").read(),
        CATEGORY_KEYS,
        rows=count("*"),
    )
    row_counts = partial_counts.groupBy("category").agg(
        F.sum("rows").alias("row_count")
    )
    yearly_analysis = chains.read_analysis(spark, scratch_dir, chains.YEARLY_STUDY)
    report_stats = row_counts.join(
        extract_report_statistics(read_report(spark, f"{scratch_dir}/{REPORT_FILE}")),
        "category",
    )
    return report_stats.join(
        yearly_analysis.select("category", "pct_change_25_26", "pct_change_24_26"),
        "category",
        "left",
    )
