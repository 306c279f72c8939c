"""End-to-end price and basket pipelines, from fetched documents and archived files to analysis tables.

Each stage is idempotent and reads only the previous stage's stored output. A failure stops the pipeline and leaves
downstream outputs unchanged, so an interrupted pipeline is safe to rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.baskets import retailer_costs, weekly_item_prices
from shelfwatch.operators.yearly import yearly_study
from shelfwatch.plans.ingest import BASKET_FEED, PRICE_FEED, ingest_feed
from shelfwatch.plans.merge import (
    merge_basket_history,
    merge_price_archive,
    merged_basket_history,
    merged_prices,
)
from shelfwatch.plans.rebuild import rebuild_report
from shelfwatch.session import run_concurrently
from shelfwatch.sources.report_document import REPORT_FILE
from shelfwatch.sources.store import Table

YEARLY_STUDY = "yearly_study"
BASKET_WEEKLY_PRICES = "basket_weekly_prices"
BASKET_RETAILER_COST = "basket_retailer_cost"


def run_price_pipeline(
    fetches: DataFrame, archive_files: DataFrame, folder: str, run_date: date
) -> None:
    """Ingest the price feed, merge its snapshots with the archive, and build the report and `YEARLY_STUDY`."""
    spark = fetches.sparkSession
    ingest_feed(PRICE_FEED, fetches, folder)
    merge_price_archive(
        archive_files, folder, "parquet", PRICE_FEED.snapshots(spark, folder).read()
    )
    history = merged_prices(spark, folder, "parquet").read()
    rebuild_report(history, f"{folder}/{REPORT_FILE}", run_date)
    _store_analysis(yearly_study(history), folder, YEARLY_STUDY)


def run_basket_pipeline(
    fetches: DataFrame, archive_files: DataFrame, folder: str
) -> None:
    """Ingest the fresh-produce feed, merge its snapshots with the archive, and write both basket analyses."""
    spark = fetches.sparkSession
    ingest_feed(BASKET_FEED, fetches, folder)
    merge_basket_history(
        archive_files, folder, BASKET_FEED.snapshots(spark, folder).read()
    )
    baskets = (
        merged_basket_history(spark, folder)
        .read()
        .dropna(subset=["retailer", "valid_from", "valid_to"])
    )
    run_concurrently(
        spark,
        lambda: _store_analysis(
            weekly_item_prices(baskets), folder, BASKET_WEEKLY_PRICES
        ),
        lambda: _store_analysis(retailer_costs(baskets), folder, BASKET_RETAILER_COST),
    )


def read_analysis(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of an analysis table written by a pipeline."""
    path = f"{folder}/analyses/{name}"
    return Table(
        spark, path, Table(spark, path, "unread string").notes["schema"]
    ).read()


def _store_analysis(result: DataFrame, folder: str, name: str) -> None:
    schema = ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
    Table(result.sparkSession, f"{folder}/analyses/{name}", schema).overwrite(
        result, schema=schema
    )
