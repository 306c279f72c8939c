"""Incremental updates to the price history and weekly series tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfwatch.operators.daily import (
    deduplicate_observations,
    rejected_rows,
    valid_rows,
)
from shelfwatch.operators.observations import OBSERVATION_KEYS, with_finite_prices
from shelfwatch.operators.series import WeeklySeries, fill_week_gaps
from shelfwatch.plans.table_updates import insert_missing, upsert
from shelfwatch.session import run_concurrently, materialize
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import DAILY_SCHEMA, IDENTITY_SCHEMA, OBSERVATION_SCHEMA

CELL_KEYS = ("category", "week_start")
SERIES_SCHEMA = (
    "category string, week_start date, observation_count bigint, median_price double"
)


def history_table(spark: SparkSession, folder: str) -> Table:
    """Return the price history table, partitioned by month."""
    return Table(
        spark, f"{folder}/price_history", OBSERVATION_SCHEMA, date_column="price_date"
    )


def observation_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of distinct observations. It holds only the key columns, which suffice to compute medians."""
    return Table(
        spark, f"{folder}/observations", IDENTITY_SCHEMA, date_column="price_date"
    )


def series_table(spark: SparkSession, folder: str) -> Table:
    """Return the weekly series table, which holds the unrounded median for each category and week with data."""
    return Table(
        spark,
        f"{folder}/weekly_series",
        SERIES_SCHEMA,
        date_column="week_start",
        period="year",
    )


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rejected daily rows and their rejection reasons."""
    return Table(
        spark,
        f"{folder}/quarantine",
        f"{DAILY_SCHEMA}, reason string",
        date_column="landed_at",
    )


def quarantine_bad_dates(daily: DataFrame, folder: str) -> None:
    """Quarantine daily rows without a valid date. Reprocessing a file does not create duplicates."""
    insert_missing(
        quarantine_table(daily.sparkSession, folder),
        rejected_rows(daily),
        ["file_name", "row_id"],
    )


def store_history(history: DataFrame, folder: str) -> None:
    """Initialise the price history table with all rows of `history`. Does nothing if the table already exists."""
    table = history_table(history.sparkSession, folder)
    if not table.version:
        table.append(with_finite_prices(history), laid_out=table.is_laid_out(history))


def merge_daily_files(daily: DataFrame, folder: str) -> None:
    """Append the first occurrence of each observation not yet in the price history table. Reruns are idempotent."""
    observations = deduplicate_observations(valid_rows(daily.drop("file_name")))
    run_concurrently(
        daily.sparkSession,
        lambda: insert_missing(
            history_table(daily.sparkSession, folder), observations, OBSERVATION_KEYS
        ),
        lambda: quarantine_bad_dates(daily, folder),
    )


def upsert_weekly_cells(updates: DataFrame, folder: str) -> DataFrame:
    """Upsert `updates` into the weekly series table, including null medians, and leave all other rows unchanged.

    Returns the gap-filled series with each row's `action`: `updated`, `inserted`, `kept` or `gap`.
    """
    table = series_table(updates.sparkSession, folder)
    updates = materialize(updates)
    existing_keys = table.read().selectExpr(*CELL_KEYS, "true AS was_stored")
    upsert(table, updates, CELL_KEYS)

    action = expr(
        "CASE WHEN came_in AND was_stored THEN 'updated' WHEN came_in THEN 'inserted' ELSE 'kept' END"
    )
    series = WeeklySeries.from_cells(table.read())
    with_action = (
        series.cells.join(existing_keys, list(CELL_KEYS), "left")
        .join(
            updates.selectExpr(*CELL_KEYS, "true AS came_in"), list(CELL_KEYS), "left"
        )
        .select(*CELL_KEYS, "median_price", action.alias("action"))
    )
    gap_filled = fill_week_gaps(replace(series, cells=with_action))
    return gap_filled.fillna({"action": "gap"}).drop("week_index")


def read_stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly series, filling missing weeks with a zero observation count and a null median."""
    series = WeeklySeries.from_cells(series_table(spark, folder).read())
    return fill_week_gaps(series).fillna({"observation_count": 0}).drop("week_index")
