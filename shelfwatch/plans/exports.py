"""Exports for downstream tools: the merged price CSV, the week-by-category matrix and monthly price sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from shelfwatch.operators.calendar import week_label
from shelfwatch.operators.observations import STORAGE_ORDER, with_finite_prices
from shelfwatch.operators.series import (
    WeeklySeries,
    fill_week_gaps,
    collect_in_week_order,
)
from shelfwatch.operators.sketches import monthly_price_sketches
from shelfwatch.plans.table_updates import upsert
from shelfwatch.session import materialize
from shelfwatch.settings import TASK_ROWS
from shelfwatch.sources.csv_files import csv_writer
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import OBSERVATION_COLUMNS

SKETCH_SCHEMA = (
    "category string, month_start date, observation_count bigint, sketch binary"
)


def export_price_csv(
    observations: DataFrame, folder: str, compression: str = "none"
) -> None:
    """Write all observations as CSV sorted by date, nulls last, in the format that `read_merged_prices` expects.

    Plain CSV repeats every name on every line, so use a `compression` codec such as `gzip` for a long history.

    For large inputs, the number of sort partitions scales with the row count to avoid spilling. The input partition
    ID is the final sort key, so many identical rows are still split across tasks instead of causing skew.
    """
    spark = observations.sparkSession
    sort_keys = [*map(asc_nulls_last, STORAGE_ORDER), "place"]
    with_partition_id = with_finite_prices(observations).withColumn(
        "place", spark_partition_id()
    )
    num_partitions = math.ceil(observations.count() / TASK_ROWS.value(spark))
    if num_partitions > spark.sparkContext.defaultParallelism:
        sorted_df = with_partition_id.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = with_partition_id.orderBy(*sort_keys)
    csv_writer(sorted_df.select(*OBSERVATION_COLUMNS)).save(
        folder, compression=compression
    )


def export_weekly_matrix(series: WeeklySeries, folder: str) -> DataFrame:
    """Write a CSV with one row per key and one column per observed week, in chronological order.

    Returns the same matrix with week labels in the `weeks` array column and values in the `medians` array column.
    """
    week_starts = series.observed_weeks()
    labels = [week_label(week_start) for week_start in week_starts]
    weekly = fill_week_gaps(series).filter(col("week_start").isin(week_starts))
    arrays = materialize(
        weekly.groupBy(*series.keys).agg(
            collect_in_week_order("median_price").alias("medians")
        )
    )
    matrix = arrays.select(
        *series.keys, lit(labels).cast("array<string>").alias("weeks"), "medians"
    )
    week_cols = (f"medians[{index}] AS `{label}`" for index, label in enumerate(labels))
    csv_writer(matrix.orderBy(*series.keys).selectExpr(*series.keys, *week_cols)).save(
        folder
    )
    return matrix


def sketch_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of monthly price sketches."""
    return Table(
        spark,
        f"{folder}/monthly_sketches",
        SKETCH_SCHEMA,
        date_column="month_start",
        period="year",
    )


def store_monthly_sketches(observations: DataFrame, folder: str) -> None:
    """Upsert monthly price sketches, leaving other months unchanged. `observations` must cover whole months."""
    table = sketch_table(observations.sparkSession, folder)
    upsert(table, monthly_price_sketches(observations), ["category", "month_start"])
