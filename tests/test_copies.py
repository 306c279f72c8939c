"""Tests that deduplication shuffles large inputs in compressed blocks and matches a standard aggregation."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from shelfwatch.operators.copies import deduplicate
from shelfwatch.operators.daily import deduplicate_observations
from shelfwatch.operators.frames import create_local_df
from shelfwatch.session import temporary_settings
from shelfwatch.settings import (
    CHUNK_BLOCKS,
    CHUNK_BYTES,
    GATHER_UNCHECKED_BYTES,
    TASK_ROWS,
)
from tests.builders import collect_sorted_rows

LARGE_INPUT_SETTINGS = {GATHER_UNCHECKED_BYTES.name: "0"}
SMALL_CHUNK_SETTINGS = {
    CHUNK_BYTES.name: "5000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

SCHEMA = "name string, day date, price double, landed timestamp_ntz, note string"
VALUES = {
    "name": [None, "", "a", "A", "a ", "γάλα", "🧼"],
    "day": [None, date.min, date(1582, 10, 10), date(2025, 1, 6), date.max],
    "price": [None, 0.0, -0.0, 1.5, float("nan"), float("inf")],
    "landed": [
        None,
        datetime.min,
        datetime(2025, 1, 6, 12),
        datetime(2025, 1, 6, 12, 0, 0, 1),
    ],
    "note": [None, "", "z", "\uffff", "🧼"],
}


def collect_as_strings(df: DataFrame) -> list[tuple]:
    return collect_sorted_rows(
        df.select(*(col(name).cast("string") for name in df.columns))
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of bytes written by its final shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return (
        plan.collectLeaves()
        .head()
        .shuffle()
        .metrics()
        .apply("shuffleBytesWritten")
        .value()
    )


@pytest.mark.parametrize(
    ("keys", "order"), [(["name", "day", "price"], ["landed"]), (list(VALUES), [])]
)
@pytest.mark.parametrize("blocks", ["512", "3"], ids=["one pass", "several passes"])
def test_block_deduplication_matches_standard_aggregation(spark, keys, order, blocks):
    random_choice = random.Random(0).choice
    df = create_local_df(
        spark,
        (
            {name: random_choice(values) for name, values in VALUES.items()}
            for _ in range(1000)
        ),
        SCHEMA,
    )
    with temporary_settings(
        spark,
        LARGE_INPUT_SETTINGS
        | SMALL_CHUNK_SETTINGS
        | {TASK_ROWS.name: "100", CHUNK_BLOCKS.name: blocks},
    ):
        actual_df = deduplicate(df, keys, order)
        actual = actual_df.dtypes, collect_as_strings(actual_df)
    expected_df = deduplicate(df, keys, order)
    assert actual == (expected_df.dtypes, collect_as_strings(expected_df))


def test_partitions_stay_small_with_hot_key_and_many_duplicates(spark):
    df = spark.range(40_000).selectExpr(
        "id", "'hot' AS name", "IF(id % 2 = 0, 0, id) AS code"
    )
    with temporary_settings(spark, LARGE_INPUT_SETTINGS | {TASK_ROWS.name: "2000"}):
        deduplicated_df = deduplicate(df, ["name", "code"], ["id"])
    partition_stats_df = deduplicated_df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max("copy_count").alias("copies")
    )
    assert tuple(
        partition_stats_df.selectExpr(
            "max(size) < 4000", "sum(size)", "max(copies)"
        ).first()
    ) == (True, 20_001, 20_000)


def test_block_deduplication_handles_empty_input(spark):
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            collect_sorted_rows(deduplicate(spark.range(10).filter("id < 0"), ["id"]))
            == []
        )


def test_observation_shuffle_stays_small_without_duplicates(spark):
    observations_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "TIMESTAMP_NTZ '2025-01-06 12:00' AS landed_at",
        "string(id div 3) AS product_id",
        "'Shop ' || id % 3 AS merchant",
        "DATE '2025-01-06' AS price_date",
        "'Dairy, Milk, Kind ' || pmod(hash(id div 3), 50) AS category_name",
        "pmod(hash(id), 500) / 100 AS price",
    )
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            measure_shuffle_bytes(deduplicate_observations(observations_df))
            < 15 * 40_000
        )
