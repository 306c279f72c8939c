"""Tests that raw rows are repartitioned into bounded partitions regardless of input size or key skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwatch.operators.gathering import SALT_COLUMN, gather
from shelfwatch.session import temporary_settings
from shelfwatch.settings import GATHER_UNCHECKED_BYTES, TASK_ROWS
from tests.builders import collect_sorted_rows

SMALL_TASK_SETTINGS = {GATHER_UNCHECKED_BYTES.name: "0", TASK_ROWS.name: "1000"}


@pytest.mark.parametrize(
    ("name", "price"),
    [
        ("string(id % 3000)", "double(id % 7)"),
        ("IF(id % 2 = 0, NULL, string(id % 3000))", "double(id % 4001)"),
        ("IF(id % 2 = 0, 'hot', string(id % 3000))", "IF(id % 4 = 0, 0.0D, -0.0D)"),
    ],
    ids=["even", "hot first key", "hot group"],
)
def test_bounds_partition_size_without_splitting_groups(spark, name, price):
    df = spark.range(40_000).selectExpr("id", f"{name} AS name", f"{price} AS price")
    keys = ["name", "price"]
    with temporary_settings(spark, SMALL_TASK_SETTINGS):
        repartitioned_df = gather(df, keys)
    assert (
        max(
            size
            for _, size in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 4000
    )
    assert collect_sorted_rows(
        repartitioned_df.groupBy(*keys, SALT_COLUMN).count().drop(SALT_COLUMN)
    ) == collect_sorted_rows(df.groupBy(*keys).count())


def test_handles_large_input_filtered_to_empty(spark):
    with temporary_settings(spark, SMALL_TASK_SETTINGS):
        assert gather(spark.range(10).filter("id < 0"), ["id"]).isEmpty()
