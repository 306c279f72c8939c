"""Repartitioning for high-cardinality aggregations, which produce nearly as many groups as input rows.

Spark runs partial aggregation in the scan task, which then holds its entire split in memory: gigabytes for highly
compressed Parquet. Shuffling first, with a partition count based on the row count, keeps tasks small at any scale.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, when, xxhash64

from shelfwatch.operators.frames import input_bytes
from shelfwatch.settings import GATHER_UNCHECKED_BYTES, TASK_ROWS

SALT_COLUMN = "gathered_piece"

# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 4

# Approximate number of rows sampled per task when planning the partition layout.
SAMPLES_PER_TASK = 400


class PartitionLayout(NamedTuple):
    """Partition count (`tasks`), salt for hot keys (`piece`) and extra shuffle keys for oversized groups (`dealt`)."""

    tasks: int
    piece: Column | None = None
    dealt: Sequence[Column] = ()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input is too small to be worth sampling. Streams cannot be sampled and count as small."""
    return df.isStreaming or input_bytes(df) <= GATHER_UNCHECKED_BYTES.value(
        df.sparkSession
    )


def gather(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to about `TASK_ROWS` rows per task, ready for grouping by `keys` and the added `SALT_COLUMN`.

    Rows are partitioned by the first key so that similar rows compress together. Its hot values are salted with a hash
    of all keys, so rows with equal keys get the same salt. Only if a single group is itself too large are the rows of
    hot values distributed regardless of group, in which case Spark merges their partial aggregates in a second shuffle.
    """
    if fits_one_task(df):
        return df.repartition(keys[0]).withColumn(SALT_COLUMN, lit(0))
    num_partitions, salt, extra_keys = plan_partition_layout(df, keys)
    if salt is None:
        return df.repartition(num_partitions, keys[0]).withColumn(SALT_COLUMN, lit(0))
    return df.withColumn(SALT_COLUMN, salt).repartition(
        num_partitions, keys[0], SALT_COLUMN, *extra_keys
    )


def plan_partition_layout(df: DataFrame, keys: Sequence[str]) -> PartitionLayout:
    """Sample `df` to choose the partition count for `gather` and detect skew in the first key."""
    spark, first_key = df.sparkSession, keys[0]
    samples_per_task = min(SAMPLES_PER_TASK, TASK_ROWS.value(spark))
    samples_per_salt = math.ceil(samples_per_task / SALTS_PER_TASK)
    group_counts = (
        df.select(*keys)
        .sample(samples_per_task / TASK_ROWS.value(spark), seed=0)
        .groupBy(*keys)
        .count()
    )
    size_aggs = F.sum("count").alias("size"), F.max("count").alias("group_size")
    by_key_hash = group_counts.groupBy(xxhash64(first_key).alias("value"))
    stats = (
        "sum(size)",
        "max(size)",
        "max(group_size)",
        f"collect_list(IF(size > {samples_per_salt}, value, NULL))",
    )
    sample_size, max_key_size, max_group_size, hot_key_hashes = (
        by_key_hash.agg(*size_aggs).selectExpr(*stats).first()
    )

    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        (sample_size or 1) / (samples_per_task * num_cores)
    )
    if not hot_key_hashes:
        return PartitionLayout(num_partitions)
    is_hot = xxhash64(first_key).isin(hot_key_hashes)
    salt = pmod(xxhash64(*keys), lit(math.ceil(max_key_size / samples_per_salt)))
    extra_keys = (
        [when(is_hot, xxhash64(*df.columns, spark_partition_id()))]
        if max_group_size > samples_per_salt
        else []
    )
    return PartitionLayout(num_partitions, when(is_hot, salt).otherwise(0), extra_keys)
