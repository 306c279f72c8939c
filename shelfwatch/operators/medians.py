"""Exact medians for groups of any size.

Spark's built-in `median` holds all of a group's distinct values in one task's memory, so this library uses it only
where the calendar or an earlier aggregation bounds the group size. Medians of raw rows take three steps instead:

1. Count: build a frequency table per group. Counts are partially aggregated before the shuffle, and the value is part
   of the shuffle key, so a skewed group is spread across all tasks. Prices in cents give a few thousand rows per group.
2. Compact: reduce any group that is still too large, in parallel, to the values near its median.
3. Select: sort each group's remaining values and locate the middle ones by cumulative count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    log2,
    row_number,
    signum,
    try_divide,
    when,
)

from shelfwatch.operators.frames import join_lookup, input_bytes
from shelfwatch.session import materialize
from shelfwatch.settings import MEDIAN_GROUP_VALUES, MEDIAN_UNCHECKED_BYTES

# Buckets per power of two in successive compaction passes. Each pass has at most about 2**17 buckets per group,
# and a bucket in the last pass can hold only about 2**16 distinct doubles.
BUCKETS_PER_DOUBLING = (2**4, 2**20, 2**36)

# Offset that makes the base-2 logarithm of any positive double positive.
LOGARITHM_OFFSET = 1100


def count_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "price",
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a frequency table: one row per group and value, with its count as `weight` and the totals of `sums`.

    Null values have weight 0, so they keep their group in the result without affecting the median.
    """
    sum_aggs = [
        F.sum(expression).alias(name) for name, expression in (sums or {}).items()
    ]
    return df.groupBy(*keys, value_col).agg(count(value_col).alias("weight"), *sum_aggs)


def median_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str = "price",
    sums: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Compute `observation_count`, `median_<value_col>` and the totals of `sums` per group of a frequency table.

    A value may appear more than once in a group, so finer-grained counts can be used without re-aggregation.
    Use `cluster_by` for inherently small groups, such as one offer in one week. It skips the check for large groups
    and repartitions by those leading keys, so that the caller's next step needs no shuffle or sort.
    """
    if cluster_by:
        counts = counts.repartition(*cluster_by)
    elif input_bytes(counts) > MEDIAN_UNCHECKED_BYTES.value(counts.sparkSession):
        counts = compact_large_groups(counts, keys, value_col, sums)
    bounds = _middle_entries(counts, keys, value_col, value_col, sums)
    return bounds.selectExpr(
        *keys,
        "observation_count",
        f"middle_low / 2 + middle_high / 2 AS median_{value_col}",
        *sums,
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "price",
    sums: Mapping[str, Column] | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count and median of each group's non-null raw values, averaging the middle two for even counts."""
    return median_from_counts(
        count_values(df, keys, value_col, sums),
        keys,
        value_col,
        list(sums or ()),
        cluster_by,
    )


def median_and_mean_prices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `observation_count`, `median_price` and `mean_price` per group of a price frequency table."""
    prices = median_from_counts(
        counts.withColumn("total", expr("price * weight")), keys, sums=["total"]
    )
    return prices.withColumn(
        "mean_price", try_divide("total", "observation_count")
    ).drop("total")


def compact_large_groups(
    counts: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Compact the high-cardinality groups of a frequency table, preserving their medians, counts and sums.

    Each pass builds a log-scale histogram per large group, finds the buckets containing the middle values and clamps
    all other values to their bounds. Clamping keeps each row on its side of the median, and clamped rows are merged.
    """
    max_group_size = MEDIAN_GROUP_VALUES.value(counts.sparkSession)
    sum_aggs = [F.sum(name).alias(name) for name in ("weight", *sums)]
    counts = counts.select(*keys, value_col, "weight", *sums)
    for resolution in BUCKETS_PER_DOUBLING:
        counts = materialize(counts)
        large_groups = (
            counts.groupBy(*keys)
            .count()
            .filter(col("count") > max_group_size)
            .select(*keys)
        )
        if large_groups.isEmpty():
            break
        bucket = signum(value_col) * floor(
            (log2(F.abs(value_col)) + LOGARITHM_OFFSET) * resolution
        )
        histogram = (
            join_lookup(counts.filter("weight > 0"), large_groups, keys, "left_semi")
            .groupBy(*keys, bucket.alias("bucket"))
            .agg(
                F.sum("weight").alias("weight"),
                F.min(value_col).alias("lowest"),
                F.max(value_col).alias("highest"),
            )
        )
        bounds = _middle_entries(histogram, keys, "lowest", "highest").drop(
            "observation_count"
        )
        clamped = when(
            isnotnull(value_col),
            least(greatest(value_col, "middle_low"), "middle_high"),
        )
        counts = (
            join_lookup(counts, bounds, keys, "left")
            .groupBy(*keys, clamped.alias(value_col))
            .agg(*sum_aggs)
        )
    return counts


def _middle_entries(
    counts: DataFrame,
    keys: Sequence[str],
    low_col: str,
    high_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's median bounds: `low_col` at the lower median and `high_col` at the upper median."""
    value_window = Window.partitionBy(*keys).orderBy(low_col)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = counts.withColumns(
        {
            "running": F.sum("weight").over(
                value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "whole": F.sum("weight").over(group_window),
            "place": row_number().over(value_window),
            "next_high": lead(high_col).over(value_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )
    median_df = cumulative_df.filter(
        "IF(whole = 0, place = 1, (running - weight) * 2 < whole AND running * 2 >= whole)"
    )
    return median_df.selectExpr(
        *keys,
        "whole AS observation_count",
        f"{low_col} AS middle_low",
        f"IF(running * 2 > whole, {high_col}, next_high) AS middle_high",
        *sums,
    )
