"""General DataFrame helpers: size checks, size-guarded broadcasts and optimizer barriers."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode_outer, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.functions.numbers import round_half_even
from shelfwatch.session import materialize
from shelfwatch.settings import BROADCAST_BYTES, SMALL_INPUT_BYTES_PER_CORE

# Estimated in-memory size of one field, excluding variable-length data.
FIELD_BYTES = 16

# Approximate upper bound on a nested value's in-memory size, as a multiple of its JSON length.
NESTED_FACTOR = 4


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df` from Spark's plan statistics. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough, relative to the cluster, to be worth repartitioning."""
    spark = df.sparkSession
    return input_bytes(
        df
    ) <= spark.sparkContext.defaultParallelism * SMALL_INPUT_BYTES_PER_CORE.value(spark)


def spread(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition a small, expensive-to-parse table across all cores. Large and streaming inputs are not shuffled."""
    if df.isStreaming or not has_small_input(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *id_columns)


def derive_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter and lambda that references it. It does not inline
    through a generator, so exploding a single-element array acts as an optimizer barrier.
    """
    return df.withColumn(name, explode_outer(array(expression)))


def allow_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Enable skew join optimization for an aggregate that is joined to a skewed table on its grouping key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. Hiding the aggregate's
    existing partitioning from the optimizer produces that plan, at the cost of shuffling one row per key.
    """
    return derive_once(aggregated_df, key, col(key))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is estimated to fit in `BROADCAST_BYTES`. Triggers a job, so materialize `df` first."""
    string_sizes = [
        f"octet_length(`{name}`)" for name, dtype in df.dtypes if dtype == "string"
    ]
    nested_sizes = [
        f"{NESTED_FACTOR} * octet_length(to_json(`{name}`))"
        for name, dtype in df.dtypes
        if "<" in dtype
    ]
    row_bytes = " + ".join(
        [
            f"{FIELD_BYTES * len(df.columns)}L",
            *(f"coalesce({n}, 0)" for n in string_sizes + nested_sizes),
        ]
    )
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= BROADCAST_BYTES.value(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is small enough, to avoid shuffling the large side of a join.

    The table is materialized and measured first. Above `BROADCAST_BYTES` it gets a sort-merge join hint instead, so
    that both sides are shuffled and AQE can split a skewed key across tasks.
    """
    lookup_df = materialize(df)
    return (
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on all columns of `keys_df`."""
    join_condition = " AND ".join(
        f"kept.{name} <=> other.{name}" for name in keys_df.columns
    )
    return df.alias("kept").join(keys_df.alias("other"), expr(join_condition), how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup if it is small enough."""
    return df.join(broadcast_if_small(lookup_df), list(keys), how)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records. Spark knows its exact size when choosing a join strategy."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    """Replace each named column with its value rounded to the given number of decimal places."""
    return df.withColumns(
        {name: round_half_even(name, places) for name, places in decimals.items()}
    )
