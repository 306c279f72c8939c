"""Skew-tolerant running aggregates over raw rows, where a group may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id

from shelfwatch.operators.frames import join_lookup
from shelfwatch.session import materialize
from shelfwatch.settings import WINDOW_GROUP_ROWS

# Segments are hash-partitioned across tasks, so several per core are needed to balance the load.
SEGMENTS_PER_CORE = 4


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum of `value_col` over the preceding rows in each group. Keys must not be null.

    Groups with up to `WINDOW_GROUP_ROWS` rows use a single window. Larger groups are split into consecutive segments of
    at most that size and processed in parallel. Each result is then combined with the maximum of the preceding segments.
    """
    max_group_rows = WINDOW_GROUP_ROWS.value(df.sparkSession)
    skewed_groups = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_group_rows)
    )
    (skewed_row_count,) = skewed_groups.agg(F.sum("count")).first()
    if not skewed_row_count:
        return df.withColumn(output_col, _max_before(value_col, keys, order_by))

    flagged = join_lookup(
        df, skewed_groups.selectExpr(*keys, "true AS is_hot"), keys, "left"
    )
    non_skewed_rows = flagged.filter("is_hot IS NULL").withColumn(
        output_col, _max_before(value_col, keys, order_by)
    )

    segment_count = max(
        skewed_row_count // max_group_rows + 1,
        SEGMENTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    range_partitioned = flagged.filter("is_hot").repartitionByRange(
        segment_count, *keys, *order_by
    )
    segmented = materialize(
        range_partitioned.withColumn("segment", spark_partition_id())
    )
    segment_keys = [*keys, "segment"]
    preceding_maxima = (
        segmented.groupBy(*segment_keys)
        .agg(F.max(value_col).alias("greatest"))
        .select(
            *segment_keys, _max_before("greatest", keys, ["segment"]).alias("carried")
        )
    )
    skewed_rows = segmented.join(preceding_maxima, segment_keys).withColumn(
        output_col, greatest("carried", _max_before(value_col, segment_keys, order_by))
    )
    return non_skewed_rows.select(*df.columns, output_col).unionByName(
        skewed_rows.select(*df.columns, output_col)
    )


def _max_before(value_col: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.max(value_col).over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
