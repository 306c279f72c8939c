"""Top-N and global rankings that avoid sorting the whole table in a single task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfwatch.functions.columns import ColumnOrName
from shelfwatch.operators.frames import create_local_df
from shelfwatch.session import materialize


def top(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based `rank` as the first column.

    Each task keeps its local top N. These are merged into a single sorted partition, so row ids are consecutive from 0.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS INT) AS rank", "*"
    )


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnOrName], per: str | None = None
) -> DataFrame:
    """Add a 1-based `rank` by `order_by`, optionally within each value of the low-cardinality string column `per`.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition counts and first row ids
    are collected to the driver, to compute each partition's rank offset.
    """
    labelled = df.withColumn("ranking", col(per) if per else lit(""))
    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    numbered = materialize(
        labelled.orderBy("ranking", *order_by).withColumns(position_cols)
    )
    partition_stats = (
        numbered.groupBy("part", "ranking").agg(F.min("serial"), count("*")).collect()
    )

    cumulative_counts = Counter()
    offsets = []
    for partition_id, group, first_row_id, row_count in sorted(partition_stats):
        offsets.append(
            {
                "part": partition_id,
                "ranking": group,
                "shift": cumulative_counts[group] + 1 - first_row_id,
            }
        )
        cumulative_counts[group] += row_count

    offsets_df = create_local_df(
        df.sparkSession, offsets, "part int, ranking string, shift bigint"
    )
    rank = expr("CAST(serial + shift AS INT) AS rank")
    return numbered.join(offsets_df, ["part", "ranking"]).select(*df.columns, rank)
