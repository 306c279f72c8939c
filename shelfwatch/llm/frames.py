"""DataFrame helpers for the corpus operators: scratch tables, text-derived columns and skew-tolerant joins."""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwatch.llm.words import chunks
from shelfwatch.operators.frames import allow_skew_join
from shelfwatch.session import new_scratch_path, temporary_settings

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A single row can be several megabytes, so start checking the row group size at the first row.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

ROW_KEY = "struct<high: long, low: long>"

# Approximate number of rows per side in each tile of a `tiled_join`.
TILE_ROWS = 2000


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads it back.

    `FREE_SHUFFLES` applies to the whole session during the write. Concurrent queries on other threads also lose their
    shuffle files and must recompute them if rerun; give those threads their own `newSession()`.
    """
    with temporary_settings(rows.sparkSession, FREE_SHUFFLES):
        rows.write.options(**TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Manages the intermediate tables of one operator run, in a new directory under the shared scratch path."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._tables: list[DataFrame] = []

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that survives executor loss, and return a DataFrame that reads it back."""
        self._tables.append(write_table(rows, f"{self._folder}/{len(self._tables)}"))
        return self._tables[-1]

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `save`. The tables must not be read afterwards."""
        for index, saved in enumerate(self._tables):
            if any(saved is table for table in tables):
                path = self._spark._jvm.org.apache.hadoop.fs.Path(
                    f"{self._folder}/{index}"
                )
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"


def annotate(
    rows: DataFrame,
    func: Callable[..., pa.StructArray],
    schema_ddl: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to chunks of `inputs`. The first input must be the text.

    Only the input columns are sent to Python, and only once per row, however often the new columns are referenced.
    """
    schema = StructType.fromDDL(schema_ddl)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunks(columns[0])
            ]
        )

    struct_col = temp_column_name()
    annotated = rows.withColumn(
        struct_col, arrow_udf(annotate_batch, schema).asNondeterministic()(*inputs)
    )
    return annotated.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. Unlike a window, this does not force all rows of a key into one task."""
    return rows.join(allow_skew_join(rows.groupBy(key).agg(*aggregates), key), key)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on `keys`, salting both sides to split each hot key into a grid of tiles spread across tasks.

    Spark's built-in skew handling looks at a join's input bytes, not its output row count. Filters on the result are
    evaluated within each tile. Both inputs are read twice, so they should be cheap to compute or materialized.
    """
    left_salt = temp_column_name()
    right_salt = temp_column_name()
    is_left = temp_column_name()
    tagged_keys = left.select(*keys, lit(True).alias(is_left)).union(
        right.select(*keys, lit(False))
    )
    grid = tagged_keys.groupBy(*keys).agg(
        ceil(count_if(is_left) / TILE_ROWS).alias(left_salt),
        ceil(count_if(~col(is_left)) / TILE_ROWS).alias(right_salt),
    )
    grid = allow_skew_join(grid.filter(least(left_salt, right_salt) > 0), keys[0])
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(rows: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salted = rows.join(grid, list(keys)).withColumn(
            own_salt, pmod(xxhash64(*rows.columns), own_salt)
        )
        replicated = salted.withColumn(
            other_salt, explode(sequence(lit(0), col(other_salt) - 1))
        )
        return replicated.repartition(
            num_partitions, *keys, left_salt, right_salt
        ).hint("merge")

    return (
        add_salts(left, left_salt, right_salt)
        .join(add_salts(right, right_salt, left_salt), [*keys, left_salt, right_salt])
        .drop(left_salt, right_salt)
    )


def rank_within_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add `rank`, the zero-based row number within each group of `keys`, sorted by `order`. Keys must not be null.

    Rows are range-partitioned, so a large group is ranked across many tasks even if its rows are identical. Only the
    group's per-partition row counts are gathered in one task.
    """
    sorted_rows = rows.withColumn("run", spark_partition_id()).orderBy(
        *keys, *order, "run"
    )
    position_cols = {"run": spark_partition_id(), "rank": monotonically_increasing_id()}
    numbered = scratch.save(sorted_rows.withColumns(position_cols))
    partition_stats = numbered.groupBy(*keys, "run").agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(Window.partitionBy(*keys).orderBy("run")) - col(
        "rows"
    )
    with_offsets = numbered.join(
        partition_stats.select(
            *keys, "run", (preceding_rows - col("first")).alias("shift")
        ),
        [*keys, "run"],
    )
    return with_offsets.select(
        *rows.columns, (col("rank") + col("shift")).alias("rank")
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project a corpus to `id` and `text`, so its other columns cannot collide with intermediate columns."""
    return docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )


def join_findings(
    docs: DataFrame, row_key: Column, findings: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `findings` (unique on `row_key`) as a single struct column. Return the result and the column name."""
    key = temp_column_name()
    struct_col = temp_column_name()
    packed = findings.select(
        col("row_key").alias(key),
        struct(*findings.drop("row_key").columns).alias(struct_col),
    )
    return docs.withColumn(key, row_key).join(packed, key, "left").drop(key), struct_col


def row_digest(*columns: Column | str) -> Column:
    """Hash `columns` into a 128-bit key that identifies a row even when ids are null or duplicated."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Return the `row_digest` of a document's id and text."""
    return row_digest(col(id_column).cast("long"), col(text_column).cast("string"))
