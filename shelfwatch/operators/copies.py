"""Deduplication of wide rows, keeping the first row and the row count for each key.

Spark's row-based shuffle format is several times larger than a columnar one. Large inputs are therefore shuffled as
small Parquet blocks and deduplicated with Arrow both before and after the shuffle.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct

from shelfwatch.operators.gathering import (
    SALT_COLUMN,
    fits_one_task,
    gather,
    plan_partition_layout,
)
from shelfwatch.settings import CHUNK_BLOCKS, CHUNK_BYTES

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT, TASK = "copy_count", "copy_task"
BLOCK_SCHEMA = f"{TASK} int, block binary"


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by `order` and then the other columns, with the group size as `copy_count`.

    Nulls compare equal and sort first. Rows are partitioned by the first key, with skewed values salted across tasks.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    if not fits_one_task(df):
        return _deduplicate_in_blocks(df, keys, sort_cols)
    first_row_aggs = [F.min(struct(*sort_cols)).alias("first")] if sort_cols else []
    groups = (
        gather(df, keys)
        .groupBy(*keys, SALT_COLUMN)
        .agg(*first_row_aggs, count("*").alias(COUNT))
    )
    return groups.select(
        *(name if name in keys else f"first.{name}" for name in df.columns), COUNT
    )


def _deduplicate_in_blocks(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by shuffling Parquet blocks.

    If the partition count exceeds the block limit per chunk, rows are shuffled in multiple stages, to progressively
    narrower ranges of `width` partitions.
    """
    chunk_bytes = CHUNK_BYTES.value(df.sparkSession)
    max_blocks = max(2, CHUNK_BLOCKS.value(df.sparkSession))
    num_partitions, salt, _ = plan_partition_layout(df, keys)
    range_widths = [1]
    while range_widths[0] * max_blocks < num_partitions:
        range_widths.insert(0, range_widths[0] * max_blocks)

    def combine_and_serialize(
        width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(
            batches if width == range_widths[0] else _deserialize_blocks(batches),
            chunk_bytes,
        ):
            yield _serialize_blocks(_deduplicate_chunk(chunk, keys, sort_cols), width)

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition in _coalesce_batches(_deserialize_blocks(batches), sys.maxsize):
            yield from pa.table(
                _deduplicate_chunk(partition, keys, sort_cols)
            ).drop_columns(TASK).to_batches(10_000)

    # Adding zero normalizes -0.0 to 0.0, matching Spark's grouping semantics.
    normalized_keys = {
        name: col(name) + 0.0
        for name, dtype in df.dtypes
        if name in keys and dtype == "double"
    }
    with_counts = df.withColumns({**normalized_keys, COUNT: lit(1).cast("bigint")})
    partition_hash = F.hash(keys[0]) if salt is None else F.hash(keys[0], salt)
    shuffle_df = with_counts.withColumn(TASK, pmod(partition_hash, lit(num_partitions)))
    for width in range_widths:
        target_partition = expr(
            f"{TASK} + spark_partition_id() % least({width}, {num_partitions} - {TASK})"
        )
        blocks = shuffle_df.mapInArrow(
            partial(combine_and_serialize, width), BLOCK_SCHEMA
        )
        shuffle_df = blocks.withColumn(TASK, target_partition).repartitionById(
            num_partitions, TASK
        )
    return shuffle_df.mapInArrow(deduplicate_partition, with_counts.schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into chunks of approximately `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def _deduplicate_chunk(
    chunk: pa.RecordBatch, keys: Sequence[str], sort_cols: Sequence[str]
) -> pa.RecordBatch:
    """Return the first row and total count for each key in a chunk, sorted by target partition."""
    key_codes = {
        name: chunk[name].dictionary_encode(null_encoding="encode").indices
        for name in keys
    }
    sort_batch = pa.record_batch(
        {TASK: chunk[TASK], **key_codes, **{name: chunk[name] for name in sort_cols}}
    )
    sort_keys = [(name, "ascending") for name in sort_batch.column_names]
    indices = pc.sort_indices(
        sort_batch, sort_keys, null_placement="at_start"
    ).to_numpy()
    offsets = np.flatnonzero(
        np.any(
            [
                np.diff(codes.to_numpy()[indices], prepend=-1)
                for codes in key_codes.values()
            ],
            axis=0,
        )
    )
    counts = np.add.reduceat(chunk[COUNT].to_numpy()[indices], offsets)
    return chunk.take(indices[offsets]).set_column(
        chunk.column_names.index(COUNT), COUNT, pa.array(counts)
    )


def _serialize_blocks(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Serialize a partition-sorted chunk to one Parquet block per range of `width` partitions, keyed by range start."""
    range_starts, offsets, sizes = np.unique(
        chunk[TASK].to_numpy() // width * width, return_index=True, return_counts=True
    )
    blocks = []
    for offset, size in zip(offsets, sizes):
        table = pa.table(chunk.slice(offset, size))
        sink = pa.BufferOutputStream()
        pq.write_table(
            table, sink, compression="zstd", write_statistics=False, store_schema=False
        )
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            TASK: pa.array(range_starts, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            ).to_batches()
