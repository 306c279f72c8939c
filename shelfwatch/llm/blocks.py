"""Block-encoded corpus storage, with keyed aggregations and lookups across all blocks.

One Spark row per word is too expensive for operators that process every word of a corpus. Instead, each block
pre-aggregates by key and emits one row of packed arrays per hash partition, and Spark shuffles and groups those rows.
Even a hot key contributes only one entry per block to its partition, and block and partition sizes are bounded.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.llm.arrays import factorize, to_list_array, run_starts
from shelfwatch.llm.frames import (
    ROW_KEY,
    ScratchSpace,
    document_key,
    select_id_and_text,
)
from shelfwatch.llm.words import Words, split_buffer, chunks

BLOCK_BYTES = 8 << 20
WORDS_PER_PART = 1_000_000

# Each task assigns block IDs from its own range, which is large enough for half a terabyte of text.
BLOCKS_PER_TASK = 1 << 16

BLOCKS = f"block long, n_words long, rows array<struct<id: long, row_key: {ROW_KEY}>>, vocabulary binary, texts binary"

Arrays = dict[str, np.ndarray]
Layout = Mapping[str, type]
Row = Mapping[str, pa.Scalar]


class EncodedCorpus(NamedTuple):
    """Blocks of about `BLOCK_BYTES` of text, and the partition count for tables that scale with their word count.

    Each block contains its document `rows`, a `vocabulary` (the sorted `hashes` of its distinct words) and its `texts`
    (per-document word `counts`, and `codes` giving each word's vocabulary index).
    """

    blocks: DataFrame
    parts: int


def encode_corpus(
    docs: DataFrame, scratch: ScratchSpace, id_column: str, text_column: str
) -> EncodedCorpus:
    """Tokenize texts on ASCII whitespace, lowercase A-Z, and save the encoded blocks without a shuffle."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() * BLOCKS_PER_TASK)
        for block in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], BLOCK_BYTES)
        ):
            hashes, counts = [], []
            for chunk in chunks(block["text"]):
                words = Words.of(block["text"][chunk])
                hashes.append(words.hashes())
                counts.append(words.counts)
            vocabulary, codes = factorize(np.concatenate(hashes))
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    "n_words": [len(codes) + len(block)],
                    "rows": to_list_array(block["row"], np.array([len(block)])),
                    "vocabulary": [pack({"hashes": vocabulary})],
                    "texts": [
                        pack(
                            {"counts": np.concatenate(counts), "codes": codes},
                            transpose=False,
                        )
                    ],
                }
            )

    row = struct("id", document_key("id", "text").alias("row_key")).alias("row")
    blocks = scratch.save(
        select_id_and_text(docs, id_column, text_column)
        .select(row, "text")
        .mapInArrow(encode_batches, BLOCKS)
    )
    min_partitions = (
        blocks.agg(F.sum("n_words")).first()[0] or 0
    ) // WORDS_PER_PART + 1
    return EncodedCorpus(
        blocks,
        max(
            min_partitions,
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def pack(arrays: Arrays, transpose: bool = True) -> bytes:
    """Serialize and compress named arrays. Transposing the bytes improves compression of sorted or small numbers."""
    order = "F" if transpose else "C"
    header = json.dumps(
        [order, [(name, array.dtype.str, len(array)) for name, array in arrays.items()]]
    )
    byte_matrices = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize)
        for array in arrays.values()
    )
    buffers = (matrix.tobytes(order) for matrix in byte_matrices)
    return zstandard.compress(b"".join([header.encode(), b"\n", *buffers]), level=1)


def unpack(value: pa.Scalar) -> Arrays:
    """Decompress and deserialize the arrays written by `pack`."""
    header, _, data = zstandard.decompress(value.as_buffer()).partition(b"\n")
    order, entries = json.loads(header)
    arrays, offset = {}, 0
    for name, dtype, length in entries:
        itemsize = np.dtype(dtype).itemsize
        byte_matrix = np.frombuffer(data, np.uint8, length * itemsize, offset).reshape(
            length, itemsize, order=order
        )
        arrays[name], offset = (
            byte_matrix.flatten().view(dtype),
            offset + length * itemsize,
        )
    return arrays


def hash_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the partition ID of each hash. Partitions are hash ranges, so sorted hashes yield sorted IDs."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


def fingerprint_keys(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Encode each hash as its partition ID (upper 32 bits) and a fingerprint that rarely collides within a partition."""
    return (
        hash_partition_ids(hashes, num_partitions) << 32
        | hashes.view(np.int64) & 0xFFFFFFFF
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[[Row], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Apply `func` to each large row and emit a record batch for every column mapping it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            for columns in func(row):
                yield pa.record_batch(columns).cast(arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def cogroup_with_blocks(
    rows: DataFrame,
    blocks: DataFrame,
    func: Callable[[pa.Table, Row], Mapping],
    schema: str,
) -> DataFrame:
    """Cogroup `rows` and `blocks` on `block`, and return the columns `func` produces for each block that has rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(block_rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block_rows):
            return arrow_schema.empty_table()
        return pa.table(func(block_rows, block.to_struct_array()[0])).cast(arrow_schema)

    return (
        rows.groupBy("block")
        .cogroup(blocks.groupBy("block"))
        .applyInArrow(process_group, schema)
    )


def build_partitioned_table(
    rows: DataFrame,
    map_func: Callable[[Row], tuple[np.ndarray, Arrays]],
    layout: Layout,
    reduce_func: Callable[[Arrays], Mapping],
    fields: str,
) -> DataFrame:
    """Build a table with one row per hash partition (`part`), using `reduce_func` to aggregate its entries into `fields`.

    For each input row, `map_func` returns the partition ID of every entry and the entries as arrays matching `layout`,
    sorted by partition.
    """
    schema = f"part long, {fields}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_partition(group: pa.Table) -> pa.Table:
        row = {
            "part": group["part"][0].as_py(),
            **reduce_func(_deserialize_arrays(group, layout)),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    mapped = flat_map_rows(
        rows,
        lambda row: [_partition_messages(*map_func(row), layout)],
        f"part long, {_layout_schema(layout)}",
    )
    return mapped.groupBy("part").applyInArrow(reduce_partition, schema)


def query_partitions(
    blocks: DataFrame,
    request_func: Callable[[Row], tuple[np.ndarray, Arrays]],
    request_layout: Layout,
    response_func: Callable[[Arrays, Row | None], Arrays],
    response_layout: Layout,
    table: DataFrame | None = None,
) -> DataFrame:
    """Run each block's lookups against the hash partitions. Return each `block` with its packed `answers` in request order.

    `request_func` follows the same contract as `map_func` in `build_partitioned_table`. `response_func` receives all
    requests for one partition and that partition's row of `table`, if any. It returns arrays matching `response_layout`,
    with one element per request.
    """

    def build_requests(block: Row) -> Iterator[Mapping]:
        messages = _partition_messages(*request_func(block), request_layout)
        yield {"block": pa.repeat(block["block"], len(messages["part"])), **messages}

    def respond(requests: pa.Table, table_row: Row | None) -> pa.Table:
        name, dtype = next(iter(request_layout.items()))
        lengths = (
            pc.binary_length(requests[name]).to_numpy() // np.dtype(dtype).itemsize
        )
        responses = _serialize_arrays(
            response_func(_deserialize_arrays(requests, request_layout), table_row),
            lengths,
            response_layout,
        )
        return pa.table(
            {"block": requests["block"], "part": requests["part"], **responses}
        )

    def respond_from_table(requests: pa.Table, table_rows: pa.Table) -> pa.Table:
        return respond(
            requests, table_rows.to_struct_array()[0] if len(table_rows) else None
        )

    def merge_responses(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": group["block"][:1],
                "answers": [
                    pack(_deserialize_arrays(group.sort_by("part"), response_layout))
                ],
            }
        )

    grouped_requests = flat_map_rows(
        blocks,
        build_requests,
        f"block long, part long, {_layout_schema(request_layout)}",
    ).groupBy("part")
    schema = f"block long, part long, {_layout_schema(response_layout)}"
    if table is None:
        responses = grouped_requests.applyInArrow(
            lambda requests: respond(requests, None), schema
        )
    else:
        responses = grouped_requests.cogroup(table.groupBy("part")).applyInArrow(
            respond_from_table, schema
        )
    return responses.groupBy("block").applyInArrow(
        merge_responses, "block long, answers binary"
    )


def _layout_schema(layout: Layout) -> str:
    return ", ".join(f"{name} binary" for name in layout)


def _partition_messages(
    partition_ids: np.ndarray, arrays: Arrays, layout: Layout
) -> dict:
    """Build one message per partition. Empty input produces one empty message so that every block gets a response."""
    starts = (
        np.flatnonzero(run_starts(partition_ids))
        if len(partition_ids)
        else np.zeros(1, np.int64)
    )
    return {
        "part": np.append(partition_ids, 0)[starts],
        **_serialize_arrays(arrays, np.diff(starts, append=len(partition_ids)), layout),
    }


def _serialize_arrays(
    arrays: Arrays, lengths: np.ndarray, layout: Layout
) -> dict[str, pa.Array]:
    typed_arrays = {
        name: np.ascontiguousarray(arrays[name], dtype)
        for name, dtype in layout.items()
    }
    return {
        name: split_buffer(array, lengths * array.itemsize)
        for name, array in typed_arrays.items()
    }


def _deserialize_arrays(messages: pa.Table, layout: Layout) -> Arrays:
    return {
        name: np.frombuffer(b"".join(messages[name].to_pylist()), dtype)
        for name, dtype in layout.items()
    }
