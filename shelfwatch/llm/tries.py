"""Assigns node ids in the trie of a word table that may be far too large for one task.

Words are range-partitioned into ranges of similar size, so even a prefix shared by most of them is spread over many
tasks. Any node that spans two ranges lies on the path of a range's first word. Those few boundary paths get their ids
first, and each range then assigns its remaining ids independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfwatch.llm.arrays import (
    segment_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from shelfwatch.llm.frames import ScratchSpace

# Number of low bits that identify a node within its range. The higher bits identify the range.
RANGE_BITS = 32

PATH_SCHEMA = "id long, nodes array<long>, doubled array<boolean>"
BOUNDARY_SCHEMA = (
    "range int, first_path array<long>, next_word string, next_path array<long>"
)


def build_trie_paths(
    words: DataFrame, range_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each word's `id` and trie `nodes`, one per code point. `word` values must be distinct and non-empty.

    Two nodes have the same id if and only if they represent the same prefix. A path may be truncated, but only where no
    other word shares it. `doubled` flags the nodes whose character is immediately repeated in the word.
    """
    partitioned = scratch.save(
        words.repartitionByRange(range_count, "word").withColumn(
            "range", spark_partition_id()
        )
    )
    first_words = partitioned.groupBy("range").agg(F.min("word").alias("word"))
    boundaries = scratch.save(
        first_words.repartition(1).mapInArrow(
            _assign_boundary_node_ids, BOUNDARY_SCHEMA
        )
    )
    paths = scratch.save(
        partitioned.groupBy("range")
        .cogroup(boundaries.groupBy("range"))
        .applyInArrow(_assign_range_node_ids, PATH_SCHEMA)
    )
    scratch.discard(partitioned, boundaries)
    return paths


def assign_node_ids(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, word lengths and node id of each code point for an array of sorted words.

    Each word reuses the nodes of its common prefix with the previous word and creates the rest. A node's id is the
    position of the code point that created it.
    """
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    depths = concat_ranges(np.zeros_like(lengths), lengths)
    positions = np.arange(len(code_points))
    previous_lengths = np.repeat(np.concatenate([[0], lengths[:-1]]), lengths)
    is_mismatch = (depths >= previous_lengths) | (
        code_points != code_points[positions - previous_lengths]
    )
    is_new = (
        np.maximum.accumulate(np.where(is_mismatch, positions, -1))
        >= positions - depths
    )

    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
    )
    node_ids = np.empty_like(positions)
    node_ids[depth_order] = depth_order[
        np.maximum.accumulate(np.where(is_new[depth_order], positions, 0))
    ]
    return code_points, lengths, node_ids


def _assign_boundary_node_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Given each range's first word, yield that word's path along with the next range's first word and path."""
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        first_words = pa.concat_batches(non_empty_batches).sort_by("word")
        _, lengths, node_ids = assign_node_ids(first_words["word"])
        paths = to_list_array(node_ids, lengths)
        next_indices = pa.array([*range(1, len(first_words)), None], pa.int64())
        columns = [
            first_words["range"],
            paths,
            first_words["word"].take(next_indices),
            paths.take(next_indices),
        ]
        yield pa.record_batch(
            columns, names=["range", "first_path", "next_word", "next_path"]
        )


def _assign_range_node_ids(words: pa.Table, borders: pa.Table) -> pa.Table:
    words, (boundary,) = words.sort_by("word"), borders.to_pylist()
    words_with_next = pa.chunked_array(
        [*words["word"].chunks, *borders["next_word"].drop_null().chunks]
    )
    code_points, lengths, local_ids = assign_node_ids(words_with_next.combine_chunks())
    offsets = segment_offsets(lengths)

    global_ids = np.arange(len(local_ids)) + ((boundary["range"] + 1) << RANGE_BITS)
    is_shared = np.bincount(local_ids, minlength=len(local_ids)) > 1
    boundary_ids = np.concatenate(
        [local_ids[: offsets[1]], local_ids[offsets[len(words)] :]]
    )
    global_ids[boundary_ids], is_shared[boundary_ids] = (
        boundary["first_path"] + (boundary["next_path"] or []),
        True,
    )

    is_doubled = code_points == np.roll(code_points, -1)
    is_doubled[offsets[1:] - 1] = False
    shared_indices = np.flatnonzero(is_shared[local_ids[: offsets[len(words)]]])
    depths = np.bincount(segment_ids(lengths)[shared_indices], minlength=len(words))
    paths = {
        "nodes": to_list_array(global_ids[local_ids[shared_indices]], depths),
        "doubled": to_list_array(is_doubled[shared_indices], depths),
    }
    return pa.table({"id": words["id"], **paths})
