"""Sharding by histogram sort: range-partitions a corpus into shards of similar byte size with a single shuffle.

Each round computes the exact byte count below a set of probe keys, using a table of only keys and sizes. The next round
refines the intervals whose splitters are still too far from their targets. Only built-in Spark functions are used.
"""

import math
import os
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    substring,
    when,
    xxhash64,
)

from shelfwatch.llm.frames import ScratchSpace, temp_column_name
from shelfwatch.session import materialize

# Size of the length prefix stored with each record's text.
RECORD_OVERHEAD_BYTES = 8

# A sort key concatenates hex-encoded 64-bit integers: the key, the id, a text hash and, if needed, a unique row id.
KEY_DIGITS = 16
MAX_KEY_SENTINEL = "G"

# Each round refines an interval by at least one hex digit, and by more if the probe count stays within this limit.
PROBES_PER_ROUND = 8192


@dataclass(frozen=True, order=True)
class Interval:
    """A histogram bucket with statistics for the rows between two adjacent probe keys."""

    lowest: str
    highest: str
    size: int
    rows: int
    largest: int


@dataclass(frozen=True)
class Splitter:
    """A range boundary: its lowest sort key, the preceding row count, and whether duplicate keys keep it off target."""

    key: str
    rows_below: int
    blocked: bool = False


def record_size(text: Column | str) -> Column:
    """Return a record's size in bytes within a shard. A null text counts only the overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size`, `shard` and `slot` (the consecutive 0-based position in the shard), ordered by the integer `key`.

    The default key is a hash of the id, which randomizes the order. A shard's byte size deviates from the mean by at
    most the fraction `tolerance` or the largest document size, whichever is greater. Rows with the same key are ordered
    by id and stay together unless that would violate this bound. Each shard is sorted as several ranges to keep
    parallelism high when there are few shards.

    Null keys and ids sort first, and null texts count as empty. Duplicate ids are ordered by a hash of the text. If
    rows that tie on all three must be split, the corpus is first materialized with a unique row id, and their relative
    order is arbitrary. Small inputs may leave some shards empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    ranges_per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    sort_columns = (
        xxhash64(id_column) if key is None else key,
        col(id_column),
        xxhash64(text_column),
    )
    sort_key = concat(*map(_to_sortable_string, sort_columns))
    size = record_size(text_column)
    scratch = ScratchSpace(spark, "sharding")
    row_id_col = temp_column_name()

    def compute_splitters(df: DataFrame, key_expr: Column) -> list[Splitter]:
        sizes = scratch.save(df.select(key_expr.alias("key"), size.alias("size")))
        result = find_splitters(
            sizes, shards * ranges_per_shard, tolerance / shards / 2
        )
        scratch.discard(sizes)
        return result

    splitters = compute_splitters(docs, sort_key)
    if any(splitter.blocked for splitter in splitters):
        docs = materialize(docs.withColumn(row_id_col, monotonically_increasing_id()))
        sort_key = concat(sort_key, _to_sortable_string(col(row_id_col)))
        splitters = compute_splitters(docs, sort_key)

    shard_starts = [splitters[i - i % ranges_per_shard] for i in range(len(splitters))]
    slot_offsets = [
        str(splitter.rows_below - start.rows_below)
        for splitter, start in zip(splitters, shard_starts)
    ]
    sort_col = temp_column_name()
    range_col = temp_column_name()
    row_index = row_number().over(Window.partitionBy(range_col).orderBy(sort_col)) - 1
    with_ranges = docs.withColumns({sort_col: sort_key, "size": size}).withColumn(
        range_col, _range_index(col(sort_col), splitters)
    )
    shard_columns = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": get(_array_literal(slot_offsets).cast("array<long>"), col(range_col))
        + row_index,
    }
    return (
        with_ranges.repartitionById(len(splitters), range_col)
        .withColumns(shard_columns)
        .drop(sort_col, range_col, row_id_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find the lower bounds of `num_ranges` ranges of `sizes` (`key`, `size`), to within `tolerance` * total bytes.

    Each round collects up to `PROBES_PER_ROUND` intervals, or 16 per splitter if greater. Hashed keys converge in a few
    rounds.
    """
    intervals = _histogram(sizes, [""])
    total_bytes = sum(interval.size for interval in intervals)
    if not total_bytes:
        return [Splitter("", 0)] * num_ranges
    max_row_size = max(interval.largest for interval in intervals)
    targets = [total_bytes * i // num_ranges for i in range(num_ranges)]

    while True:
        bytes_below = [0, *accumulate(interval.size for interval in intervals)]
        boundaries, to_refine = [], set()
        for target in targets:
            index = bisect_right(bytes_below, target) - 1
            error, boundary = min(
                (target - bytes_below[index], index),
                (bytes_below[index + 1] - target, index + 1),
            )
            off_target = error > tolerance * total_bytes and _can_split(
                intervals[index], max_row_size
            )
            boundaries.append((boundary, off_target))
            if off_target and intervals[index].lowest != intervals[index].highest:
                to_refine.add(intervals[index])
        if not to_refine:
            keys = [*(interval.lowest for interval in intervals), MAX_KEY_SENTINEL]
            rows_below = [0, *accumulate(interval.rows for interval in intervals)]
            return [
                Splitter(keys[boundary], rows_below[boundary], off_target)
                for boundary, off_target in boundaries
            ]
        prefixes = [
            os.path.commonprefix([interval.lowest, interval.highest])
            for interval in to_refine
        ]
        intervals = sorted(
            [*(set(intervals) - to_refine), *_histogram(sizes, prefixes)]
        )


def _can_split(interval: Interval, max_row_size: int) -> bool:
    """Return whether the interval can be split: it must span multiple keys or exceed the largest row size."""
    is_single_key = interval.lowest[:KEY_DIGITS] == interval.highest[:KEY_DIGITS]
    return not is_single_key or interval.size > max_row_size


def _histogram(sizes: DataFrame, prefixes: Sequence[str]) -> list[Interval]:
    """Build a histogram of the rows matching each key prefix, bucketed by the next few hex digits."""
    extra_digits = max(1, int(math.log(PROBES_PER_ROUND / len(prefixes), 16)))
    probes = [
        when(
            substring("key", 1, length).isin(
                [prefix for prefix in prefixes if len(prefix) == length]
            ),
            substring("key", 1, length + extra_digits),
        )
        for length in sorted({len(prefix) for prefix in prefixes})
    ]
    bucketed = sizes.withColumn("probe", coalesce(*probes)).filter(
        col("probe").isNotNull()
    )
    stats = bucketed.groupBy("probe").agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
    )
    return sorted(Interval(*row[1:]) for row in stats.collect())


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed 64-bit integer as an order-preserving hex string."""
    unsigned = coalesce(number.cast("long").bitwiseXOR(lit(-(1 << 63))), lit(0))
    return lpad(F.hex(unsigned), KEY_DIGITS, "0")


def _range_index(sort_key: Column, splitters: Sequence[Splitter]) -> Column:
    """Return the index of the last splitter whose key is <= `sort_key`, using binary search."""
    keys = _array_literal([splitter.key for splitter in splitters])
    steps = lit([1 << power for power in reversed(range(len(splitters).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(get(keys, acc + step) <= sort_key, acc + step).otherwise(
            acc
        ),
    )


def _array_literal(values: Sequence[str]) -> Column:
    """Build an array that appears as a single literal in the query plan, regardless of its length."""
    return split(lit(",".join(values)), ",")
