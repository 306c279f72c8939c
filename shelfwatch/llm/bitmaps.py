"""Parity bitmaps, which prove two sets too different without reading them (Sandes, Teodoro and Melo, 2020).

Every element of a set flips one bit. Elements of both sets flip the same bits in both, so two bitmaps differ in at
most as many bits as the sets differ in elements. The bound never rules out a similar pair. It stops ruling out others
once similar sets may differ in more elements than half the bits.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, col, expr

from shelfwatch.llm.arrays import segment_ids

# A bitmap is this many 64-bit columns, which generated code compares without a loop.
BITMAP_WORDS = 8

BITMAP_COLUMNS = [f"bits{word}" for word in range(BITMAP_WORDS)]
BITMAP_SCHEMA = ", ".join(f"{name} long" for name in ("node", "slack", *BITMAP_COLUMNS))


def parity_bitmaps(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """The `BITS` of each `node`'s `shingles`, which may leave out those of its `size` that no other set has.

    Two sets with a Jaccard similarity of `ratio` differ in at most as many listed shingles as their `slack` adds up to.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["shingles"].value_lengths().to_numpy()
            bits = batch["shingles"].flatten().to_numpy() % (64 * BITMAP_WORDS)
            words = np.zeros((BITMAP_WORDS, len(batch)), np.int64)
            np.bitwise_xor.at(
                words.reshape(-1),
                bits // 64 * len(batch) + segment_ids(counts),
                1 << bits % 64,
            )
            twice_common = (
                2
                * batch["size"].to_numpy()
                * ratio.numerator
                // (ratio.numerator + ratio.denominator)
            )
            yield pa.record_batch(
                [batch["node"], counts - twice_common, *words],
                names=["node", "slack", *BITMAP_COLUMNS],
            )

    return sets.select("node", "size", "shingles").mapInArrow(describe, BITMAP_SCHEMA)


def envelope_aggregates() -> list[Column]:
    """Aggregates over a group of bitmaps: the bits that are set in all and in any of them, and their largest slack."""
    in_all = (bit_and(name).alias(f"all_{name}") for name in BITMAP_COLUMNS)
    in_any = (bit_or(name).alias(f"any_{name}") for name in BITMAP_COLUMNS)
    return [*in_all, *in_any, F.max("slack").alias("most_slack")]


def may_match_envelope() -> Column:
    """Whether a row's bitmap may be that of a partner of some set in the row's `envelope`."""
    differences = (
        expr(f"bit_count(({name} & ~any_{name}) | (~{name} & all_{name}))")
        for name in BITMAP_COLUMNS
    )
    return sum(differences) <= col("slack") + col("most_slack")


def may_match(other: str) -> Column:
    """Whether a row's bitmap and the one in its struct column `other` may be those of similar sets."""
    differences = (
        expr(f"bit_count({name} ^ {other}.{name})") for name in BITMAP_COLUMNS
    )
    return sum(differences) <= col("slack") + col(other)["slack"]
