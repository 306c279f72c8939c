"""Tests for parity bitmap filters against exact pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import expr, struct

from shelfwatch.llm.bitmaps import (
    envelope_aggregates,
    may_match,
    may_match_envelope,
    parity_bitmaps,
)
from shelfwatch.operators.frames import create_local_df

JACCARD_THRESHOLD = Fraction(3, 4)


@pytest.fixture(scope="module")
def sets():
    """Build sliding-window sets, from far smaller to far larger than the bitmap width. Some pairs are exactly at the threshold."""
    rng = random.Random(0)
    elements = [rng.getrandbits(64) - (1 << 63) for _ in range(6000)]
    return [
        set(elements[shift * stride :][: 14 * stride])
        for stride in (1, 10, 300)
        for shift in range(6)
    ]


@pytest.fixture(scope="module")
def bitmaps(spark, sets):
    rows = (
        {"node": node, "size": len(shingles), "shingles": list(shingles)}
        for node, shingles in enumerate(sets)
    )
    bitmaps_df = parity_bitmaps(
        create_local_df(spark, rows, "node long, size long, shingles array<long>"),
        JACCARD_THRESHOLD,
    )
    return bitmaps_df.withColumn("family", expr("node DIV 6"))


def find_similar_pairs(sets):
    pairs = product(enumerate(sets), repeat=2)
    return {
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) >= JACCARD_THRESHOLD * len(left | right)
    }


def test_filter_keeps_all_similar_pairs_and_prunes_dissimilar_small_sets(sets, bitmaps):
    pairs_df = bitmaps.join(
        bitmaps.select("family", struct("*").alias("other")), "family"
    )
    candidates = set(
        pairs_df.filter(may_match("other")).select("node", "other.node").collect()
    )
    assert (0, 2) in find_similar_pairs(sets) <= candidates
    assert all(
        len(sets[node]) > 1000 for node, _ in candidates - find_similar_pairs(sets)
    )


def test_envelope_filter_keeps_matches_of_every_group_member(sets, bitmaps):
    envelopes_df = bitmaps.groupBy("family", expr("node DIV 2 AS group")).agg(
        *envelope_aggregates()
    )
    candidates = set(
        bitmaps.join(envelopes_df, "family")
        .filter(may_match_envelope())
        .select("node", "group")
        .collect()
    )
    assert {(a, b // 2) for a, b in find_similar_pairs(sets)} <= candidates
    assert (0, 2) not in candidates
