"""Tests for source mixing against reference water-filling and bisection implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.mixing import (
    TOLERANCE_TOKENS,
    mix_sources,
    explode_copies,
    round_rates,
)
from shelfwatch.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    with_clashing_columns,
    words_of,
)


def make_weights_df(spark, *weights):
    return create_local_df(
        spark,
        (dict(zip(("source", "weight"), row)) for row in weights),
        "source string, weight double",
    )


def make_sized_docs(spark, sizes):
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = (
        {"doc_id": doc_id, "source": source, "tokens": size}
        for doc_id, (source, size) in enumerate(pairs)
    )
    return create_local_df(spark, rows, "doc_id long, source string, tokens long")


def reference_targets(sizes, weights, budget=1.5, max_copies=2):
    targets, remaining_tokens = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_tokens
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: max_copies * sizes[source]
            for source in unallocated
            if shares[source] > max_copies * sizes[source]
        }
        targets, remaining_tokens = targets | (
            capped or shares
        ), remaining_tokens - sum(capped.values())
    return targets


def reference_rates(sizes, target, max_copies=2):
    low, high = -50.0, 50.0
    for _ in range(100):
        rates = np.exp(
            np.minimum((low + high) / 2 * np.array(sizes), math.log(max_copies))
        )
        low, high = (
            ((low + high) / 2, high)
            if rates @ sizes < target
            else (low, (low + high) / 2)
        )
    return rates


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_query_matches_reference_targets_and_rates(spark, samples):
    docs = queries.read_table(spark, samples, "documents").collect()
    rows = queries.source_mix(spark, samples).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc.doc_id, len(words_of(doc.text))) for doc in docs
    )
    rows_by_source = group_by_source(rows)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        rates = reference_rates([row.size for row in source_rows], targets[source])
        assert (
            sum(
                row.size * abs(row.rate - rate) for row, rate in zip(source_rows, rates)
            )
            <= TOLERANCE_TOKENS
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size) and abs(row.copies - row.rate) < 1
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.002
        )


def test_extreme_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sizes = {
        "ties": [7] * 20_000,
        "one giant": [10**6, *(rng.randint(1, 30) for _ in range(3000))],
        "nearly full": [1, 2, 3, *(int(rng.paretovariate(1) * 20) for _ in range(500))],
        "starved": [int(rng.paretovariate(1) * 20) for _ in range(500)],
    }
    sampling_ratios = {
        "ties": 0.37,
        "one giant": 2.95,
        "nearly full": 2.999,
        "starved": 0.001,
    }
    targets = {
        source: sampling_ratios[source] * sum(doc_sizes)
        for source, doc_sizes in sizes.items()
    }
    budget = sum(targets.values()) / sum(map(sum, sizes.values()))
    coalesced_rows, repartitioned_rows = (
        sorted(
            mix_sources(
                docs, make_weights_df(spark, *targets.items()), budget, 3, "tokens"
            ).collect()
        )
        for docs in (
            make_sized_docs(spark, sizes).coalesce(1),
            make_sized_docs(spark, sizes).repartition(5),
        )
    )
    assert coalesced_rows == repartitioned_rows
    for source, source_rows in group_by_source(coalesced_rows).items():
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            targets[source], abs=0.51
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], abs=11
        )
        assert max(row.copies for row in source_rows) <= 3


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 500), st.tuples(st.integers(1, 5), st.floats(0, 2)), min_size=1
    )
)
def test_rounding_error_is_at_most_half_the_largest_document(size_groups):
    sizes = np.array(sorted(size_groups, reverse=True))
    doc_counts, rates = (
        np.array([size_groups[size][field] for size in sizes]) for field in range(2)
    )
    quotas = round_rates(sizes, doc_counts, rates)
    assert ((quotas >= 0) & (quotas <= np.where(rates % 1 > 0, doc_counts, 0))).all()
    assert abs(sizes @ (quotas - doc_counts * (rates % 1))) <= sizes[0] / 2 + 1e-6


def test_handles_edge_case_rows_and_weights(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000,
        *["a b"] * 4,
        "no weight",
        "negative",
        "not a number",
        None,
    ]
    sources = [
        *[None] * (len(EDGE_CASE_TEXTS) + 1),
        *[""] * 4,
        "unlisted",
        "negative",
        "nan",
        "wordless",
    ]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [None] * len(texts), source=sources),
        "Size",
        "copies",
        "serial",
    )
    weights = [
        (None, 1.0),
        ("", 0.5),
        ("", 0.5),
        ("negative", -1.0),
        ("nan", math.nan),
        ("wordless", 9.0),
        ("x", 9.0),
    ]
    mixed = mix_sources(docs, make_weights_df(spark, *weights), budget=5)
    rows = mixed.collect()
    expected = [
        (text, 2 if words_of(text) and not source else 0)
        for text, source in zip(texts, sources)
    ]
    assert Counter((row.text, row.copies) for row in rows) == Counter(
        expected
    ) and preserves_clashing_columns(rows)
    assert Counter(
        row.copy for row in explode_copies(mixed).filter("source = ''").collect()
    ) == {0: 4, 1: 4}


def test_duplicate_rows_are_rounded_individually(spark):
    docs = make_corpus(spark, ["a b"] * 10, [1] * 10, source=["a"] * 10)
    assert Counter(
        row.copies
        for row in mix_sources(docs, make_weights_df(spark, ("a", 1.0))).collect()
    ) == {1: 5, 2: 5}


def test_handles_empty_input_and_rejects_negative_budget(spark, tmp_path):
    make_corpus(spark, [], source=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.source_mix(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        mix_sources(
            make_corpus(spark, [], source=[]), make_weights_df(spark), budget=-1
        )
