"""Tests for tokenization, cutting-stock planning and sequence packing, using exact round trips."""

import os
import re
import zlib
from collections import Counter
from itertools import accumulate, groupby, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import queries, tokens
from shelfwatch.llm.cutting_stock import (
    length_ceilings,
    plan_patterns,
    solve_relaxation,
)
from shelfwatch.llm.packing import assemble_sequences, pack_pieces
from shelfwatch.llm.tokens import (
    DEFAULT_TOKENIZER,
    FragmentEncoder,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "'",
    "the",
    "É",
    "7",
    ".",
    ",",
    "😀",
    "<|endoftext|>",
]


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts):
    encodings = Tokenizer.from_str(definition()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoder_matches_tokenizer_ids(name):
    encoder = FragmentEncoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=6,
        )
    )
    def assert_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
        ] == expected

    assert_ids_match()


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, pattern_counts = solve_relaxation(lengths, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452.25, rel=2e-4)
    assert pattern_counts @ patterns == pytest.approx(demand)


def test_patterns_beat_best_fit_decreasing():
    # On this input, best-fit decreasing needs 11/9 of the optimal number of bins.
    assert (
        sum(plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100).values())
        == 9000
    )


@settings(max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 20) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly(demand):
    plan = plan_patterns(demand, 64)
    supplied = Counter()
    for pattern, copies in plan.items():
        supplied.update(
            {length: count * copies for length, count in Counter(pattern).items()}
        )
    assert supplied == demand and all(sum(pattern) <= 64 for pattern in plan)


@settings(max_examples=60)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=6))
def test_plan_bin_count_is_bounded_by_repeated_brute_force_packing(lengths):
    def count_bins(order):
        bin_loads = accumulate(
            order, lambda load, length: load + length if load + length <= 20 else length
        )
        return sum(map(int.__eq__, bin_loads, order))

    plan = plan_patterns(
        {length: 1000 * count for length, count in Counter(lengths).items()}, 20
    )
    assert (
        50 * sum(lengths)
        <= sum(plan.values())
        <= 1000 * min(map(count_bins, permutations(lengths))) + len(lengths)
    )


def test_rounds_up_rare_lengths_and_preserves_common_lengths():
    assert length_ceilings({1: 900, 9: 500, 10: 1, 100: 2, 103: 1}, 3) == {
        1: 1,
        9: 9,
        10: 103,
        100: 103,
        103: 103,
    }


@pytest.mark.parametrize(
    ("length", "sequences"),
    [("1", 20), ("9", 177), ("1 + id % 20", 206), ("1 + id % 400", 3930)],
)
def test_short_pieces_leave_little_padding(spark, length, sequences):
    pieces = spark.range(40_000).selectExpr(
        "id AS doc_id", "0L AS start", f"bigint({length}) AS length"
    )
    token_counts = dict(
        pack_pieces(pieces).groupBy("sequence_id").sum("length").collect()
    )
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and len(token_counts) <= sequences
        and max(token_counts.values()) <= 2048
    )


def test_token_ids_are_shuffled_once(spark, capsys):
    pack_pieces(
        tokenize_into_pieces(make_corpus(spark, ["a b", "c"]), 8, 1), 8
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("ids#" in columns for columns in exchange_inputs) == 1


def test_oversized_text_and_full_cache_do_not_change_token_ids(spark, monkeypatch):
    texts = ["before", random_text(500, 1) * (tokens.BATCH_BYTES // 6000), "after"]
    pieces = sorted(
        tokenize_into_pieces(make_corpus(spark, texts), 1 << 30, 1).collect()
    )
    assert len(texts[1].encode()) > tokens.BATCH_BYTES
    assert [
        np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    ] == reference_token_ids(texts)

    monkeypatch.setattr(tokens, "CACHED_FRAGMENTS", 20)
    encoder, texts = FragmentEncoder(definition()), [
        random_text(50, seed, 80) for seed in range(5)
    ]
    assert [
        [*encoder.encode(pa.array([text]))[0], 1] for text in texts
    ] == reference_token_ids(texts)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(5000, 0),
        *["a tie"] * 50,
        *(random_text(size, size) for size in range(60)),
    ]
    docs = with_clashing_columns(make_corpus(spark, texts))
    packed = pack_pieces(tokenize_into_pieces(docs, 100, 1), 100, length_classes=32)
    sequences = sorted(assemble_sequences(packed, 0x010203, 100).collect())
    pieces = []
    for i, sequence in enumerate(sequences):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (sequence.sequence_id, ids[sequence.n_tokens :]) == (
            i,
            [0x010203] * (100 - sequence.n_tokens),
        )
        pieces += [
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        ]
    by_document = groupby(sorted(pieces), lambda piece: piece[0])
    documents = [
        [token for *_, ids in doc_pieces for token in ids]
        for _, doc_pieces in by_document
    ]
    assert documents == reference_token_ids(texts)


def test_handles_edge_case_pieces(spark):
    pieces = tokenize_into_pieces(
        make_corpus(spark, ["a", "a", "a", None], [1, 1, None, None]), 8, 1
    )
    rows = pack_pieces(with_clashing_columns(pieces, "size", "Offset"), 8).collect()
    assert sorted((row.offset, row.length) for row in rows) == [
        (0, 2),
        (2, 2),
        (4, 2),
        (6, 1),
    ]
    assert {row.sequence_id for row in rows} == {0}
    assert preserves_clashing_columns(rows)
    assert queries.packing_layout(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, 1)


def test_query_packs_every_token_once_with_little_padding(spark, samples):
    docs = sorted(queries.read_table(spark, samples, "documents").collect())
    expected = [
        (doc.doc_id, start, len(piece), zlib.crc32(np.array(piece, "<u4")), len(ids))
        for doc, ids in zip(docs, reference_token_ids([doc.text for doc in docs]))
        for start, piece in (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
    ]
    rows = sorted(
        queries.packed_sequences(spark, samples).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    assert sorted(row[:5] for row in rows) == expected
    for sequence in (
        list(group) for _, group in groupby(rows, lambda row: row.sequence_id)
    ):
        *offsets, total = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and total <= 2048
    assert sum(row.length for row in rows) >= 0.99 * 2048 * (rows[-1].sequence_id + 1)
