"""Tests for compact windows and passage deduplication, using brute-force references and injected duplicates."""

import numpy as np
import pytest

from shelfwatch.llm import blocks, queries
from shelfwatch.llm.arrays import segment_offsets, mix
from shelfwatch.llm.compact_windows import compact_windows, token_ranks
from shelfwatch.llm.frames import join_findings
from shelfwatch.llm.passages import PassageRules, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    random_words,
    word_ngrams,
    with_clashing_columns,
    words_of,
)

PASSAGE = random_words(120, 0)


def pad_with_random_words(passage, seed):
    return " ".join(
        [*random_words(70, seed), *passage, *random_words(30, -seed - 1000)]
    )


@pytest.mark.parametrize("alphabet", [1, 4, 1000])
def test_each_long_subsequence_is_in_one_window_centred_on_its_minimum_rank(alphabet):
    sizes, width = np.array([40, 0, 5, 6, 25]), 6
    tokens = mix(
        np.random.default_rng(1)
        .integers(1, alphabet + 1, sizes.sum())
        .astype(np.uint64)
    )
    windows = compact_windows(tokens, sizes, width, 1)
    ranks = token_ranks(tokens, 0)
    bounds = segment_offsets(sizes)
    for doc_start, doc_end in zip(bounds, bounds[1:]):
        for start, end in (
            (start, end)
            for start in range(doc_start, doc_end)
            for end in range(start + width, doc_end + 1)
        ):
            covers_range = (windows.left <= start) & (end <= windows.right)
            is_match = covers_range & (start <= windows.centre) & (windows.centre < end)
            assert ranks[windows.centre[is_match]].tolist() == [ranks[start:end].min()]


def test_single_repeated_token_produces_few_windows():
    assert (
        len(
            compact_windows(np.ones(100_000, np.uint64), np.array([100_000]), 46, 1).key
        )
        < 5000
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4000)
    with_substitution = [*PASSAGE[:60], "changed", *PASSAGE[61:]]
    with_insertion = [*PASSAGE[:60], "inserted", *PASSAGE[60:]]
    heavily_edited = [
        "other" if position % 15 == 0 else word for position, word in enumerate(PASSAGE)
    ]
    injected = [
        PASSAGE,
        PASSAGE,
        with_substitution,
        with_insertion,
        PASSAGE[:50],
        PASSAGE[:49],
        heavily_edited,
        random_words(60, 5000) * 2,
    ]
    texts = [
        pad_with_random_words(passage, seed) for seed, passage in enumerate(injected, 1)
    ]
    texts += [
        f"{random_text(100_000, 99)}\n{' '.join(PASSAGE).replace('w', 'W')}",
        *EDGE_CASE_TEXTS,
    ]

    docs = with_clashing_columns(make_corpus(spark, texts), "spans", "Source_ids")
    rows = sorted(remove_repeated_passages(docs).collect())
    assert [row.n_removed_words for row in rows[:9]] == [
        0,
        120,
        120,
        121,
        50,
        0,
        0,
        0,
        120,
    ]
    assert [row.shares_passage for row in rows[:9]] == [True] * 5 + [False] * 3 + [True]
    assert (
        rows[1].source_ids,
        [texts[1][start:end] for start, end in rows[1].spans],
    ) == ([0], [" ".join(PASSAGE)])
    assert words_of(rows[1].clean_text) == words_of(pad_with_random_words([], 2))
    assert all(row.clean_text == row.text for row in rows if not row.n_removed_words)
    assert preserves_clashing_columns(rows)


def test_detects_duplicate_when_all_shingles_appear_in_earlier_fragments(spark):
    fragments = [
        f"{random_text(10, offset)} {' '.join(PASSAGE[offset - 20 : offset + 20])} x"
        for offset in range(20, 100, 3)
    ]
    texts = [
        *fragments,
        pad_with_random_words(PASSAGE[35:85], 500),
        pad_with_random_words(PASSAGE[35:85], 501),
    ]
    rows = sorted(
        remove_repeated_passages(
            make_corpus(spark, texts), PassageRules(hash_functions=2)
        ).collect()
    )
    assert [row.n_removed_words for row in rows] == [0] * (len(texts) - 1) + [50]
    assert rows[-1].source_ids == [len(fragments)]


def reference_removed_words(texts):
    """Yield each text's removed word count by comparing every 50-word window with all windows of earlier texts."""
    earlier_windows = []
    for text in texts:
        windows, matched = word_ngrams(word_ngrams(words_of(text), 5), 46), set()
        for start, window in enumerate(windows):
            shingles = set(window)
            for other in (
                other
                for other in earlier_windows
                if len(shingles & other) >= 0.75 * len(shingles | other)
            ):
                shared_positions = [
                    start + offset
                    for offset, shingle in enumerate(window)
                    if shingle in other
                ]
                matched.update(range(shared_positions[0], shared_positions[-1] + 1))
        earlier_windows += map(set, windows)
        yield len(
            {
                position + offset
                for position in matched
                if matched.issuperset(range(position, position + 46))
                for offset in range(50)
            }
        )


def changed(passage, *positions):
    return [
        f"changed{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def test_near_duplicates_after_fragments_and_less_similar_variants_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    texts = []
    # The passages and their edited variants are synthetic test data.
    for seed in range(1, 5):
        passage = random_words(60, 7000 + seed)
        texts += [
            f"{random_text(10, 100 * seed + offset)} {' '.join(passage[offset : offset + 40])} x"
            for offset in range(0, 21, 2)
        ]
        heavily_edited = [
            changed(passage, *range(start, 60, 20)) for start in (2, 9, 16)
        ]
        variants = [
            *heavily_edited,
            passage,
            changed(passage, 30),
            changed(passage, 30, 22),
        ]
        texts += [
            f"{random_text(3, 100 * seed + n)} {' '.join(words)}"
            for n, words in enumerate(variants, 50)
        ]

    rows = sorted(remove_repeated_passages(make_corpus(spark, texts)).collect())
    assert [row.n_removed_words for row in rows] == list(reference_removed_words(texts))
    assert [(row.n_removed_words, row.source_ids) for row in rows[-2:]] == [
        (60, [row.doc_id]) for row in rows[-3:-1]
    ]


def test_handles_many_copies_duplicate_rows_and_null_ids(spark):
    ids = [5, 5, None, *range(6, 300)]
    rows = remove_repeated_passages(
        make_corpus(spark, [" ".join(PASSAGE)] * len(ids), ids)
    ).collect()
    assert len(rows) == len(ids)
    assert [row.doc_id for row in rows if row.clean_text] == [5, 5]
    assert {tuple(row.source_ids) for row in rows if not row.clean_text} == {(5,)}


def test_aggregated_findings_do_not_grow_with_duplicate_rows(spark, monkeypatch):
    captured_pieces = []

    def spy_join_findings(docs, row_key, findings):
        captured_pieces.extend(row.pieces for row in findings.collect())
        return join_findings(docs, row_key, findings)

    monkeypatch.setattr("shelfwatch.llm.passages.join_findings", spy_join_findings)
    ids = [1, 2, *[3] * 200]
    remove_repeated_passages(make_corpus(spark, [" ".join(PASSAGE)] * len(ids), ids))
    assert sorted(captured_pieces) == [[], [(0, 120)], [(0, 120)]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_query_removes_all_exact_duplicates_and_only_previously_seen_passages(
    spark, samples
):
    texts = dict(
        queries.read_table(spark, samples, "documents")
        .select("doc_id", "text")
        .collect()
    )
    seen_hashes = set()
    seen_shingles = set()
    total_removed = 0
    for row in sorted(queries.repeated_passages(spark, samples).collect()):
        text = texts[row.doc_id]
        bounds = [0, *(offset for span in row.spans for offset in span), len(text)]
        retained_segments = (
            words_of(text[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        )
        retained_hashes = {
            hash(window)
            for segment in retained_segments
            for window in word_ngrams(segment, 50)
        }
        assert not retained_hashes & seen_hashes
        for removed_shingles in (
            word_ngrams(words_of(text[start:end]), 5) for start, end in row.spans
        ):
            assert len(removed_shingles) >= 46 and sum(
                shingle in seen_shingles for shingle in removed_shingles
            ) >= 0.75 * len(removed_shingles)
        seen_hashes |= retained_hashes
        seen_shingles.update(word_ngrams(words_of(text), 5))
        total_removed += row.n_removed_words
    assert total_removed > 10_000
