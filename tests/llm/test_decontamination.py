"""Tests for decontamination, using a brute-force n-gram search as the reference."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import decontamination, queries
from shelfwatch.llm.decontamination import (
    WindowIndex,
    decontaminate,
    find_contamination,
)
from shelfwatch.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    word_ngrams,
    with_clashing_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Synthetic benchmark items: long, short, overlapping, duplicate, empty and with a null ID.
QUESTION = "What is the sum of three and four if three is doubled first"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, f"Tell me: {QUESTION}")] * 2,
    (3, "Été two"),
    (4, None),
    (5, "?!"),
    (None, "lone"),
]
TEXTS = [
    f"Ünï {QUESTION.upper().replace(' ', ', ')}. The end",
    "what is the sum of three and four if",
    "three is doubled first",
    f"{random_text(120_000, 1)} {QUESTION}",
    "Été two; Été TWO été two, a lone word",
    *EDGE_CASE_TEXTS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_corpus(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    ).toDF("item_id", "text")


def reference_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for ngram in word_ngrams(words, min(len(words), 10)) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in (words_of(text, WORD_PATTERN) for text in texts):
        matches = [
            (start, ngram)
            for width in widths
            for start, ngram in enumerate(word_ngrams(words, width))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(words), len(hit_positions), sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in item_ids_by_ngram[ngram] - {None}
            }
        )


@pytest.mark.parametrize("index_text_bytes", [1 << 20, 30])
def test_hits_match_reference_regardless_of_benchmark_chunk_size(
    spark, index_text_bytes
):
    docs = with_clashing_columns(make_corpus(spark, TEXTS), "n_hit", "Spans")
    rows = sorted(
        find_contamination(
            docs, benchmark(spark), index_text_bytes=index_text_bytes
        ).collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        reference_contamination(TEXTS, BENCHMARK_ITEMS)
    )
    assert rows[0].item_ids == ["10", "9"]
    assert [TEXTS[4][start:end] for start, end in rows[4].spans] == [
        "Été two; Été TWO",
        "lone",
    ]
    assert [row.clean_text for row in (rows[0], *rows[5:])] == [
        "Ünï . The end",
        *EDGE_CASE_TEXTS,
    ]
    assert preserves_clashing_columns(rows)


def test_removes_documents_or_spans_depending_on_mode(spark):
    docs = with_clashing_columns(
        make_corpus(spark, [TEXTS[0], "clean", "clean", None], [None, 1, 1, 2]),
        "clean_text",
    )
    filtered_df, spans_removed_df = (
        decontaminate(docs, benchmark(spark), mode) for mode in ("documents", "spans")
    )
    assert filtered_df.columns == spans_removed_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 2]
    assert {row.doc_id: row.text for row in spans_removed_df.collect()} == {
        None: "Ünï . The end",
        1: "clean",
        2: None,
    }


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    index = WindowIndex.of(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 10
    )
    positions, windows = index.occurrences(
        Words.of(pa.array(["x y c d a", "b"]), ALPHANUMERIC)
    )
    assert (positions.tolist(), index.items_of(windows[0])) == ([2], ["2"])


def test_empty_tables(spark):
    assert find_contamination(make_corpus(spark, []), benchmark(spark)).collect() == []
    assert (
        decontaminate(make_corpus(spark, [QUESTION]), benchmark(spark, [])).count() == 1
    )


def test_query_matches_reference(spark, samples):
    docs, items = (
        sorted(queries.read_table(spark, samples, name).collect())
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in reference_contamination(
            [doc.text for doc in docs], items
        )
    ]
    assert [
        row[1:6]
        for row in sorted(queries.benchmark_contamination(spark, samples).collect())
    ] == expected
    assert any(contaminated for *_, contaminated in expected)
