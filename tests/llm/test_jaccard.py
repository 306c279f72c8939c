"""Tests for the size-aware Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from shelfwatch.llm import blocks, frames, queries
from shelfwatch.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    preserves_clashing_columns,
    random_text,
    random_words,
    word_ngrams,
    with_clashing_columns,
    words_of,
)


def reference_components(texts, threshold_percent=75, shingle_words=5):
    """Return each text's distinct shingle count and the lowest text index in its connected component."""
    sets = [
        set(word_ngrams(words, min(len(words), shingle_words))) if words else set()
        for words in map(words_of, texts)
    ]
    sets, roots = [set(map(hash, shingles)) for shingles in sets], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 2 * min(len(left), len(right)) >= max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return [(len(shingles), root) for shingles, root in zip(sets, roots)]


def make_near_duplicate_texts():
    """Build near duplicates above, below and exactly at the threshold, chains, and texts sharing only a template."""
    texts = list(EDGE_CASE_TEXTS) * 2
    chain = random_words(200, 1)
    template = random_text(90, 2)
    for size in (6, 9, 14, 25, 60, 150):
        words = random_words(size, size)
        texts += [
            " ".join(
                apply_random_edits(words, seed % (2 + size // 25), 100 * size + seed)
            )
            for seed in range(25)
        ]
        texts += [" ".join(words[:-n_dropped]) for n_dropped in (1, 2, 5)]
    texts += [" ".join(chain[start : start + 39]) for start in range(0, 150, 5)]
    texts += [
        f"{template} {random_text(suffix_length, 1000 + suffix_length)}"
        for suffix_length in range(10, 40)
    ]
    tie_words = random_words(8, 3)
    return [
        *texts,
        " ".join(tie_words),
        " ".join(tie_words[:7]),
        "ONE two three",
        random_text(60_000, 4),
        random_text(59_000, 4),
    ]


@pytest.mark.parametrize("boundary", [None, 20, 200])
def test_groups_match_brute_force_for_any_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    texts = make_near_duplicate_texts()
    rows = sorted(
        JaccardJoin.of(make_corpus(spark, texts), boundary=boundary).groups().collect()
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == reference_components(
        texts
    )
    assert all(
        row.component_size
        == sum(other.component_id == row.component_id for other in rows)
        for row in rows
    )


def test_dense_unigram_sets_match_brute_force(spark):
    texts = [random_text(3 + seed % 9, seed, 22) for seed in range(300)]
    join = JaccardJoin.of(
        make_corpus(spark, texts), threshold=0.6, shingle_words=1, boundary=5
    )
    assert [
        (row.n_shingles, row.component_id) for row in sorted(join.groups().collect())
    ] == reference_components(texts, 60, 1)

    first_ids = {
        frozenset(text.split()): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    pairs = [
        (*sorted((first_ids[a], first_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
    ]
    assert sorted(join.pairs().collect()) == sorted(
        pair for pair in pairs if pair[2] >= 0.6
    )

    sets = [set(text.split()) for text in texts]
    link_counts = [
        sum(10 * len(a & b) >= 6 * len(a | b) for b in sets) - 1 for a in sets
    ]
    assert [row.n_links for row in sorted(join.link_counts().collect())] == link_counts


def make_templated_pages(count):
    """Build pages from a 78-word template in which every sixth word is a slot with ten possible values."""
    template = random_words(78, 5)
    randrange = random.Random(6).randrange
    slots = range(5, 77, 6)
    return [
        " ".join(
            f"slot{position}value{randrange(10)}" if position in slots else word
            for position, word in enumerate(template)
        )
        for _ in range(count)
    ]


def test_templated_pages_are_pruned_before_shingles_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(frames, "TILE_ROWS", 16)
    pages = make_templated_pages(600)
    texts = [
        *pages,
        *(
            page.replace("slot5v", "new").replace("slot41v", "other")
            for page in pages[:20]
        ),
    ]
    join = JaccardJoin.of(make_corpus(spark, texts))
    assert 20 <= join.candidates().count() <= 40
    assert [
        (row.n_shingles, row.component_id) for row in sorted(join.groups().collect())
    ] == reference_components(texts)


def test_tiled_join_distributes_skewed_key_and_emits_each_match_once(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "TILE_ROWS", 10)
    left = spark.range(70).selectExpr(
        "CASE WHEN id < 60 THEN 0 WHEN id < 68 THEN id END AS key", "id DIV 2 AS a"
    )
    right = spark.range(65).selectExpr(
        "CASE WHEN id < 50 THEN 0 WHEN id < 63 THEN id END AS key", "id AS b"
    )
    joined_rows = (
        frames.tiled_join(left, right, ["key"])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        left.join(right, "key").collect()
    )
    assert len({row.task for row in joined_rows if row.key == 0}) == 3


def test_links_handle_duplicate_rows_null_ids_and_empty_texts(spark):
    text = random_text(100, 1)
    join = JaccardJoin.of(
        make_corpus(
            spark,
            [text, text, f"{text} more", None, "", "alone"],
            [1, 1, None, 2, 3, 4],
        )
    )
    counts = sorted(
        (row.doc_id or 0, row.n_links) for row in join.link_counts().collect()
    )
    assert counts == [(0, 2), (1, 2), (1, 2), (2, 0), (3, 0), (4, 0)]
    assert join.pairs().collect() == [(None, 1, 96 / 97)]


def test_unrelated_sets_with_long_posting_lists_are_small_and_near_duplicates_are_large(
    spark,
):
    short_texts = [random_text(8, seed, 40) for seed in range(2000)]
    near_duplicates = [f"{random_text(200, 0)} copy{i}" for i in range(2000)]
    assert (
        8
        <= JaccardJoin.of(
            make_corpus(spark, short_texts + near_duplicates), shingle_words=1
        ).boundary
        < 100
    )


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(100, 5000, 60), (4, 3, 50), (20, 90, 200), (10, 30, 20)])
        == 20
    )
    assert choose_size_boundary([(4, 3, 3)]) == choose_size_boundary([]) == 0


def test_deduplication_keeps_one_document_per_group(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (1, None),
        (2, None),
    ]
    rows += [(doc_id, f"{text} {doc_id // 2}") for doc_id in range(10, 400)]
    docs = with_clashing_columns(
        make_corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "component_id",
    )
    deduplicated = drop_near_duplicates(docs)
    assert (
        "row_number(), 1, Partial"
        in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    result_rows = deduplicated.collect()
    assert sorted((row.doc_id or 0, row.text) for row in result_rows) == [
        (0, other_text),
        (1, None),
        (2, None),
        (3, text),
    ]
    assert (
        preserves_clashing_columns(result_rows)
        and list(result_rows[0].asDict()) == docs.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    texts = [
        doc.text
        for doc in sorted(queries.read_table(spark, samples, "documents").collect())
    ]
    assert [
        row[1:3]
        for row in sorted(queries.near_duplicate_groups(spark, samples).collect())
    ] == reference_components(texts)


def test_deduplication_keeps_one_document_with_duplicate_or_null_ids(spark):
    texts = [
        f"{random_text(100, seed)} {suffix}" for seed in (1, 2) for suffix in "abc"
    ]
    result_rows = drop_near_duplicates(
        make_corpus(spark, texts, [None] * 3 + [7] * 3)
    ).collect()
    assert sorted(
        (row.doc_id or 0, texts.index(row.text) // 3) for row in result_rows
    ) == [(0, 0), (7, 1)]
