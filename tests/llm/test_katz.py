"""Tests for the Katz backoff model against a token-by-token reference implementation."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from shelfwatch.llm import blocks, queries
from shelfwatch.llm.katz import fit_katz_model, score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    word_ngrams,
    with_clashing_columns,
    words_of,
)

END, UNKNOWN = " end", " unknown"


def ngrams(text, length):
    return word_ngrams([*[END] * (length - 1), *words_of(text), END], length)


def reference_model(texts, order):
    """Return the next-word counts for each context and a function that computes P(word | context)."""
    next_word_counts = defaultdict(Counter)
    counts_of_counts = {}
    for length in range(1, order + 1):
        counts = Counter(gram for text in texts for gram in ngrams(text, length))
        counts_of_counts[length - 1] = Counter(counts.values())
        for gram, count in counts.items():
            next_word_counts[gram[:-1]][gram[-1]] = count

    def discount_count(count, histogram):
        if count > 5 or histogram[1] in (0, 6 * histogram[6]):
            return count
        cutoff_correction = 6 * histogram[6] / histogram[1]
        factor = (
            (count + 1) * histogram[count + 1] / (count * histogram[count])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * factor if 0 < factor < 1 else count

    @cache
    def distribution(context):
        discounted = {
            word: discount_count(count, counts_of_counts[len(context)])
            for word, count in next_word_counts[context].items()
        }
        total = next_word_counts[context].total() + (
            discounted == dict(next_word_counts[context])
        )
        backoff_mass = (
            1 - sum(probability(word, context[1:]) for word in discounted)
            if context
            else 1
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / backoff_mass

    def probability(word, context):
        observed_probs, backoff_weight = distribution(context)
        return observed_probs.get(word) or backoff_weight * (
            probability(word, context[1:]) if context else 1
        )

    return next_word_counts, probability


def reference_scores(training_texts, texts, order):
    next_word_counts, probability = reference_model(training_texts, order)
    unigram_counts = next_word_counts[()]
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    for grams in (ngrams(text, order) for text in texts):
        base_score = sum(
            log10((unigram_counts[gram[-1]] + 0.5) / smoothed_total) for gram in grams
        )
        score = sum(log10(probability(gram[-1], gram[:-1])) for gram in grams)
        yield pytest.approx(
            (
                len(grams),
                sum(gram[-1] in unigram_counts for gram in grams),
                base_score,
                score,
            ),
            rel=1e-9,
        )


TRAINING_TEXTS = [
    *(random_text(40, seed, 5 + seed * seed) for seed in range(40)),
    *["always these words"] * 9,
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    texts = [*TRAINING_TEXTS, "always other words", random_text(50_000, 77, 400)]
    model = fit_katz_model(
        with_clashing_columns(
            make_corpus(spark, TRAINING_TEXTS, [None] * len(TRAINING_TEXTS))
        ),
        order,
    )
    rows = sorted(
        score_texts(
            with_clashing_columns(make_corpus(spark, texts), "score"), model
        ).collect()
    )
    assert [row[1:] for row in rows] == list(
        reference_scores(TRAINING_TEXTS, texts, order)
    )


def test_reference_probabilities_sum_to_one_per_context():
    next_word_counts, probability = reference_model(TRAINING_TEXTS, 3)
    vocabulary = [*next_word_counts[()], UNKNOWN]
    for context in [
        *list(next_word_counts)[::15],
        ("always", "these"),
        ("never", "seen"),
    ]:
        assert sum(probability(word, context) for word in vocabulary) == pytest.approx(
            1, abs=1e-12
        )


def test_handles_empty_input_and_duplicate_rows(spark):
    model = fit_katz_model(make_corpus(spark, []))
    assert (
        score_texts(make_corpus(spark, ["a b", "a b"], [None, None]), model).collect()
        == [(None, 3, 0, 0, 0)] * 2
    )
    assert score_texts(make_corpus(spark, []), model).collect() == []


def test_query_fits_on_training_fold_only(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(queries.read_table(spark, data_dir, "documents").collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    training_texts = [
        doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = sorted(queries.language_model_scores(spark, data_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(words_of(text)) + 1 for text in training_texts)
    }
    scores = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    assert scores == list(
        reference_scores(training_texts, [doc.text for doc in docs], 2)
    )
