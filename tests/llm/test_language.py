"""Tests for language identification: codewords, decoding and held-out accuracy."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfwatch.llm import queries
from shelfwatch.llm.arrays import GOLDEN_GAMMA
from shelfwatch.llm.language import (
    BUCKET_BITS,
    BUCKETS,
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
    filter_identified,
)
from tests.llm.corpora import (
    make_corpus,
    preserves_clashing_columns,
    with_clashing_columns,
)

# Synthetic languages with disjoint alphabets.
ALPHABETS = dict(zip("abcdefg", ["abc", "def", "ghi", "jkl", "αβγ", "абв", "日本語"]))


def generate_text(language, words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*ALPHABETS] * 10
    texts = [generate_text(label, 60, seed) for seed, label in enumerate(labels, 1)]
    docs = make_corpus(
        spark, [*texts, "unlabelled", None, "123"], lang=[*labels, None, "x", "y"]
    )
    return fit_language_model(with_clashing_columns(docs))


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 20, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codewords = design_codewords(languages)
    assert (np.triu(codewords @ codewords.T, 1) <= 0).all()
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def plain_buckets(text):
    """Return the hash buckets of the 2-, 4- and 6-byte n-grams ending at each word byte or trailing separator."""
    stream = bytes(5) + b"".join(
        word + b"\0" for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    grams = (
        stream[end - order : end]
        for end in range(6, len(stream) + 1)
        for order in (2, 4, 6)
    )
    keys = (int.from_bytes(gram, "little") | len(gram) << 56 for gram in grams)
    return [key * int(GOLDEN_GAMMA) % 2**64 >> 64 - BUCKET_BITS for key in keys]


def reference_bit_weights(profiles, signs):
    smoothing = 0.02 * profiles.mean(axis=0) + 0.05 / BUCKETS
    log_ratios = np.log(
        (profiles[signs > 0].mean(axis=0) + smoothing)
        / (profiles[signs < 0].mean(axis=0) + smoothing)
    )
    return 4 * log_ratios / np.mean([abs(profile @ log_ratios) for profile in profiles])


def test_counts_reliability_weights_and_decoding_match_reference(spark):
    # Mislabel one text as the third synthetic language so that its bits get unequal reliability weights.
    training_texts = {
        label: [generate_text(label, 30, seed) for seed in range(3)] for label in "abe"
    }
    training_texts["e"].append(generate_text("a", 20, 9))
    labels = [label for label, texts in training_texts.items() for _ in texts]
    fitted = fit_language_model(
        make_corpus(spark, sum(training_texts.values(), []), lang=labels)
    )

    buckets = (sum(map(plain_buckets, texts), []) for texts in training_texts.values())
    counts = np.array(
        [
            np.bincount(language_buckets, minlength=BUCKETS)
            for language_buckets in buckets
        ]
    )
    bit_weights = [
        reference_bit_weights(counts / counts.sum(axis=1, keepdims=True), signs)
        for signs in fitted.codewords.T
    ]

    def margins(text):
        return np.array(
            [
                weights[plain_buckets(text)].sum() / (len(plain_buckets(text)) + 24)
                for weights in bit_weights
            ]
        )

    def likelihood(text, label, codeword):
        correct_counts = 1 + sum(
            margins(sample) * codeword > 0 for sample in training_texts[label]
        )
        return math.prod(
            (1 + np.exp(-codeword * margins(text)))
            ** -(correct_counts / correct_counts.mean())
        )

    texts = [
        generate_text("b", 3, 7).upper(),
        f"12 {generate_text('a', 9, 7)}, {generate_text('e', 8, 7)}!",
        "unseen",
        generate_text("e", 400, 8),
    ]
    for text, row in zip(
        texts,
        sorted(identify_languages(make_corpus(spark, texts), fitted).collect()),
        strict=True,
    ):
        likelihoods = {
            label: likelihood(text, label, codeword)
            for label, codeword in zip(training_texts, fitted.codewords)
        }
        assert likelihoods[row.lang_pred] == pytest.approx(max(likelihoods.values()))
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-4
        )


def test_decoding_corrects_any_single_bit_error():
    codewords = design_codewords(4)
    model = LanguageModel(
        list("abcd"), codewords, np.ones(codewords.shape), np.zeros(0)
    )
    for bit_flip in 1 - 2 * np.eye(7):
        assert model.decode(3 * codewords * bit_flip).argmax(axis=1).tolist() == [
            0,
            1,
            2,
            3,
        ]


def test_margins_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = pa.array(
        [
            generate_text("a", 40),
            None,
            f"!! {generate_text('e', 3)} 12",
            generate_text("g", 90),
        ]
    )
    batch_margins = model.margins(texts)
    monkeypatch.setattr("shelfwatch.llm.language.CHUNK_BYTES", 37)
    assert np.vstack(
        [model.margins(texts[row : row + 1]) for row in range(4)]
    ) == pytest.approx(batch_margins)


def test_predicts_languages_and_flags_ambiguous_texts(spark, model):
    unambiguous_texts = [
        *(generate_text(label, 8).upper() for label in ALPHABETS),
        f"{generate_text('a', 500)} {generate_text('b', 150_000)}",
    ]
    ambiguous_texts = [
        f"{generate_text('a', 300)} {generate_text('c', 300)}",
        "zzyzx qqq",
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*unambiguous_texts, *ambiguous_texts, None, "", "12 € 😀"]),
        "Score",
        "ambiguous",
    )
    rows = sorted(identify_languages(docs, model).collect())
    assert model.languages == [*ALPHABETS]
    assert [(row.lang_pred, row.ambiguous) for row in rows[:8]] == [
        (label, False) for label in (*ALPHABETS, "b")
    ]
    assert all(
        row.lang_pred in ALPHABETS and row.ambiguous and 0 < row.score < 1
        for row in rows[8:10]
    )
    assert [(row.lang_pred, row.score, row.ambiguous) for row in rows[10:]] == [
        ("und", 0, True)
    ] * 3
    assert preserves_clashing_columns(rows)
    identified = filter_identified(docs.union(docs), model)
    assert (identified.columns, sorted(row.doc_id for row in identified.collect())) == (
        docs.columns,
        sorted([*range(8)] * 2),
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0, True)), (["a"], ("a", 1, False)), (["b", "a"], ("a", 0.5, True))],
)
def test_handles_no_languages_single_language_and_ties(spark, labels, expected):
    model = fit_language_model(
        make_corpus(spark, ["same text"] * len(labels), lang=labels)
    )
    assert (
        identify_languages(make_corpus(spark, ["same text"]), model).first()[2:]
        == expected
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_fit_ignores_rare_noisy_labels(spark):
    labels = [*"ab" * 300, *(f"typo {i}" for i in range(600))]
    docs = make_corpus(
        spark,
        [generate_text("ab"[i % 2], 5, i) for i in range(len(labels))],
        lang=labels,
    )
    assert fit_language_model(docs).languages == ["a", "b"]


def test_decoding_matches_reference_weighted_loss(model):
    (margins,) = model.margins(
        pa.array([f"{generate_text('a', 5)} {generate_text('e', 4)}"])
    )
    likelihoods = [
        math.prod(
            (1 + math.exp(-sign * margin)) ** -weight
            for sign, weight, margin in zip(codeword, reliability_weights, margins)
        )
        for codeword, reliability_weights in zip(model.codewords, model.trust)
    ]
    assert model.decode(margins[None])[0].tolist() == pytest.approx(
        [likelihood / sum(likelihoods) for likelihood in likelihoods]
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    docs = make_corpus(
        spark, [generate_text("ab"[i % 2], 9, i) for i in range(40)], lang=[*"ab" * 20]
    )
    docs.write.parquet(str(tmp_path / "true" / "documents.parquet"))
    relabelled = docs.withColumn(
        "lang", when(queries.in_fold(3, 1), "c").otherwise(col("lang"))
    )
    relabelled.write.parquet(str(tmp_path / "false" / "documents.parquet"))
    original_rows, relabelled_rows = (
        queries.document_languages(spark, str(tmp_path / name)).collect()
        for name in ("true", "false")
    )
    assert sorted(original_rows) == sorted(relabelled_rows)


def test_query_is_accurate_on_held_out_documents(spark, samples):
    docs = queries.read_table(spark, samples, "documents")
    rows = queries.document_languages(spark, samples).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
