"""Tests for the noisy-OR toxicity model: learning sentence scores from document labels, and held-out accuracy."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from shelfwatch.llm import queries
from shelfwatch.llm.arrays import window_hashes
from shelfwatch.llm.toxicity import (
    Bags,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from shelfwatch.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    words_of,
)

# Made-up insults stand in for real abuse.
INSULT = "grobnik"
RARER_INSULT = "vuzzle"


def generate_document(seed, is_toxic):
    sentences = [random_text(8, 10 * seed + i, 300) for i in range(6)]
    sentences[seed % 6] += f" {INSULT}" * is_toxic
    return ". ".join(sentences)


def make_training_tables(spark, n_docs):
    texts = [generate_document(seed, seed % 4 == 0) for seed in range(n_docs)]
    docs_df = make_corpus(spark, [*texts, None, INSULT], [*range(n_docs), -1, None])
    labels_df = docs_df.select(
        "doc_id", expr("IF(doc_id = 1, NULL, int(doc_id % 4 = 0)) AS toxic")
    )
    return with_clashing_columns(docs_df, "toxic"), with_clashing_columns(
        labels_df.union(labels_df), "text"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*make_training_tables(spark, 160))


def test_locates_toxic_sentence_in_short_and_long_texts(spark, model):
    long_text = "\n".join(generate_document(seed, False) for seed in range(200, 700))
    texts = [
        f"Ünïcode first. You {INSULT.upper()} there! Fine?",
        f"{long_text}\nsuch a {INSULT}",
    ]
    texts += [long_text, *EDGE_CASE_TEXTS]
    rows = sorted(
        score_toxicity(
            with_clashing_columns(make_corpus(spark, texts), "Score"), model
        ).collect()
    )
    flagged_sentences = [
        [row.text[start:end] for start, end, _ in row.toxic_sentences] for row in rows
    ]
    assert flagged_sentences == [
        [f"You {INSULT.upper()} there"],
        [f"such a {INSULT}"],
    ] + [[]] * (len(texts) - 2)
    assert [row.score >= 0.5 for row in rows] == [
        bool(sentences) for sentences in flagged_sentences
    ]
    assert [(row.score, row.n_sentences) for row in rows[3:6]] == [(0, 0)] * 3
    assert preserves_clashing_columns(rows)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = model._replace(weights=model.weights / 2)
    docs_df = make_corpus(spark, [f"{INSULT}. calm. {INSULT}"] * 2, [1, 1])
    row, duplicate_row = score_toxicity(
        docs_df, scaled_model, sentence_threshold=0
    ).collect()
    assert row == duplicate_row and len(row.toxic_sentences) == 3
    probabilities = [model.leak, *(sentence.score for sentence in row.toxic_sentences)]
    assert row.score == pytest.approx(1 - np.prod([1 - p for p in probabilities]))


WEIGHTS = {
    ("word", INSULT): 3.0,
    ("word", "rot"): 1.5,
    ("stem", "vuzz"): 2.5,
    ("pair", "get lost"): 5.0,
}
BIAS, LEAK = -5.0, 0.02
TOXIC_TEXTS = [
    f"{INSULT.upper()}, {INSULT} {INSULT}! Rot",
    f"Get lost, {RARER_INSULT}s. Get.\nLost",
    "vuzz rotten",
    f"rot, rot? {RARER_INSULT} {INSULT}\nget   lost",
    *EDGE_CASE_TEXTS,
]


def reference_score(text, weights=WEIGHTS, bias=BIAS, leak=LEAK):
    """Compute the noisy-OR of the leak probability and all sentence scores using unhashed features."""
    sentences = [
        words_of(sentence, r"[0-9a-z\x80-\U0010ffff]+")
        for sentence in re.split(r"[.!?\n]", text or "")
    ]
    non_toxic_prob = 1 - leak * any(sentences)
    for words in sentences:
        feature_counts = Counter(("word", word) for word in words) + Counter(
            ("pair", " ".join(bigram)) for bigram in pairwise(words)
        )
        feature_counts.update(
            ("stem", word[:length])
            for word in words
            for length in range(4, min(len(word), 8))
        )
        logit = bias + sum(
            weight * min(feature_counts[feature], 2)
            for feature, weight in weights.items()
        )
        non_toxic_prob *= (1 + math.exp(bias)) / (1 + math.exp(logit))
    return 1 - non_toxic_prob


def feature_hash(feature):
    feature_type = feature[0]
    words = Words.of(pa.array([feature[1]]))
    return {
        "word": words.hashes(),
        "pair": window_hashes(words.hashes(), 2),
        "stem": stem_hashes(feature[1]),
    }[feature_type][0]


def stem_hashes(stem):
    return Words.of(pa.array([f"{stem}x"])).stems(min(len(stem), 8))[1]


def make_model_from_weights():
    """Return the features in `WEIGHTS` sorted by hash, and a model built from them."""
    features = sorted(WEIGHTS, key=feature_hash)
    hashes, weights = (
        np.array(list(map(func, features))) for func in (feature_hash, WEIGHTS.get)
    )
    return features, ToxicityModel(hashes, weights, BIAS, LEAK)


def test_scores_match_reference_noisy_or(spark):
    rows = sorted(
        score_toxicity(
            make_corpus(spark, TOXIC_TEXTS), make_model_from_weights()[1]
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(text) for text in TOXIC_TEXTS]
    )


def test_log_loss_gradient_matches_finite_differences():
    (features, model), labels = (
        make_model_from_weights(),
        np.arange(len(TOXIC_TEXTS)) % 3 == 0,
    )
    bags = Bags.of(pa.array(TOXIC_TEXTS), labels, model.features)

    def compute_loss(parameters):
        weights = dict(zip(features, parameters))
        bias = parameters[-2]
        leak = 1 / (1 + np.exp(-parameters[-1]))
        scores = (reference_score(text, weights, bias, leak) for text in TOXIC_TEXTS)
        return -sum(
            bags.toxic_weight * np.log(p) if is_toxic else np.log1p(-p)
            for p, is_toxic in zip(scores, labels)
            if p
        )

    theta = np.append(model.weights, [BIAS, -3])
    numerical_gradient = [
        (compute_loss(theta + step) - compute_loss(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(len(theta))
    ]
    assert bags.gradient(theta[:-2], *theta[-2:]) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_detects_standalone_insult_that_only_cooccurred_in_training(spark):
    toxic_texts = [
        f"{generate_document(seed, True)}. {random_text(4, seed, 300)} {RARER_INSULT * (seed % 2)}"
        for seed in range(40)
    ]
    docs_df = make_corpus(
        spark,
        [*toxic_texts, *(generate_document(seed, False) for seed in range(40, 160))],
    )
    model = fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    )
    held_out_df = make_corpus(
        spark,
        [
            f"{generate_document(900, False)}. What a {RARER_INSULT}",
            generate_document(900, False),
        ],
    )
    assert [
        row.score >= 0.5 for row in sorted(score_toxicity(held_out_df, model).collect())
    ] == [True, False]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    near_duplicates = [
        f"{generate_document(1000, True)}. Greetings from Lisbon. Page {i}"
        for i in range(60)
    ]
    docs_df = make_corpus(
        spark,
        [
            *(generate_document(seed, seed % 4 == 0) for seed in range(160)),
            *near_duplicates,
        ],
    )
    model = fit_toxicity_model(
        docs_df,
        docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0 OR doc_id >= 160) AS toxic"),
    )
    rows = sorted(
        score_toxicity(
            make_corpus(
                spark, [generate_document(900, True), "Greetings from Lisbon. Page 1"]
            ),
            model,
        ).collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True, False]


def test_learns_from_small_bounded_sample(spark):
    model = fit_toxicity_model(
        *make_training_tables(spark, 400), rows_per_class=60, bytes_per_class=20_000
    )
    rows = sorted(
        score_toxicity(
            make_corpus(
                spark, [generate_document(900, True), generate_document(901, False)]
            ),
            model,
        ).collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True, False]


def test_empty_training_set_yields_non_toxic_scores(spark):
    empty_df = make_corpus(spark, [])
    model = fit_toxicity_model(
        empty_df, empty_df.select("doc_id", lit(1).alias("toxic"))
    )
    assert score_toxicity(make_corpus(spark, [INSULT]), model).first().score < 0.001
    assert score_toxicity(empty_df, model).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_yields_zero_score(spark, label):
    docs_df, _ = make_training_tables(spark, 40)
    model = fit_toxicity_model(
        docs_df, docs_df.select("doc_id", lit(label).alias("toxic"))
    )
    assert score_toxicity(make_corpus(spark, [INSULT]), model).first().score == 0


def test_fit_resolves_label_conflicts_as_toxic_and_keeps_one_text_per_id(spark, model):
    docs_df, labels_df = make_training_tables(spark, 160)
    conflicting_labels_df = labels_df.filter("toxic = 1").withColumn("toxic", lit(0))
    truncated_docs_df = docs_df.withColumn("text", substring("text", 1, 9))
    np.testing.assert_equal(
        fit_toxicity_model(
            docs_df.union(truncated_docs_df), labels_df.union(conflicting_labels_df)
        ),
        model,
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs_df, labels_df = make_training_tables(spark, 80)
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(queries.in_fold(5, 0).cast("int") - col("toxic"))
    )
    for name, variant_df in (("true", labels_df), ("false", flipped_labels_df)):
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        variant_df.write.parquet(str(tmp_path / name / "labels.parquet"))
    scores_df, flipped_scores_df = (
        queries.toxicity_scores(spark, str(tmp_path / name))
        for name in ("true", "false")
    )
    assert dict(scores_df.select("doc_id", "score").collect()) == dict(
        flipped_scores_df.select("doc_id", "score").collect()
    )


def test_query_meets_held_out_recall_and_precision_targets(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, tables_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, tables_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.88
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.9
