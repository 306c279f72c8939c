"""Toxicity detection with multiple-instance learning: trains on document labels and locates toxic sentences.

A logistic model scores each sentence from its unigrams, stems and bigrams. A document is toxic unless all its
sentences are non-toxic (noisy-OR), so one insult in a long text is not averaged away. Weights are non-negative, so
benign words around an insult cannot lower its score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from shelfwatch.llm.arrays import (
    factorize,
    find_sorted_indices,
    build_hash_filter,
    probe_hash_filter,
    to_list_array,
    to_struct_array,
    run_starts,
    window_hashes,
)
from shelfwatch.llm.frames import ScratchSpace, annotate, select_id_and_text
from shelfwatch.llm.words import ALPHANUMERIC, Words, chunks

SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))

# Word prefixes of these byte lengths are also features, so inflected forms share their evidence.
STEM_BYTES = (4, 5, 6, 7)

# Cap on a feature's count per sentence: a second occurrence raises confidence, but further repeats add nothing.
MAX_REPEATS = 2

# Per-class limits on the document count and total text size of the training sample.
SAMPLE_ROWS_PER_CLASS = 2000
SAMPLE_BYTES_PER_CLASS = 6 << 20

# Shingle size, in words, for detecting near-duplicates in the sample.
SHINGLE_WORDS = 5

# Minimum log-likelihood ratio in favour of the toxic class for a feature to be selected.
MIN_EVIDENCE = 3.0

# A weight at distance d from its prior mode is penalised by SPARSITY * log(1 + d), which favours one strong feature
# over many weak ones.
SPARSITY = 1.0

# At or above this evidence, the prior mode is `MAX_WEIGHT` instead of 0. Otherwise an insult that always co-occurs
# with others would get no weight.
CONCLUSIVE_EVIDENCE = 10.0

# Class-weighting exponent, from 0 (no reweighting) to 1 (equal class weight). A full sample is already balanced.
BALANCING = 0.25

# Keeps the leak probability below 0.5, so the leak alone never makes a text toxic.
MAX_LEAK_LOGIT = -0.1

MAX_WEIGHT = 16.0
MIN_BIAS, MAX_BIAS = -10.0, -5.0
STEPS = 400
LEARNING_RATE = 0.15

RESULT_SCHEMA = "score double, n_sentences long, toxic_sentences array<struct<start: long, end: long, score: double>>"


class Sentences(NamedTuple):
    """The sentences in a batch of texts.

    `texts` holds each sentence's text index, `bounds` its word offsets, and `holders` each feature's sentence index.
    """

    words: Words
    texts: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts on `.`, `!`, `?` and line feeds, and extract features. Every sentence has at least one word."""
        words = Words.of(texts, ALPHANUMERIC)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.original.translate(SENTENCE_ENDS), bool)
        )
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[0] = is_start[np.searchsorted(words.starts, delimiter_offsets)] = True
        bounds = np.flatnonzero(is_start)
        sentence_ids = np.cumsum(is_start[:-1]) - 1
        hashes = words.hashes()
        bigram_starts = np.flatnonzero(~is_start[1:-1])
        ngrams = (np.arange(len(hashes)), hashes), (
            bigram_starts,
            window_hashes(hashes, 2)[bigram_starts],
        )
        word_indices, features = map(
            np.concatenate, zip(*ngrams, *map(words.stems, STEM_BYTES))
        )
        return cls(
            words,
            words.text_of(bounds[:-1]),
            bounds,
            features,
            sentence_ids[word_indices],
        )

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and sorted `vocabulary` index of each match, capped at `MAX_REPEATS` per pair."""
        candidates = probe_hash_filter(build_hash_filter(vocabulary), self.features)
        indices = find_sorted_indices(vocabulary, self.features[candidates])
        pairs, counts = np.unique(
            (self.holders[candidates] * len(vocabulary) + indices)[indices >= 0],
            return_counts=True,
        )
        return np.divmod(
            np.repeat(pairs, np.minimum(counts, MAX_REPEATS)), max(len(vocabulary), 1)
        )


class ToxicityModel(NamedTuple):
    """Sorted hashes of the toxic features, their weights, and the bias of the sentence logit.

    `leak` is the probability that a text is toxic for a reason the model does not capture. It is applied once per
    text, not per sentence, so non-toxic sentences never add up to a toxic document.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ids are labelled 0 or 1 in `labels`.

    Whole documents are sampled by id hash, up to `rows_per_class` and `bytes_per_class`. Null ids, labels and texts
    are ignored. An id with conflicting labels is treated as toxic, and an id with several texts contributes only one.
    Near-duplicates count once in feature selection, and the minority class is upweighted according to `BALANCING`.
    If either class has no examples, no features are learned and all texts score 0.
    """
    corpus = select_id_and_text(docs, id_column, text_column)
    id_labels = labels.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("int").alias("label"),
    )
    labelled = (
        id_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(corpus.select("id"), "id", "left_semi")
    )
    hash_order = xxhash64("id"), "id"
    non_toxic, toxic = (
        labelled.filter(f"label = {label}").orderBy(*hash_order).limit(rows_per_class)
        for label in (0, 1)
    )
    candidates = corpus.filter(octet_length("text") <= bytes_per_class).join(
        broadcast(non_toxic.union(toxic)), "id"
    )

    scratch = ScratchSpace(docs.sparkSession, "toxicity-sample")
    texts = scratch.save(
        candidates.groupBy("id", "label").agg(F.max("text").alias("text"))
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy(*hash_order)
    )
    sample_ids = (
        texts.select("id", cumulative_bytes.alias("so_far"))
        .filter(col("so_far") <= bytes_per_class)
        .select("id")
    )
    sample = texts.join(broadcast(sample_ids), "id").toArrow().sort_by("id")
    scratch.discard(texts)
    return _fit(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add the columns `score` (the probability that the text is toxic), `n_sentences` and `toxic_sentences`.

    `toxic_sentences` lists the sentences scoring at least `sentence_threshold`, as zero-based, end-exclusive code point
    offsets. Null texts and texts without words score 0. Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        vocabulary, weights, bias, leak = broadcast_model.value
        sentences = Sentences.of(texts)
        sentence_ids, features = sentences.matches(vocabulary)
        hazards = sentence_hazards(
            np.bincount(sentence_ids, weights[features], len(sentences.texts)), bias
        )
        scores = -np.expm1(-hazards)
        counts = np.bincount(sentences.texts, minlength=len(texts))
        toxic_ids = np.flatnonzero(scores >= sentence_threshold)
        spans = sentences.words.character_spans(
            sentences.bounds[toxic_ids], sentences.bounds[toxic_ids + 1]
        )
        starts, ends = spans.flatten().flatten()
        toxic_spans = to_list_array(
            to_struct_array(start=starts, end=ends, score=scores[toxic_ids]),
            spans.value_lengths().to_numpy(),
        )
        non_toxic_probs = np.exp(-np.bincount(sentences.texts, hazards, len(texts))) * (
            1 - leak * (counts > 0)
        )
        return to_struct_array(
            score=1 - non_toxic_probs, n_sentences=counts, toxic_sentences=toxic_spans
        )

    return annotate(docs, score_batch, RESULT_SCHEMA, col(text_column).cast("string"))


def sentence_hazards(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Return -log P(non-toxic) for each sentence, given its sum of feature weights. A sum of 0 gives 0."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


class Bags(NamedTuple):
    """Labelled texts as bags of sentences.

    `toxic` holds the labels, `texts` each sentence's text index, and `holders` each feature's sentence index.
    """

    toxic: np.ndarray
    texts: np.ndarray
    holders: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_toxic: np.ndarray, vocabulary: np.ndarray
    ) -> "Bags":
        """Build bags from `vocabulary` matches. Texts without sentences are dropped, as no parameter affects them."""
        chunk_matches, sentence_offset = [], 0
        for chunk in chunks(texts):
            sentences = Sentences.of(texts[chunk])
            sentence_ids, features = sentences.matches(vocabulary)
            chunk_matches.append(
                (
                    sentences.texts + chunk.start,
                    sentence_ids + sentence_offset,
                    features,
                )
            )
            sentence_offset += len(sentences.texts)
        text_ids, sentence_ids, features = map(np.concatenate, zip(*chunk_matches))
        (non_empty, text_ids), (matched, sentence_ids) = (
            np.unique(ids, return_inverse=True) for ids in (text_ids, sentence_ids)
        )
        return cls(is_toxic[non_empty], text_ids[matched], sentence_ids, features)

    @property
    def toxic_weight(self) -> float:
        """The class weight of a toxic text relative to a non-toxic one."""
        return (
            np.count_nonzero(~self.toxic) / np.count_nonzero(self.toxic)
        ) ** BALANCING

    def gradient(
        self, weights: np.ndarray, bias: float, leak_logit: float
    ) -> np.ndarray:
        """Return the gradient of the class-weighted log loss of the text scores, in argument order."""
        weight_sums = np.bincount(self.holders, weights[self.features], len(self.texts))
        text_hazards = np.bincount(
            self.texts, sentence_hazards(weight_sums, bias), len(self.toxic)
        ) + np.logaddexp(0, leak_logit)
        text_grads = np.where(
            self.toxic,
            self.toxic_weight * np.exp(-text_hazards) / np.expm1(-text_hazards),
            1,
        )
        logit_grads = text_grads[self.texts] * _logistic(bias + weight_sums)
        bias_grad = logit_grads.sum() - text_grads[self.texts].sum() * _logistic(bias)
        leak_grad = text_grads.sum() * _logistic(leak_logit)
        return np.append(
            np.bincount(self.features, logit_grads[self.holders], len(weights)),
            [bias_grad, leak_grad],
        )


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Find the joint MAP estimate of the weights, bias and leak, using projected gradient descent with Adam."""
    vocabulary, evidence = _select_candidate_features(texts, is_toxic)
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), MIN_BIAS, 0.0)
    bags = Bags.of(texts, is_toxic, vocabulary)
    is_dominant = _dominant_feature_mask(bags.holders, bags.features, evidence)
    bags = bags._replace(
        holders=bags.holders[is_dominant[bags.features]],
        features=bags.features[is_dominant[bags.features]],
    )
    prior_modes = np.where(
        is_dominant & (evidence >= CONCLUSIVE_EVIDENCE), MAX_WEIGHT, 0
    )

    # Parameter order: weights, bias, leak logit. Features with the most evidence start with the highest weights, so a
    # document's label is attributed to them first.
    parameters = np.append(
        -MAX_BIAS * is_dominant * evidence / evidence.max(), [MAX_BIAS] * 2
    )
    lower_bounds = np.append(np.zeros(len(vocabulary)), [MIN_BIAS] * 2)
    upper_bounds = np.append(
        np.full(len(vocabulary), MAX_WEIGHT), [MAX_BIAS, MAX_LEAK_LOGIT]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        gradient = bags.gradient(parameters[:-2], *parameters[-2:])
        offsets = parameters[:-2] - prior_modes
        gradient[:-2] += np.where(prior_modes > 0, -SPARSITY, SPARSITY) / (
            1 + np.abs(offsets)
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        parameters = np.clip(
            parameters - LEARNING_RATE * update, lower_bounds, upper_bounds
        )
    weights, (bias, leak_logit) = parameters[:-2], parameters[-2:]
    return ToxicityModel(
        vocabulary[weights > 0],
        weights[weights > 0],
        float(bias),
        float(_logistic(leak_logit)),
    )


def _dominant_feature_mask(
    sentence_ids: np.ndarray, features: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return a mask of the features that have the highest evidence in their sentence more than once.

    The rest, such as a bigram containing an insult, only appear toxic because they co-occur with a stronger feature.
    """
    max_evidence = np.zeros(sentence_ids.max() + 1)
    np.maximum.at(max_evidence, sentence_ids, evidence[features])
    return (
        np.bincount(
            features, evidence[features] == max_evidence[sentence_ids], len(evidence)
        )
        > 1
    )


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Drop texts made up mostly of previously seen shingles, as they would inflate the evidence for their words."""
    distinct = texts.unique()
    words = Words.of(distinct, ALPHANUMERIC)
    shingles = window_hashes(
        np.pad(words.hashes(), (0, SHINGLE_WORDS - 1)), SHINGLE_WORDS
    )
    new_shingle_counts = np.bincount(
        words.text_of(np.unique(shingles, return_index=True)[1]),
        minlength=len(distinct),
    )
    return distinct.filter(2 * new_shingle_counts >= words.counts)


def _select_candidate_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features over-represented in toxic documents, and their evidence (log-likelihood ratios)."""

    def count_document_frequencies(
        class_texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        chunk_features = []
        for chunk in chunks(class_texts):
            sentences = Sentences.of(class_texts[chunk])
            distinct, codes = factorize(sentences.features)
            pairs = np.sort(
                codes.astype(np.int64) << 32 | sentences.texts[sentences.holders]
            )
            chunk_features.append(distinct[pairs[run_starts(pairs)] >> 32])
        return np.unique(np.concatenate(chunk_features), return_counts=True)

    features, toxic_counts = count_document_frequencies(
        _drop_near_duplicates(texts.filter(is_toxic))
    )
    non_toxic_features, frequencies = count_document_frequencies(
        _drop_near_duplicates(texts.filter(~is_toxic))
    )
    if not len(features) or not len(non_toxic_features):
        return features[:0], np.zeros(0)
    non_toxic_counts = np.append(frequencies, 0)[
        find_sorted_indices(non_toxic_features, features)
    ]
    expected = toxic_counts.sum() / (toxic_counts.sum() + frequencies.sum())
    observed = toxic_counts / (toxic_counts + non_toxic_counts)
    evidence = toxic_counts * np.log(observed / expected)
    evidence += non_toxic_counts * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    is_candidate = (
        (observed > expected) & (evidence >= MIN_EVIDENCE) & (toxic_counts > 1)
    )
    return features[is_candidate], evidence[is_candidate]
