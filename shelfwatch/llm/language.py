"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier on byte n-grams predicts each bit, and loss-weighted decoding
(Escalera, Pujol and Radeva, 2008) picks the nearest codeword, weighting each bit by its accuracy for that language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from shelfwatch.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    to_struct_array,
    segment_sums,
)
from shelfwatch.llm.frames import ScratchSpace, annotate
from shelfwatch.llm.words import (
    ALPHABETIC,
    CHUNK_BYTES,
    chunks,
    concatenate,
    sliding_uint64_view,
)

UNDETERMINED = "und"

NGRAM_ORDERS = (2, 4, 6)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

# Smoothing weights for both classes of a bit classifier: the mean n-gram distribution of all languages, and a uniform one.
SHARED_SMOOTHING = 0.02
UNIFORM_SMOOTHING = 0.05

# Approximate margin magnitude for a typical long text. It is halved for a text of length `HALF_MARGIN_BYTES`.
TYPICAL_MARGIN = 4.0
HALF_MARGIN_BYTES = 8

# A prediction is ambiguous unless the probability ratio of the top two languages exceeds this threshold.
MIN_ODDS = 3.0

SAMPLE_PER_LANGUAGE = 10_000

# Limits model size, which grows with the number of languages. More distinct labels than this indicate bad input data.
MAX_LANGUAGES = 512


class LanguageModel(NamedTuple):
    """Codewords (+1/-1) and decoding weights (`trust`) per language and bit, plus n-gram weights per bit."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin of each bit classifier for each text."""
        sums = np.zeros((len(texts), len(self.weights)))
        lengths = np.zeros((len(texts), 1))
        for buckets, offsets in ngram_buckets(texts):
            lengths[:, 0] += np.diff(offsets)
            for bit, weights in enumerate(self.weights):
                sums[:, bit] += segment_sums(weights.take(buckets).sum(axis=0), offsets)
        return sums / (len(NGRAM_ORDERS) * (lengths + HALF_MARGIN_BYTES))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using the weighted logistic loss against each codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = np.einsum(
            "tb,lb->tl", positive_loss, self.trust * (self.codewords > 0)
        )
        losses += np.einsum(
            "tb,lb->tl", negative_loss, self.trust * (self.codewords < 0)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def design_codewords(num_languages: int) -> np.ndarray:
    """Build error-correcting codewords whose pairwise Hamming distance is at least half the code length.

    Uses an exhaustive code (one bit per binary split) for up to five languages, and Hadamard matrix rows otherwise.
    """
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    hadamard = np.ones((1, 1), np.int64)
    while len(hadamard) < num_languages:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    return hadamard[:num_languages, 1:]


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the n-grams ending at each byte (one row per order) and each text's offsets into them.

    Texts are lowercased, and each run of non-letter ASCII characters collapses to one word separator. Bytes are
    processed in bounded chunks to limit memory use on very long texts.
    """
    # Seven separators precede each text so that n-grams never cross text boundaries.
    joined, offsets = concatenate(pc.utf8_lower(texts), ending=b" " * 7)
    is_letter = np.frombuffer(b"\0" + joined.translate(ALPHABETIC), bool)
    keep_mask = is_letter[1:] | is_letter[:-1]
    keep_mask[offsets[1:, None] - np.arange(1, 8)] = True
    windows = sliding_uint64_view(
        np.append(
            np.zeros(7, np.uint8),
            (np.frombuffer(joined, np.uint8) * is_letter[1:])[keep_mask],
        )
    )
    offsets = segment_offsets(segment_sums(keep_mask, offsets, np.int32))
    for start in range(0, len(windows), CHUNK_BYTES):
        chunk = windows[start : start + CHUNK_BYTES].copy()
        ngram_positions = np.flatnonzero(chunk >= 1 << 48)
        ngrams = chunk[ngram_positions]
        buckets = np.stack(
            [
                ngrams >> np.uint64(64 - 8 * order) | np.uint64(order << 56)
                for order in NGRAM_ORDERS
            ]
        )
        buckets *= GOLDEN_GAMMA
        buckets >>= np.uint64(64 - BUCKET_BITS)
        yield buckets.view(np.int64), np.searchsorted(ngram_positions, offsets - start)


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit on a hash-based sample of about `sample_per_language` distinct texts per label, or all if there are fewer.

    Spark counts the n-grams; each bit classifier uses the log ratio of their frequencies in its two classes. Languages
    are weighted equally regardless of row count. Rows with a null label or no letters in the text are ignored.

    If there are more than `max_languages` distinct labels, the column is assumed to be noisy: only labels covering at
    least 1 / `max_languages` of the labelled rows are kept, and the rest are treated as null.
    """
    labelled = docs.select(
        col(label_column).cast("string").alias("label"),
        _valid_text(text_column).alias("text"),
    )
    labelled = labelled.filter(col("label").isNotNull())
    label_counts = labelled.groupBy("label").count()
    sizes = dict(label_counts.take(max_languages + 1))
    if len(sizes) > max_languages:
        sizes = dict(
            label_counts.filter(
                col("count") * max_languages >= labelled.count()
            ).collect()
        )
    size_map = map_from_arrays(
        lit(list(sizes)).cast("array<string>"),
        lit(list(sizes.values())).cast("array<long>"),
    )
    is_sampled = pmod(xxhash64("text"), size_map[col("label")]) < sample_per_language
    scratch = ScratchSpace(docs.sparkSession, "language-sample")
    sample = scratch.save(
        labelled.filter(is_sampled & col("text").rlike(r"\p{L}")).distinct()
    )

    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, bucket long, count long"
    )
    counts = partial_counts.groupBy("label", "bucket").agg(
        F.sum("count").alias("count")
    )
    profiles = dict(
        counts.groupBy("label")
        .applyInArrow(_frequency_profile, "label string, frequencies binary")
        .collect()
    )
    languages = sorted(profiles)
    frequencies = np.array(
        [np.frombuffer(profiles[language], np.float32) for language in languages]
    )

    codewords = design_codewords(len(languages))
    weights = np.array(
        [_fit_bit_classifier(frequencies, bit_labels) for bit_labels in codewords.T],
        np.float32,
    )
    model = LanguageModel(languages, codewords, np.ones(codewords.shape), weights)
    model = model._replace(trust=_estimate_bit_reliability(sample, model))
    scratch.discard(sample)
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_odds: float = MIN_ODDS,
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `ambiguous` (at most `min_odds` times as likely as the runner-up).

    Texts that are null or have no letters get `und` with score 0 and are ambiguous, as are all texts if the model has
    no languages. Ties are broken by language sort order. Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        local_model = LanguageModel(*broadcast_model.value)
        probabilities = np.zeros((len(texts), len(local_model.languages) + 2))
        if local_model.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probabilities[:, 2:] = (
                local_model.decode(local_model.margins(texts)) * has_letter[:, None]
            )
        runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
        predictions = pa.array(
            [UNDETERMINED, UNDETERMINED, *local_model.languages]
        ).take(probabilities.argmax(axis=1))
        return to_struct_array(
            lang_pred=predictions,
            score=best.copy(),
            ambiguous=best <= min_odds * runner_up,
        )

    return annotate(
        docs,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean",
        _valid_text(text_column),
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Keep rows with an unambiguous language prediction, preserving the input columns."""
    rows = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return identify_languages(rows, model).filter(~col("ambiguous")).select("row.*")


def _valid_text(text_column: str) -> Column:
    return make_valid_utf8(col(text_column).cast("string"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts, counts = batch["text"].filter(
                pc.equal(batch["label"], label)
            ), np.zeros(BUCKETS, np.int64)
            for buckets, _ in (
                chunk
                for text_slice in chunks(texts)
                for chunk in ngram_buckets(texts[text_slice])
            ):
                counts += np.bincount(buckets.ravel(), minlength=BUCKETS)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )


def _frequency_profile(counts: pa.Table) -> pa.Table:
    """Normalize one language's bucket counts into a single row of relative frequencies."""
    totals = np.bincount(
        counts["bucket"].to_numpy(), counts["count"].to_numpy(), BUCKETS
    )
    frequencies = (totals / totals.sum()).astype(np.float32)
    return pa.table(
        {"label": counts["label"][:1], "frequencies": [frequencies.tobytes()]}
    )


def _fit_bit_classifier(frequencies: np.ndarray, bit_labels: np.ndarray) -> np.ndarray:
    """Fit n-gram weights whose mean over a text is about `TYPICAL_MARGIN` times its language's bit label (+1/-1)."""
    smoothing = (
        SHARED_SMOOTHING * frequencies.mean(axis=0) + UNIFORM_SMOOTHING / BUCKETS
    )
    positive, negative = (
        frequencies[mask].mean(axis=0) + smoothing
        for mask in (bit_labels > 0, bit_labels < 0)
    )
    weights = np.log(positive / negative)
    mean_abs_margin = np.abs(np.einsum("lg,g->l", frequencies, weights)).mean()
    return weights * TYPICAL_MARGIN / max(mean_abs_margin, 1e-6)


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit classifier's accuracy for each language, normalized to a mean of 1 per language."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_bits(texts: pa.Array) -> pa.StructArray:
        is_positive = LanguageModel(*broadcast_model.value).margins(texts) > 0
        return to_struct_array(
            bits=pa.array(is_positive.tolist(), pa.list_(pa.bool_()))
        )

    bits = annotate(sample, predict_bits, "bits array<boolean>", "text").select(
        "label", posexplode("bits")
    )
    accuracy = np.ones(model.codewords.shape)
    for label, bit, num_positive, num_texts in (
        bits.groupBy("label", "pos").agg(count_if("col"), count("*")).collect()
    ):
        language_index = model.languages.index(label)
        num_correct = (
            num_positive
            if model.codewords[language_index, bit] > 0
            else num_texts - num_positive
        )
        accuracy[language_index, bit] = (num_correct + 1) / (num_texts + 2)
    return accuracy * accuracy.shape[1] / accuracy.sum(axis=1, keepdims=True)
