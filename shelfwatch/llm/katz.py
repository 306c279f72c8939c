"""An n-gram language model with Katz backoff (Katz, 1987), with its tables partitioned across the cluster.

    P(word | context) = discounted count(context, word) / count(context)     if that n-gram was seen,
                        backoff(context) * P(word | shorter context)         otherwise.

Small counts use Good-Turing discounting. A context's backoff weight redistributes exactly the discounted mass to words
unseen in that context. The discounted unigram mass goes to a single out-of-vocabulary token. No n-grams are pruned.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from shelfwatch.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    find_sorted_indices,
    mix,
    concat_ranges,
    run_starts,
    segment_sums,
)
from shelfwatch.llm.blocks import (
    Arrays,
    Layout,
    Row,
    query_partitions,
    encode_corpus,
    flat_map_rows,
    pack,
    hash_partition_ids,
    build_partitioned_table,
    unpack,
)
from shelfwatch.llm.frames import ScratchSpace

ORDER = 2

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Hash of the end-of-text token, which also pads the context before a text's first word.
BOUNDARY_TOKEN = np.uint64(0)

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class NgramKeyEncoding(NamedTuple):
    """Encodes n-gram keys as columns of word ids. Each of the `parts` partitions owns a range of `stride` ids."""

    parts: int
    stride: int

    @property
    def unknown(self) -> int:
        """The highest word id, reserved for out-of-vocabulary words."""
        return self.parts * self.stride

    def layout(self, length: int) -> Layout:
        """Return the column names and dtypes of an n-gram, in word order."""
        return {
            f"word{position}": np.uint32 if self.unknown < 1 << 32 else np.uint64
            for position in range(length)
        }

    def keys(self, ngrams: Arrays, length: int) -> np.ndarray:
        """Encode the first `length` words of each n-gram as an integer key. Past 64 bits, it wraps into a hash."""
        keys = np.zeros(len(ngrams["word0"]), np.uint64)
        base = (
            np.uint64(self.unknown + 1)
            if (self.unknown + 1) ** length < 1 << 64
            else GOLDEN_GAMMA
        )
        for name in self.layout(length):
            keys = keys * base + ngrams[name].astype(np.uint64)
        return keys

    def distinct(
        self, ngrams: Arrays, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (partition ids, row indices, inverse indices) of the distinct n-grams, sorted by partition and key."""
        keys = self.keys(ngrams, length)
        sort_idx = np.argsort(keys)
        partition_ids = hash_partition_ids(mix(keys[sort_idx]), self.parts)
        partition_order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.parts)), kind="stable"
        )
        sort_idx = sort_idx[partition_order]
        inverse = np.empty(len(keys), np.int64)
        is_first = run_starts(keys[sort_idx])
        inverse[sort_idx] = np.cumsum(is_first) - 1
        return partition_ids[partition_order][is_first], sort_idx[is_first], inverse


class UnigramStats(NamedTuple):
    """The base case of the backoff: total and distinct training token counts, discounts, and the discounted mass."""

    tokens: int
    distinct: int
    discounts: np.ndarray
    freed: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probability for each count. A count of 0 denotes the out-of-vocabulary token."""
        total, unseen_mass = _reserve_unseen_mass(
            np.float64(self.tokens), np.float64(self.freed)
        )
        return (
            np.where(counts > 0, _apply_discounts(counts, self.discounts), unseen_mass)
            / total
        )


class NgramLevel(NamedTuple):
    """One n-gram order of the model: its count table, its table of context totals and weights, and its discounts."""

    counts: DataFrame
    contexts: DataFrame
    discounts: np.ndarray


class KatzModel(NamedTuple):
    """A fitted model: the vocabulary table with word counts, and one level per n-gram order from bigrams up."""

    vocabulary: DataFrame
    numbering: NgramKeyEncoding
    unigrams: UnigramStats
    levels: tuple[NgramLevel, ...]


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Compute the discount factor for each count up to `MAX_DISCOUNTED_COUNT` from the counts of counts.

    The factor is 1 (no discount) for higher counts, and wherever the estimate is not strictly between 0 and 1.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    cutoff = MAX_DISCOUNTED_COUNT + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = cutoff * frequencies[cutoff] / frequencies[1]
        factors = (
            (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
            - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def fit_katz_model(
    docs: DataFrame,
    order: int = ORDER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> KatzModel:
    """Count all n-grams of up to `order` tokens, and store the model in the scratch space.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null text is treated as empty
    and has only the end token. Duplicate rows are each counted. An empty corpus gives an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    scratch = ScratchSpace(docs.sparkSession, "katz-model")
    corpus = encode_corpus(docs, scratch, id_column, text_column)
    vocabulary = scratch.save(_count_words(corpus.blocks, corpus.parts))
    sizes = vocabulary.agg(F.sum("tokens"), F.sum("words"), F.max("words")).first()
    num_tokens, vocab_size, stride = (size or 0 for size in sizes)
    frequencies = _count_frequencies(vocabulary)
    discounts = good_turing_discounts(frequencies)
    unseen_mass = float(frequencies @ (np.arange(len(discounts)) * (1 - discounts)))
    model = KatzModel(
        vocabulary,
        NgramKeyEncoding(corpus.parts, stride),
        UnigramStats(num_tokens, vocab_size, discounts, unseen_mass),
        (),
    )

    blocks = _assign_word_ids(corpus.blocks, model, scratch)
    for length in range(2, order + 1):
        counts = scratch.save(
            _count_ngrams(_look_up_levels(blocks, model, scratch), model)
        )
        discounts = good_turing_discounts(_count_frequencies(counts))
        contexts = scratch.save(
            _compute_backoff_weights(counts, model.numbering, length - 1, discounts)
        )
        model = model._replace(
            levels=(
                *model.levels,
                NgramLevel(counts.select("part", "entries"), contexts, discounts),
            )
        )
    scratch.discard(blocks)
    return model


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and log10 probability `score`.

    `base_score` is a baseline: the log10 probability under a unigram model with add-0.5 smoothing. Scores are always
    finite. Null texts are scored as empty, and rows with null or duplicate ids are each scored separately.
    """
    scratch = ScratchSpace(docs.sparkSession, "katz-scores")
    blocks = _assign_word_ids(
        encode_corpus(docs, scratch, id_column, text_column).blocks, model, scratch
    )
    evaluator = Evaluator.of(model)
    smoothed_total = model.unigrams.tokens + 0.5 * (model.unigrams.distinct + 1)

    def score_block(block: Row) -> Iterator[Mapping]:
        tokens = Tokens.of(block)
        yield {
            "doc_id": block["rows"].values.field("id"),
            "n_tokens": np.diff(tokens.bounds),
            "n_known": segment_sums(tokens.counts > 0, tokens.bounds, np.int64),
            "base_score": segment_sums(
                np.log10((tokens.counts + 0.5) / smoothed_total), tokens.bounds
            ),
            "score": segment_sums(
                np.log10(evaluator.probabilities(block, tokens, evaluator.order)),
                tokens.bounds,
            ),
        }

    return flat_map_rows(
        _look_up_levels(blocks, model, scratch), score_block, SCORE_SCHEMA
    )


class Tokens(NamedTuple):
    """A block's tokens: their word ids and training counts, the text offsets, and the id of the boundary token."""

    numbers: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    boundary: int

    @classmethod
    def of(cls, block: Row) -> "Tokens":
        """Read the tokens of a block whose vocabulary has been assigned word ids."""
        (codes, offsets), vocabulary = _token_codes(block), unpack(block["vocabulary"])
        return cls(
            vocabulary["number"][codes],
            vocabulary["count"][codes],
            offsets,
            vocabulary["number"][0],
        )

    def ngrams(self, length: int) -> Arrays:
        """Return the n-gram that ends at each token."""
        token_positions = concat_ranges(
            np.zeros(len(self.bounds) - 1, np.int64), np.diff(self.bounds)
        )
        lags = reversed(range(length))
        shifted = (
            np.where(token_positions >= lag, np.roll(self.numbers, lag), self.boundary)
            for lag in lags
        )
        return {
            f"word{position}": word_ids for position, word_ids in enumerate(shifted)
        }


class Evaluator(NamedTuple):
    """The small set of model parameters that tasks need to compute probabilities from table lookup results."""

    numbering: NgramKeyEncoding
    unigrams: UnigramStats
    discounts: Sequence[np.ndarray]

    @classmethod
    def of(cls, model: KatzModel) -> "Evaluator":
        """Extract a model's parameters, leaving out its DataFrames."""
        return cls(
            model.numbering, model.unigrams, [level.discounts for level in model.levels]
        )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts) + 1

    def probabilities(self, block: Row, tokens: Tokens, length: int) -> np.ndarray:
        """Return the probability of each token given the preceding `length - 1` tokens."""
        if length == 1:
            return self.unigrams.probabilities(tokens.counts)
        lower_order_probs = self.probabilities(block, tokens, length - 1)
        ngrams = tokens.ngrams(length)
        contexts = unpack(block[f"contexts{length}"])
        counts = unpack(block[f"counts{length}"])["count"][
            self.numbering.distinct(ngrams, length)[2]
        ]
        context_idx = self.numbering.distinct(ngrams, length - 1)[2]
        discounted_probs = (
            _apply_discounts(counts, self.discounts[length - 2])
            / contexts["total"][context_idx]
        )
        return np.where(
            counts > 0,
            discounted_probs,
            contexts["backoff"][context_idx] * lower_order_probs,
        )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _reserve_unseen_mass(
    totals: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of 1 where discounting leaves no mass for unseen events, so no token has zero probability."""
    return totals + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _token_codes(block: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index into a vocabulary that starts with `BOUNDARY_TOKEN`, and the text offsets."""
    texts = unpack(block["texts"])
    return np.insert(
        texts["codes"] + 1, segment_offsets(texts["counts"])[1:], 0
    ), segment_offsets(texts["counts"] + 1)


def _token_hashes(block: Row) -> np.ndarray:
    return np.insert(unpack(block["vocabulary"])["hashes"], 0, BOUNDARY_TOKEN)


def _small_count_frequencies(counts: np.ndarray) -> list[int]:
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    ).tolist()


def _count_frequencies(table: DataFrame) -> np.ndarray:
    """Return the number of entries with each small count (the counts of counts), summed over all partitions."""
    totals = dict(
        table.select(posexplode("frequencies"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    return np.array(
        [totals.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)], np.float64
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys`, and the offsets of each run of equal keys in sorted order."""
    sort_idx = np.argsort(keys)
    return sort_idx, np.append(np.flatnonzero(run_starts(keys[sort_idx])), len(keys))


def _count_words(blocks: DataFrame, num_partitions: int) -> DataFrame:
    def emit_counts(block: Row) -> tuple[np.ndarray, Arrays]:
        hashes = _token_hashes(block)
        return hash_partition_ids(hashes, num_partitions), {
            "hash": hashes,
            "count": np.bincount(_token_codes(block)[0]),
        }

    def merge_counts(entries: Arrays) -> Mapping:
        sort_idx, offsets = _sort_and_group(entries["hash"])
        counts = segment_sums(entries["count"][sort_idx], offsets, np.int64)
        packed = pack(
            {"hash": entries["hash"][sort_idx[offsets[:-1]]], "count": counts}
        )
        frequencies = _small_count_frequencies(counts)
        return {
            "entries": packed,
            "words": len(counts),
            "tokens": int(counts.sum()),
            "frequencies": frequencies,
        }

    schema_ddl = "entries binary, words long, tokens long, frequencies array<long>"
    return build_partitioned_table(
        blocks.drop("rows"),
        emit_counts,
        {"hash": np.uint64, "count": np.uint32},
        merge_counts,
        schema_ddl,
    )


def _assign_word_ids(
    blocks: DataFrame, model: KatzModel, scratch: ScratchSpace
) -> DataFrame:
    """Rewrite each block's vocabulary with the model's word id (`number`) and `count`, deleting the saved input."""
    encoding = model.numbering

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        hashes = _token_hashes(block)
        return hash_partition_ids(hashes, encoding.parts), {"hash": hashes}

    def look_up_words(requests: Arrays, partition: Row | None) -> Arrays:
        if partition is None:
            return {
                "number": np.full(len(requests["hash"]), encoding.unknown),
                "count": np.zeros(len(requests["hash"])),
            }
        entries = unpack(partition["entries"])
        indices = find_sorted_indices(entries["hash"], requests["hash"])
        word_ids = np.where(
            indices >= 0,
            partition["part"].as_py() * encoding.stride + indices,
            encoding.unknown,
        )
        return {"number": word_ids, "count": np.append(entries["count"], 0)[indices]}

    response_layout = {"number": encoding.layout(1)["word0"], "count": np.int64}
    block_vocab = blocks.select("block", "vocabulary")
    model_vocab = model.vocabulary.select("part", "entries")
    responses = scratch.save(
        query_partitions(
            block_vocab,
            build_requests,
            {"hash": np.uint64},
            look_up_words,
            response_layout,
            model_vocab,
        )
    )
    blocks_with_ids = scratch.save(
        blocks.drop("vocabulary").join(responses.toDF("block", "vocabulary"), "block")
    )
    scratch.discard(blocks, responses)
    return blocks_with_ids


def _count_ngrams(blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Count the n-grams one order above the model's, storing each with the lower-order probability of its last word."""
    evaluator = Evaluator.of(model)
    encoding = evaluator.numbering
    length = evaluator.order + 1
    key_layout = encoding.layout(length)

    def emit_counts(block: Row) -> tuple[np.ndarray, Arrays]:
        tokens = Tokens.of(block)
        ngrams = {
            **tokens.ngrams(length),
            "shorter": evaluator.probabilities(block, tokens, length - 1),
        }
        partition_ids, unique_idx, inverse = encoding.distinct(ngrams, length)
        return partition_ids, {
            **{name: column[unique_idx] for name, column in ngrams.items()},
            "count": np.bincount(inverse),
        }

    def merge_counts(entries: Arrays) -> Mapping:
        sort_idx, offsets = _sort_and_group(encoding.keys(entries, length))
        counts = segment_sums(entries["count"][sort_idx], offsets, np.int64)
        unique_idx = sort_idx[offsets[:-1]]
        return {
            "entries": pack(
                {
                    **{name: entries[name][unique_idx] for name in key_layout},
                    "count": counts,
                }
            ),
            "shorter": pack(
                {"probability": entries["shorter"][unique_idx]}, transpose=False
            ),
            "frequencies": _small_count_frequencies(counts),
        }

    layout = {**key_layout, "count": np.uint32, "shorter": np.float64}
    schema_ddl = "entries binary, shorter binary, frequencies array<long>"
    return build_partitioned_table(
        blocks.drop("rows"), emit_counts, layout, merge_counts, schema_ddl
    )


def _compute_backoff_weights(
    counts: DataFrame,
    encoding: NgramKeyEncoding,
    context_length: int,
    discounts: np.ndarray,
) -> DataFrame:
    """Compute each context's `total` count and `backoff` weight by aggregating its n-grams across all partitions."""
    key_layout = encoding.layout(context_length)
    sum_layout = dict.fromkeys(("total", "freed", "covered"), np.float64)

    def emit_partial_sums(partition: Row) -> tuple[np.ndarray, Arrays]:
        ngrams = unpack(partition["entries"])
        partition_ids, unique_idx, inverse = encoding.distinct(ngrams, context_length)
        unseen_mass = ngrams["count"] - _apply_discounts(ngrams["count"], discounts)
        terms = (
            ngrams["count"],
            unseen_mass,
            unpack(partition["shorter"])["probability"],
        )
        partial_sums = {
            name: np.bincount(inverse, term) for name, term in zip(sum_layout, terms)
        }
        return partition_ids, {
            **{name: ngrams[name][unique_idx] for name in key_layout},
            **partial_sums,
        }

    def compute_weights(entries: Arrays) -> Mapping:
        sort_idx, offsets = _sort_and_group(encoding.keys(entries, context_length))
        totals, unseen_mass, lower_order_mass = (
            segment_sums(entries[name][sort_idx], offsets) for name in sum_layout
        )
        totals, unseen_mass = _reserve_unseen_mass(totals, unseen_mass)
        backoff = (
            unseen_mass
            / totals
            / np.maximum(1 - lower_order_mass, np.finfo(np.float64).eps)
        )
        contexts = {name: entries[name][sort_idx[offsets[:-1]]] for name in key_layout}
        return {"entries": pack({**contexts, "total": totals, "backoff": backoff})}

    return build_partitioned_table(
        counts,
        emit_partial_sums,
        {**key_layout, **sum_layout},
        compute_weights,
        "entries binary",
    )


def _look_up_levels(
    blocks: DataFrame, model: KatzModel, scratch: ScratchSpace
) -> DataFrame:
    """Join each model level's n-gram counts and context statistics onto blocks that already have word ids."""
    enriched = blocks
    for length, level in enumerate(model.levels, 2):
        counts = _look_up_ngrams(
            blocks,
            level.counts,
            model.numbering,
            length,
            length,
            {"count": np.int64(0)},
        )
        context_defaults = {"total": np.float64(1), "backoff": np.float64(1)}
        contexts = _look_up_ngrams(
            blocks,
            level.contexts,
            model.numbering,
            length,
            length - 1,
            context_defaults,
        )
        for name, responses in (
            (f"counts{length}", counts),
            (f"contexts{length}", contexts),
        ):
            enriched = enriched.join(
                scratch.save(responses).toDF("block", name), "block"
            )
    return enriched


def _look_up_ngrams(
    blocks: DataFrame,
    table: DataFrame,
    encoding: NgramKeyEncoding,
    length: int,
    key_length: int,
    defaults: Mapping[str, np.generic],
) -> DataFrame:
    """Look up each block's distinct n-gram prefixes of `key_length` words, using `defaults` for missing keys."""

    def build_requests(block: Row) -> tuple[np.ndarray, Arrays]:
        ngrams = Tokens.of(block).ngrams(length)
        partition_ids, unique_idx, _ = encoding.distinct(ngrams, key_length)
        return partition_ids, {
            name: column[unique_idx] for name, column in ngrams.items()
        }

    def look_up_values(requests: Arrays, partition: Row | None) -> Arrays:
        if partition is None:
            return {
                name: np.full(len(requests["word0"]), default)
                for name, default in defaults.items()
            }
        entries = unpack(partition["entries"])
        indices = find_sorted_indices(
            encoding.keys(entries, key_length), encoding.keys(requests, key_length)
        )
        return {
            name: np.append(entries[name], default)[indices]
            for name, default in defaults.items()
        }

    response_layout = {name: type(default) for name, default in defaults.items()}
    return query_partitions(
        blocks.drop("rows"),
        build_requests,
        encoding.layout(key_length),
        look_up_values,
        response_layout,
        table,
    )
