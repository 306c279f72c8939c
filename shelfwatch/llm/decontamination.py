"""Benchmark decontamination: find and remove test items that have leaked into training texts.

The hashes of the benchmark's normalised word windows (n-grams) are broadcast. Each task hashes and looks up every window
of its texts, then verifies each hit word by word against the benchmark, so hash collisions never cause false positives.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfwatch.llm.arrays import (
    build_hash_filter,
    probe_hash_filter,
    merge_intervals,
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
    run_starts,
    window_hashes,
)
from shelfwatch.llm.frames import ScratchSpace, annotate, join_findings, row_digest
from shelfwatch.llm.words import ALPHANUMERIC, Words
from shelfwatch.operators.frames import allow_skew_join

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast index. The index uses about ten times as much memory.
INDEX_TEXT_BYTES = 16 << 20

SPANS = "array<struct<start: long, end: long>>"
HITS = f"word_spans {SPANS}, item_ids array<string>"
FINDINGS = f"n_words long, n_hit long, {HITS}, spans {SPANS}, clean_text string"


class WindowIndex(NamedTuple):
    """Inverted index from distinct word windows, sorted by hash, to the benchmark items that contain them."""

    hashes: np.ndarray
    flags: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    distinct_widths: list[int]
    holder_bounds: np.ndarray
    holders: np.ndarray
    spellings: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "WindowIndex":
        """Build an index from a table with `item_id` and `text` columns."""
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        word_hashes = words.hashes()
        spellings = words.spellings(np.arange(len(words.starts)))
        item_widths = np.minimum(words.counts, window_words)
        window_counts = np.where(item_widths > 0, words.counts - item_widths + 1, 0)
        item_indices = segment_ids(window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        widths = item_widths[item_indices]
        hashes = np.zeros(len(starts), np.uint64)
        distinct_widths = np.unique(widths).tolist()
        for width in distinct_widths:
            hashes[widths == width] = window_hashes(word_hashes, width)[
                starts[widths == width]
            ]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]
        item_indices = item_indices[order]
        is_first = run_starts(hashes, widths)
        for offset in range(window_words):
            candidates = np.flatnonzero(~is_first & (widths > offset))
            is_first[candidates] = ~_equal(
                spellings.take(starts[candidates] + offset),
                spellings.take(starts[candidates - 1] + offset),
            )
        bounds = np.append(np.flatnonzero(is_first), len(is_first))
        ids = items["item_id"].combine_chunks()
        hash_filter = build_hash_filter(hashes)
        return cls(
            hashes[is_first],
            hash_filter,
            starts[is_first],
            widths[is_first],
            distinct_widths,
            bounds,
            item_indices,
            spellings,
            ids,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window ID of every verified match in `words`."""
        word_hashes = words.hashes()
        all_hits = [np.zeros((2, 0), np.int64)]
        for width in self.distinct_widths:
            hashes = window_hashes(word_hashes, width)
            positions = probe_hash_filter(self.flags, hashes)
            low, high = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            positions, window_ids = np.repeat(positions, high - low), concat_ranges(
                low, high - low
            )
            is_valid = (self.widths[window_ids] == width) & (
                words.text_of(positions) == words.text_of(positions + width - 1)
            )
            hits = np.stack([positions[is_valid], window_ids[is_valid]])
            for offset in range(width):
                expected = self.spellings.take(self.firsts[hits[1]] + offset)
                hits = hits[:, _equal(words.spellings(hits[0] + offset), expected)]
            all_hits.append(hits)
        return tuple(np.concatenate(all_hits, axis=1))

    def items_of(self, window_id: int) -> list[str | None]:
        """Return the IDs of the benchmark items that contain a window."""
        return self.item_ids.take(
            self.holders[
                self.holder_bounds[window_id] : self.holder_bounds[window_id + 1]
            ]
        ).to_pylist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Flag the words in each text that match a window of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. Adds `n_words`, `n_hit`, the sorted `item_ids`, the
    matched ranges as `word_spans` and code point `spans` (zero-based, end-exclusive), and `clean_text` with them removed.

    A benchmark of up to `index_text_bytes` needs one pass and no shuffle. A larger one is indexed in chunks of at most
    that size, with one pass per chunk and the same result.

    Null or empty texts have no words, in both documents and items; null texts stay null. Duplicate documents each get
    a result, and duplicate item IDs are listed once. An item with a null ID still flags words but is not listed.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    *prior_chunks, last_chunk = _split_by_bytes(items, index_text_bytes)
    text = col(text_column).cast("string")
    no_hits = from_json(lit("{}"), HITS)
    if not prior_chunks:
        return _scan(docs, text, no_hits, last_chunk, window_words)

    scratch = ScratchSpace(docs.sparkSession, "contamination")
    scans = (
        _scan(docs.select(text.alias("text")), "text", no_hits, chunk, window_words)
        for chunk in prior_chunks
    )
    hit_columns = row_digest("text").alias("row_key"), "word_spans", "item_ids"
    hits = [
        scratch.save(scan.filter("n_hit > 0").select(*hit_columns).distinct())
        for scan in scans
    ]
    aggregations = [
        flatten(collect_list(name)).alias(name) for name in ("word_spans", "item_ids")
    ]
    merged_hits = allow_skew_join(
        reduce(DataFrame.union, hits).groupBy("row_key").agg(*aggregations), "row_key"
    )
    joined, prior_hits_column = join_findings(docs, row_digest(text), merged_hits)
    return _scan(
        joined, text, coalesce(prior_hits_column, no_hits), last_chunk, window_words
    ).drop(prior_hits_column)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Remove the contaminated `documents`, or only the matched `spans`, preserving the input columns.

    Texts with no match, including null texts, are returned unchanged. See `find_contamination` for the `options`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    rows = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    annotated = find_contamination(rows, benchmark, **options)
    if remove == "documents":
        return annotated.filter("n_hit = 0").select("row.*")
    return annotated.select(
        col("row").withField(text_column, col("clean_text")).alias("row")
    ).select("row.*")


def _split_by_bytes(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into chunks whose measured size, excluding each chunk's largest item, is at most `max_bytes`."""
    item_bytes = (
        coalesce(octet_length("text"), lit(0))
        + coalesce(octet_length("item_id"), lit(0))
        + 1
    )
    num_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(num_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_chunk_bytes = chunk_sizes.agg(F.max("load")).first()[0] or 0
        if largest_chunk_bytes <= max_bytes:
            return [items.filter(chunk_id == i) for i in range(num_chunks)]
        num_chunks = num_chunks * largest_chunk_bytes // max_bytes + 1


def _scan(
    docs: DataFrame,
    text: Column | str,
    prior_hits: Column,
    items: DataFrame,
    window_words: int,
) -> DataFrame:
    """Scan `docs` for the windows of `items`, merge the matches with `prior_hits`, and add the `FINDINGS` columns."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(WindowIndex.of(items.toArrow(), window_words))
    )

    def scan_batch(texts: pa.Array, prior_batch_hits: pa.StructArray) -> pa.StructArray:
        index = WindowIndex(*broadcast_index.value)
        words = Words.of(texts, ALPHANUMERIC)
        positions, window_ids = index.occurrences(words)
        item_ids = [
            set(ids or ()) for ids in prior_batch_hits.field("item_ids").to_pylist()
        ]
        for row, window_id in set(
            zip(words.text_of(positions).tolist(), window_ids.tolist())
        ):
            item_ids[row].update(index.items_of(window_id))

        prior_spans = prior_batch_hits.field("word_spans")
        text_offsets = words.bounds[pc.list_parent_indices(prior_spans).to_numpy()]
        prior_starts, prior_ends = (
            text_offsets + offsets.to_numpy()
            for offsets in prior_spans.flatten().flatten()
        )
        starts = np.append(positions, prior_starts)
        ends = np.append(positions + index.widths[window_ids], prior_ends)
        rows, starts, ends = merge_intervals(words.text_of(starts), starts, ends)
        word_spans = to_struct_array(
            start=starts - words.bounds[rows], end=ends - words.bounds[rows]
        )
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            word_spans=to_list_array(
                word_spans, np.bincount(rows, minlength=len(texts))
            ),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            spans=words.character_spans(starts, ends),
            clean_text=words.without(starts, ends, texts),
        )

    return annotate(docs, scan_batch, FINDINGS, text, prior_hits)


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)
