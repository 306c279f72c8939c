"""Tokenises a batch of texts and hashes the words directly on the UTF-8 bytes, without a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    mix,
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
    slice_by_weight,
)

# Lookup tables marking the bytes that belong to a word, applied after lower-casing A-Z. Non-ASCII bytes always do.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 0x7F or chr(byte).isalpha() for byte in range(256))

# Bytes of text a task processes at once. This keeps its arrays small enough for the CPU cache.
CHUNK_BYTES = 1 << 19

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into one or more slices of whole texts, each holding at most `chunk_bytes` plus one more text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def concatenate(texts: pa.Array, ending: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Return one buffer of the texts, each followed by `ending`, and their offsets. Nulls are treated as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return ending.join([*parts, b""]), segment_offsets(
        np.array([len(part) + len(ending) for part in parts], np.int64)
    )


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each buffer offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words(NamedTuple):
    """The words in a batch of texts, indexed consecutively across the batch."""

    original: bytes
    lowered: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenise into maximal runs of `word_bytes`. Text `i` contains the words `bounds[i] .. bounds[i + 1] - 1`."""
        original, text_bounds = concatenate(texts)
        lowered = original.lower() + b" " * 8
        is_word_byte = np.frombuffer(b"\0" + lowered.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            original,
            lowered,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `length` bytes (at most 8), and their `length`-byte prefix hashes."""
        word_indices = np.flatnonzero(self.ends - self.starts > length)
        return word_indices, mix(
            sliding_uint64_view(self.lowered)[self.starts[word_indices]]
            & LOW_BYTE_MASKS[length]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lower-cased word, computed in eight-byte blocks."""
        blocks = sliding_uint64_view(self.lowered)
        lengths = self.ends - self.starts
        state = (
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = long_words[segment_ids(tail_counts)]
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        state[long_words] += segment_sums(
            mix(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            segment_offsets(tail_counts),
            np.uint64,
        )
        return mix(state)

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the lower-cased bytes of the given words."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        return split_buffer(
            np.frombuffer(self.lowered, np.uint8)[
                concat_ranges(self.starts[word_indices], lengths)
            ],
            lengths,
        )

    def character_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted, half-open word ranges to one list of `(start, end)` code point offsets per text."""
        text_ids = self.text_of(span_starts)
        continuations = np.flatnonzero(
            np.frombuffer(self.original, np.uint8) & 0xC0 == 0x80
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                self.text_bounds[text_ids],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            )
        )
        return to_list_array(
            to_struct_array(start=start - text_start, end=end - text_start),
            np.bincount(text_ids, minlength=len(self.counts)),
        )

    def without(
        self, span_starts: np.ndarray, span_ends: np.ndarray, texts: pa.Array
    ) -> pa.Array:
        """Remove disjoint, half-open word ranges from the source `texts`. Nulls are preserved."""
        keep_mask = np.ones(len(self.original), bool)
        keep_mask[self.text_bounds[1:] - 1] = False
        span_lengths = self.ends[span_ends - 1] - self.starts[span_starts]
        keep_mask[concat_ranges(self.starts[span_starts], span_lengths)] = False
        removed_bytes = np.bincount(
            self.text_of(span_starts), span_lengths, len(texts)
        ).astype(np.int64)
        remaining = split_buffer(
            np.frombuffer(self.original, np.uint8)[keep_mask],
            np.diff(self.text_bounds) - 1 - removed_bytes,
        )
        return pc.if_else(texts.is_valid(), remaining.view(pa.string()), None)


def split_buffer(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Split a buffer into consecutive binary values of the given lengths."""
    offsets = pa.py_buffer(segment_offsets(lengths).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )
