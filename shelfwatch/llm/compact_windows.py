"""Compact windows (Peng, Wang and Deng, 2023): a space-efficient encoding of the min-hashes of all long subsequences.

In the Cartesian tree of a text's hash values, the node at `centre` whose subtree spans `left .. right - 1` is the
minimum of every subsequence in that span that contains it. Only subtrees at least as wide as the minimum passage length
are needed, and a text of n tokens has about 2n / width of them.
"""

from typing import NamedTuple

import numpy as np

from shelfwatch.llm.arrays import GOLDEN_GAMMA, segment_offsets, mix, concat_ranges

# This odd multiplier gives an invertible hash of positions. Using it to break ties keeps trees shallow on repeated tokens.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 32)


class CompactWindows(NamedTuple):
    """Compact windows of concatenated texts. Positions are global offsets; `key` identifies the hash function and token."""

    key: np.ndarray
    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for subsequences of `width` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def token_ranks(tokens: np.ndarray, hash_index: int) -> np.ndarray:
    """Apply the 32-bit hash function selected by `hash_index` to 64-bit token hashes."""
    multiplier = mix(np.array([hash_index + 1], np.uint64) * GOLDEN_GAMMA) | np.uint64(
        1
    )
    return tokens * multiplier >> np.uint64(32)


def compact_windows(
    tokens: np.ndarray, text_lengths: np.ndarray, min_width: int, num_hashes: int
) -> CompactWindows:
    """Compute the windows of at least `min_width` tokens in concatenated texts, for each of `num_hashes` hash functions.

    All trees are built together top-down, one level at a time, by splitting each span at its minimum.
    """
    offsets = segment_offsets(text_lengths)
    tiebreaks = concat_ranges(np.zeros_like(text_lengths), text_lengths).astype(
        np.uint32
    ) * np.uint32(HASH_MULTIPLIER)
    levels = [np.zeros((5, 0), np.int64)]
    for hash_index in range(num_hashes):
        ranks = np.append(
            token_ranks(tokens, hash_index) << np.uint64(32) | tiebreaks, np.uint64(0)
        )
        # Keep spans in descending order so that `reduceat` does no work in the gaps between them.
        text_ids = np.flatnonzero(text_lengths >= min_width)[::-1]
        left = offsets[text_ids]
        right = offsets[text_ids + 1]
        while len(text_ids):
            min_ranks = np.minimum.reduceat(
                ranks, np.append(np.column_stack([left, right]), len(tokens))
            )[:-1:2]
            centre = offsets[text_ids] + min_ranks.astype(np.uint32) * np.uint32(
                HASH_MULTIPLIER_INVERSE
            )
            key = mix(tokens[centre] + np.uint64(hash_index)).view(np.int64)
            levels.append(np.stack([key, text_ids, left, centre, right]))
            left = np.column_stack([centre + 1, left]).ravel()
            right = np.column_stack([right, centre]).ravel()
            is_wide_enough = right - left >= min_width
            text_ids = np.repeat(text_ids, 2)[is_wide_enough]
            left = left[is_wide_enough]
            right = right[is_wide_enough]
    key, *positions = np.concatenate(levels, axis=1)
    return CompactWindows(key.view(np.uint64), *positions)
