"""Prefix filtering for subsequences: selects a few probe shingles, one of which any similar subsequence must contain.

Choosing the rarest shingles avoids pairwise comparisons between the many documents that share a frequent phrase.
"""

import numpy as np

from shelfwatch.llm.arrays import count_in_intervals, merge_intervals

STARTS_PER_CHUNK = 1 << 15


def choose_probes(
    starts: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    removed: np.ndarray,
    recurring: np.ndarray,
    width: int,
    similarity: float,
) -> dict[str, np.ndarray]:
    """Return each probe's `position` and the range [`start`, `end`) of subsequence start positions it covers.

    `frequencies` holds each shingle's frequency, or 0 if no earlier text contains it. A similar subsequence can be
    missing more shingles if it has `recurring` ones, so `spare` probes only need to match postings with such repeats.
    """
    slack, max_slack = (
        int(width * ratio + 1e-9)
        for ratio in ((1 - similarity) / (1 + similarity), 1 - similarity)
    )
    frequency_key = np.minimum(frequencies, 1 << 31) << 30 | (
        shingles >> np.uint64(34)
    ).view(np.int64)
    removed_last_key = (removed & (frequencies > 0)).astype(
        np.int64
    ) << 62 | frequency_key
    n_removed_ranges = removed[starts] + count_in_intervals(
        removed[1:] & ~removed[:-1], starts, starts + width - 1
    )
    no_repeats = count_in_intervals(recurring, starts, starts + width) == 0

    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(starts), STARTS_PER_CHUNK):
        chunk = slice(offset, offset + STARTS_PER_CHUNK)
        chunk_starts = starts[chunk, None]
        positions = chunk_starts + np.arange(width)
        prefix, alt_prefix = (
            chunk_starts
            + np.argsort(sort_key[positions], axis=1, kind="stable")[:, : max_slack + 1]
            for sort_key in (frequency_key, removed_last_key)
        )
        n_distinct = 1 + np.count_nonzero(
            np.diff(np.sort(shingles[positions])), axis=1, keepdims=True
        )
        dense_rank = (
            np.cumsum(np.diff(frequency_key[prefix], prepend=-1) != 0, axis=1) - 1
        )
        pair_counts = frequencies[prefix] * (
            dense_rank <= n_distinct * (1 - similarity) + 1e-9
        )
        # A match on already removed shingles alone adds nothing, unless it spans a gap between two removed ranges.
        alt_pair_counts = frequencies[alt_prefix] * (
            ~removed[alt_prefix] | (n_removed_ranges[chunk, None] > 1)
        )

        # Neither prefix misses a match, so use the one that generates fewer candidate pairs.
        use_alt = alt_pair_counts.sum(axis=1, keepdims=True) < pair_counts.sum(
            axis=1, keepdims=True
        )
        row, col = np.nonzero(np.where(use_alt, alt_pair_counts, pair_counts))
        probe_keys = np.where(use_alt, alt_prefix, prefix)[row, col] * 2 + (
            no_repeats[chunk][row] & (col > slack)
        )
        results.append(
            np.stack(
                merge_intervals(
                    probe_keys, chunk_starts[row, 0], chunk_starts[row, 0] + 1
                )
            )
        )
    probe_keys, range_starts, range_ends = np.concatenate(results, axis=1)
    return {
        "position": probe_keys // 2,
        "spare": probe_keys % 2 == 1,
        "start": range_starts,
        "end": range_ends,
    }
