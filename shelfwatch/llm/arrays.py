"""Small NumPy helpers for the work inside a task: hashes, ragged ranges and intervals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(
    hashes: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """A hash of the `width` consecutive hashes from each of the `starts`, by default from every possible one."""
    count = max(len(hashes) - width + 1, 0) if starts is None else len(starts)
    windows = np.full(count, width, np.uint64)
    for step in range(width):
        windows *= GOLDEN_GAMMA
        windows += (
            hashes[step : step + count] if starts is None else hashes[starts + step]
        )
    return mix(windows)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments of these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length - 1`, one after the other."""
    bounds = segment_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each of the consecutive segments that make up `values`; zero for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into at least one slice. A slice weighs at most `limit`, not counting its last element."""
    cuts = np.flatnonzero(run_starts(segment_offsets(weights)[:-1] // limit))[
        1:
    ].tolist()
    return map(slice, [0, *cuts], [*cuts, len(weights)])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and each value's place among them. Only the distinct values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    return distinct[order], places[encoded.indices.to_numpy()]


def find_sorted_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """A table of flags with which `may_hold` rules out most values that are not among `hashes`."""
    flags = np.zeros(1 << max(20, (8 * len(hashes)).bit_length()), bool)
    flags[hashes.view(np.int64) & (len(flags) - 1)] = True
    return flags


def probe_hash_filter(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of the hashes that pass a `hash_filter`."""
    return np.flatnonzero(flags[hashes.view(np.int64) & (len(flags) - 1)])


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite the half-open intervals of each group that overlap or touch. Returns groups, starts and ends, sorted."""
    if not len(groups):
        return groups, starts, ends
    shift = groups.astype(np.int64) * (int(ends.max()) + 1)
    order = np.argsort(shift + starts, kind="stable")
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    shift = shift[order]
    reached = np.maximum.accumulate(shift + ends)
    firsts = np.flatnonzero(
        np.concatenate([[True], (shift + starts)[1:] > reached[:-1]])
    )
    return groups[firsts], starts[firsts], np.maximum.reduceat(ends, firsts)


def coverage_counts(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """How many of the half-open intervals cover each position below `length`."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:length]


def count_in_intervals(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """How many flags are set in each half-open interval."""
    before = segment_offsets(flags)
    return before[ends] - before[starts]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(segment_offsets(lengths).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An array of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
