"""NumPy helpers for vectorised processing of a single batch within a task."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOWS_AT_ONCE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values. Distinct inputs never collide."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of one occurrence of each distinct value, and the inverse indices."""
    codes, uniques = pd.factorize(values)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling hash of the window starting at each position, truncated at the array end."""
    positions = np.arange(len(hashes))
    return range_hashes(
        hashes, positions, np.minimum(positions + window_size, len(hashes))
    )


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute an order-dependent hash of each non-empty range, in constant time per range."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    `owner` is the sequence index, `first` and `last` are the start positions of the run's first
    and last windows, and `pick` is the position of the minimizer.
    """

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pick: np.ndarray


def find_minimizers(
    values: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> Minimizers:
    """Find each window's minimizer: the smallest hash among its first `num_candidates` values.

    Windows never cross the sequence boundaries in `offsets`. Identical windows select the same
    relative position wherever they occur, and adjacent windows usually share a minimizer.
    """
    window_starts = [np.empty(0, np.int64)]
    min_positions = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(values) - window_size + 1, _WINDOWS_AT_ONCE):
        minima = (
            values[chunk_start : chunk_start + _WINDOWS_AT_ONCE + num_candidates - 1]
            * GOLDEN_GAMMA
        )
        minima &= ~_POSITION_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        span = 1
        while step := min(span, num_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = run_starts(minima)
        window_starts.append(chunk_start + change_points)
        min_positions.append(
            chunk_start + (minima[change_points] & _POSITION_MASK).astype(np.int64)
        )
    window_starts = np.concatenate(window_starts)
    min_positions = np.concatenate(min_positions)

    first = np.union1d(window_starts[run_starts(min_positions)], offsets)
    first, next_first = first[:-1], first[1:]
    sequence_ids = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(next_first - 1, offsets[sequence_ids + 1] - window_size)
    is_valid = first <= last
    selected_positions = min_positions[
        np.searchsorted(window_starts, first[is_valid], side="right") - 1
    ]
    return Minimizers(
        sequence_ids[is_valid], first[is_valid], last[is_valid], selected_positions
    )


def to_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values, already sorted by parent index, into `num_lists` Arrow lists.

    Unsigned 64-bit hashes are reinterpreted as signed for Spark compatibility.
    """
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    signed_values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets, signed_values)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric Arrow lists and each value's parent list index."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)
