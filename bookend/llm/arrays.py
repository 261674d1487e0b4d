"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus ``offsets``: group ``i`` is ``flat[offsets[i]:offsets[i+1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer. Distinct integers never collide."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return mix64(hashes * _GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of integers or booleans. Empty groups sum to zero."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any of ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = np.argsort(values)
    is_start = run_start_mask(values[order])
    indices = np.empty_like(order)
    indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    return indices


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the last of each, sum below ``limit``."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    return column.flatten(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Convert a ragged byte array to an Arrow string or binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
