"""Word shingle sets, MinHash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookend.llm.arrays import (
    combine_hashes,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    sum_by_group,
)
from bookend.llm.words import Words, window_hashes

NUM_HASH_FUNCTIONS = 192
SKETCH_BITS = 4
SKETCH_WORDS = NUM_HASH_FUNCTIONS // 64

_MULTIPLIERS = (mix64(np.arange(NUM_HASH_FUNCTIONS)) | 1).astype(np.uint32)
_MAX_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    A shingle is ``width`` consecutive words after ASCII lowercasing. A shorter text yields a single
    shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    window_counts = np.maximum(counts - width + 1, 0)
    short_rows = np.flatnonzero((counts > 0) & (counts < width))
    positional_hashes = combine_hashes(
        hashes[concat_ranges(words.offsets[short_rows], counts[short_rows])],
        concat_ranges(0, counts[short_rows]),
    )
    shingles = np.insert(
        window_hashes(hashes, width)[words.windows(width)[1]],
        counts_to_offsets(window_counts)[short_rows],
        sum_by_group(positional_hashes, counts_to_offsets(counts[short_rows])),
    )
    offsets = counts_to_offsets(np.maximum(window_counts, counts > 0))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, offsets_to_group_ids(offsets))
    return shingles[distinct_mask], counts_to_offsets(
        sum_by_group(distinct_mask, offsets)
    )


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum of each hash function over each set, or zeros for an empty set."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[nonempty_rows]
    signatures = np.zeros((len(offsets) - 1, NUM_HASH_FUNCTIONS), np.uint32)
    for hash_idx, multiplier in enumerate(_MULTIPLIERS):
        signatures[nonempty_rows, hash_idx] = np.minimum.reduceat(
            values * multiplier, starts
        )
    return signatures


def minhash_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest ``SKETCH_BITS`` bits of ``signatures`` into ``SKETCH_WORDS`` longs per bit plane."""
    bit_planes = [
        np.packbits(signatures >> bit & 1, axis=1) for bit in range(SKETCH_BITS)
    ]
    return np.hstack(bit_planes).view(np.int64)


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only off-diagonal entries are meaningful.
    """
    num_sets = len(offsets) - 1
    codes = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_group_ids(offsets)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    num_shared = int(is_shared.sum())
    chunk_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
    sizes = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((num_sets, min(chunk_size, num_shared - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrix @ matrix.T).astype(np.int64)
    return sizes
