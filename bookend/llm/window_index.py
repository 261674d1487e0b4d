"""An index of all word windows (n-grams) in a corpus, used to find their earlier occurrences.

There is one window per word, far too many to shuffle as rows. Instead, each task partitions its
window hashes into buckets and emits a compressed payload for each, at about nine bytes per window.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookend.llm.arrays import combine_hashes, first_occurrence_indices, run_start_mask
from bookend.llm.words import Words, window_hashes
from bookend.llm.workers import MEGABYTE, map_groups, map_rows

BLOCK_WINDOWS = 256
BUCKET_BYTES = 2 * MEGABYTE
SOURCE_COLUMNS = ["source_id", "source_tag", "block"]

_CHUNK_BYTES = 4 * MEGABYTE
_ENTRY_DTYPE = np.dtype(
    [("print", "<u8"), ("id", "<i8"), ("tag", "<i2"), ("start", "<i4")]
)
# The high bits of a hash select the bucket; these low bits distinguish the windows within it.
_FINGERPRINT_MASK = np.uint64(2**48 - 1)
_LINKS_SCHEMA = (
    "id bigint, tag smallint, source_id bigint, source_tag smallint, start int"
)


def find_source_blocks(
    texts: DataFrame, window_size: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """For each ``id`` and ``tag``, find the blocks containing earlier occurrences of its windows.

    A block, identified by ``SOURCE_COLUMNS``, is an aligned range of ``BLOCK_WINDOWS`` windows in
    one text; only offsets ``low`` through ``high`` are relevant. Every window with an earlier
    occurrence, ordered by id, tag and position, appears in one of the blocks. There is one bucket
    per ``bucket_bytes`` of text, so task memory does not grow with the corpus.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = ceil(total_bytes / bucket_bytes)

    def index_windows(texts: pa.Array, ids: pa.Array, tags: pa.Array) -> tuple:
        return _bucket_entries(
            Words.of(texts), ids.to_numpy(), tags.to_numpy(), window_size, num_buckets
        )

    # Sort so that a chunk's first occurrence is its earliest, and task retries get the same chunks.
    sorted_texts = texts.select("text", "id", "tag").sortWithinPartitions(
        "id", "tag", "text"
    )
    payloads = map_rows(
        sorted_texts, index_windows, "bucket bigint, parcel binary", _CHUNK_BYTES
    )
    links = map_groups(payloads, "bucket", _link_to_first, _LINKS_SCHEMA).selectExpr(
        "*",
        f"int(start div {BLOCK_WINDOWS}) AS block",
        f"start % {BLOCK_WINDOWS} AS within",
    )
    return links.groupBy("id", "tag", *SOURCE_COLUMNS).agg(
        F.min("within").alias("low"), F.max("within").alias("high")
    )


def _bucket_entries(
    words: Words, ids: np.ndarray, tags: np.ndarray, window_size: int, num_buckets: int
) -> tuple:
    """Build a chunk's index entries and return one compressed payload per non-empty bucket.

    If a window repeats within the chunk, only its first occurrence uses the unsalted hash. All
    occurrences are also grouped under a hash salted for this chunk. This avoids skew: a passage
    shared by a third of the corpus is spread over all buckets, and its duplicates reference many
    sources instead of one.
    """
    row_idx, word_idx = words.windows(window_size)
    hashes = window_hashes(words.hashes(), window_size)[word_idx]
    first_idx = first_occurrence_indices(hashes)
    is_first = first_idx == np.arange(len(first_idx))
    is_repeated = ~is_first
    is_repeated[first_idx[is_repeated]] = True
    window_idx = np.append(np.flatnonzero(is_first), np.flatnonzero(is_repeated))
    hashes = np.append(
        hashes[is_first],
        combine_hashes(hashes[is_repeated], ids[row_idx[first_idx[is_repeated]]]),
    )

    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    row_idx = row_idx[window_idx[order]]
    word_idx = word_idx[window_idx[order]]
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["print"], entries["start"] = (
        hashes[order] & _FINGERPRINT_MASK,
        word_idx - words.offsets[row_idx],
    )
    entries["id"], entries["tag"] = ids[row_idx], tags[row_idx]

    starts = np.flatnonzero(run_start_mask(bucket_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    # Transpose into byte planes so that rarely changing bytes form long, compressible runs.
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    payloads = [
        compressor.compress(part.tobytes()) for part in np.hsplit(planes, starts)[1:]
    ]
    return bucket_ids[starts].astype(np.int64), payloads


def _link_to_first(parcels: pa.Array) -> tuple:
    """Link each duplicate entry in a bucket to the location of its first occurrence."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = (
        np.frombuffer(decompress(payload), np.uint8) for payload in parcels.to_pylist()
    )
    planes = np.hstack(
        [part.reshape(_ENTRY_DTYPE.itemsize, -1) for part in decompressed]
    )
    entries = np.ascontiguousarray(planes.T).view(_ENTRY_DTYPE).ravel()

    first_idx = first_occurrence_indices(np.ascontiguousarray(entries["print"]))
    entries = entries[np.bincount(first_idx, minlength=len(first_idx))[first_idx] > 1]
    entries = entries[
        np.lexsort([entries[name] for name in reversed(_ENTRY_DTYPE.names)])
    ]
    entries = entries[run_start_mask(*(entries[name] for name in _ENTRY_DTYPE.names))]
    is_first = run_start_mask(entries["print"])
    duplicates = entries[~is_first]
    sources = entries[is_first][np.cumsum(is_first)[~is_first] - 1]
    return (
        duplicates["id"],
        duplicates["tag"],
        sources["id"],
        sources["tag"],
        sources["start"],
    )
