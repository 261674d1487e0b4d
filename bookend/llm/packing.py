"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Best-fit decreasing depends only on the number of pieces of each length (Krell et al., 2021). The
packing plan is therefore built from a length histogram, whose size is bounded by the sequence
length. Pieces are then assigned to the planned slots by their rank among pieces of equal length.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookend.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    flatten_list_array,
)
from bookend.llm.corpus import checkpoint_and_cleanup, valid_text
from bookend.llm.tokenizer import CHUNK_BYTES, SharedTokenizer, pre_tokenize
from bookend.llm.workers import map_rows

CAPACITY = 4096
END_ID = 1

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_TYPE = np.dtype("<u4")
_NUM_SALTS = 1024


class SlotAllocation(NamedTuple):
    """Slots for ``count`` pieces of the same ``length``, starting at rank ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``per_sequence`` of them, starting at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split results longer than ``capacity``.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length``
    in tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. Other columns are
    dropped. A null or empty text yields only ``end_id``. Every input row produces its own pieces,
    including duplicate rows and rows with a null id.
    """
    tokenizer = SharedTokenizer.read(documents.sparkSession, tokenizer_file)

    def encode_and_split(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        words, word_offsets = pre_tokenize(texts)
        unique_encodings, encoding_indices = tokenizer.encoder.encode(words)
        ids, token_offsets = flatten_list_array(unique_encodings.take(encoding_indices))
        ids = np.insert(ids.to_numpy(), token_offsets[word_offsets[1:]], end_id).astype(
            _ID_TYPE, copy=False
        )
        token_counts = np.diff(token_offsets[word_offsets]) + 1
        piece_counts = -(-token_counts // capacity)
        row_idx = offsets_to_group_ids(counts_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        piece_bytes = to_binary_array(
            ids.view(np.uint8),
            counts_to_offsets(lengths) * _ID_TYPE.itemsize,
            pa.binary(),
        )
        return (
            doc_ids.take(row_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            piece_bytes,
        )

    texts = documents.select(valid_text(), F.col("doc_id").cast("bigint"))
    return map_rows(texts, encode_and_split, _PIECES_SCHEMA, CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    Sequences are numbered from 0 and filled contiguously from offset 0. Only ``length`` is required.
    All columns are passed through, and their hash breaks ties between pieces of equal length, so the
    result is independent of row order. Duplicate rows each get a slot. A piece whose length is null,
    below 1 or above ``capacity`` gets a null ``sequence_id`` and ``offset``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = pieces.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("bigint"),
        F.xxhash64("*").alias("draw"),
    )
    salted = checkpoint_and_cleanup(
        hashed.withColumn("salt", F.pmod("draw", _NUM_SALTS))
    )

    # Lengths can be heavily skewed, so rank within each salt bucket and then add the bucket's offset.
    bucket_counts = checkpoint_and_cleanup(salted.groupBy("length", "salt").count())
    salt_window = Window.partitionBy("length").orderBy("salt")
    rank_offsets = bucket_counts.select(
        "length",
        "salt",
        (F.sum("count").over(salt_window) - F.col("count")).alias("shift"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    ranked = salted.join(rank_offsets, ["length", "salt"], "left").select(
        "piece",
        F.col("length").alias("wanted"),
        (F.col("shift") + rank_in_bucket - 1).alias("rank"),
    )

    valid_counts = bucket_counts.filter(F.col("length").between(1, capacity))
    histogram = dict(valid_counts.groupBy("length").sum("count").collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=SlotAllocation._fields)
    )
    join_condition = (
        "wanted = length AND rank >= first_rank AND rank < first_rank + count"
    )
    return ranked.join(F.broadcast(slots), F.expr(join_condition), "left").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * wanted AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``lengths``."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout are processed together as a run of consecutive ids. Each length
    adds at most three runs, and each run has fewer than ``sqrt(2 * capacity)`` distinct lengths, so
    the plan size is bounded in terms of ``capacity``, regardless of the piece counts.
    """
    plan: list[SlotAllocation] = []
    runs: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, piece_count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := piece_count - rank:
            if (best_fit_idx := bisect_left(runs, (length,))) < len(runs):
                free_space, run_start, run_size = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                run_start = next_sequence
                run_size = -(-remaining // (capacity // length))
                next_sequence += run_size
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, run_start, num_used))
            if num_used < run_size:
                insort(runs, (free_space, run_start + num_used, run_size - num_used))
    return plan
