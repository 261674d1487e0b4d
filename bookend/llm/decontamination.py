"""Benchmark contamination detection with spaced seeds (Ma, Tromp and Li, 2002).

A document *overlaps* a benchmark item where thirteen consecutive tokens of each match with at most
three substitutions. Tokens are lowercased runs of letters and digits. A seed hashes the tokens at
the 1 positions of a mask, so a substitution at a 0 position does not change it. The two sides are
joined on their seeds, and each hit is then verified by comparing the surrounding tokens.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookend.functions.sql import union_by_name
from bookend.llm.arrays import (
    mix64,
    offsets_to_group_ids,
    batch_slices,
    concat_ranges,
    run_start_mask,
)
from bookend.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    checkpoint_and_cleanup,
    valid_text,
    enrich_documents,
)
from bookend.llm.words import Words
from bookend.llm.workers import MEGABYTE, map_rows

WINDOW = 13
MAX_SUBSTITUTIONS = 3
# For any three substitutions in thirteen tokens, at least one of these masks avoids all three.
SEED_MASKS = ("1110111", "10110111", "11101101", "1101000111", "1110001011")
MIN_ITEM_TOKENS = 8
BLOCK_BYTES = 4 * MEGABYTE

_OVERLAPS_SCHEMA = "id bigint, version bigint, item_id bigint, start bigint, end bigint"
_SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_POSITION_MULTIPLIERS = mix64(np.arange(WINDOW)) | 1
_PREFILTER_BITS = 22
_HIT_BATCH_SIZE = 50_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``documents`` with their ``overlaps`` with a ``benchmark`` (``item_id``, ``text``).

    Each overlap holds the ``item_id`` and the document's token span from ``start`` to ``end``
    (exclusive). ``item_ids`` lists the matched items, and ``contaminated`` flags documents with any
    match. There are no false negatives. Items of eight to twelve tokens must match exactly and in
    full; shorter items are ignored, as such phrases are too common to indicate contamination.

    The benchmark's seeds are broadcast, so the corpus's seeds are never shuffled, however skewed
    they are. A benchmark larger than ``block_bytes`` is split into blocks of about that size, each
    with its own pass over the corpus.

    Null and empty texts have no overlaps, and an empty benchmark flags no documents. A null
    ``item_id`` is reported as null. Duplicate items count once, and duplicate documents each get
    the same result.
    """
    items = checkpoint_and_cleanup(
        benchmark.select(
            F.col("item_id").cast("bigint"), valid_text().alias("text")
        ).distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    texts = documents.select(valid_text(), *identity_columns())
    matches = union_by_name(
        *(_find_overlaps(texts, items.filter(block_id == n)) for n in range(num_blocks))
    )
    overlaps = F.sort_array(F.collect_set(F.struct("item_id", "start", "end"))).alias(
        "overlaps"
    )

    def build_result(summary: Column) -> Column:
        doc_overlaps = F.coalesce(summary["overlaps"], F.array())
        return F.struct(
            summary.isNotNull().alias("contaminated"),
            F.array_distinct(doc_overlaps["item_id"]).alias("item_ids"),
            doc_overlaps.alias("overlaps"),
        )

    return enrich_documents(
        documents,
        checkpoint_and_cleanup(matches.groupBy(IDENTITY_COLUMNS).agg(overlaps)),
        build_result,
    )


def _find_overlaps(texts: DataFrame, items: DataFrame) -> DataFrame:
    block = items.filter(F.length("text") > 0).toArrow()
    broadcast_index = texts.sparkSession.sparkContext.broadcast(_SeedIndex(block))

    def find_verified_hits(texts: pa.Array, ids: pa.Array, versions: pa.Array) -> tuple:
        index = broadcast_index.value
        row, item, start, end = index.overlaps(_tokenize(texts)).T
        return ids.take(row), versions.take(row), index.item_ids.take(item), start, end

    return map_rows(texts, find_verified_hits, _OVERLAPS_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, with one token per Han or kana character."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    spaced = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return Words.of(spaced, _SEPARATORS.take)


def _compute_seeds(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per mask, holding its seed at every position of ``tokens``."""
    for mask in SEED_MASKS:
        seeds = np.zeros(max(len(tokens) - len(mask) + 1, 0), np.uint64)
        for position, bit in enumerate(mask):
            if bit == "1":
                seeds += (
                    tokens[position : position + len(seeds)]
                    * _POSITION_MULTIPLIERS[position]
                )
        yield seeds


class _SeedIndex:
    """An index of one benchmark block: its tokens, and its sorted seeds with their positions."""

    def __init__(self, items: pa.Table):
        words = _tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.tokens = words.hashes()
        self.offsets = words.offsets
        seeds_by_mask = list(_compute_seeds(self.tokens))
        seeds = np.concatenate(seeds_by_mask)
        positions = concat_ranges(
            0, np.array([len(mask_seeds) for mask_seeds in seeds_by_mask])
        )
        eligible = np.flatnonzero(
            words.counts[offsets_to_group_ids(self.offsets)[positions]]
            >= MIN_ITEM_TOKENS
        )
        order = eligible[np.argsort(seeds[eligible])]
        self.seeds = seeds[order]
        self.positions = positions[order].astype(np.int32)
        self.screen = np.zeros(2**_PREFILTER_BITS, bool)
        self.screen[self._slot(self.seeds)] = True

    @staticmethod
    def _slot(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> (64 - _PREFILTER_BITS)).view(np.int64)

    def overlaps(self, words: Words) -> np.ndarray:
        """Return the spans of ``words`` that overlap an item, as (text, item, start, end) rows."""
        tokens = words.hashes()
        spans = np.empty((0, 4), np.int64)
        for seeds in _compute_seeds(tokens):
            candidates = np.flatnonzero(self.screen.take(self._slot(seeds)))
            first_hit = np.searchsorted(self.seeds, seeds[candidates])
            hit_counts = (
                np.searchsorted(self.seeds, seeds[candidates], "right") - first_hit
            )
            for batch in batch_slices(hit_counts, _HIT_BATCH_SIZE):
                text_pos = np.repeat(candidates[batch], hit_counts[batch])
                item_pos = self.positions[
                    concat_ranges(first_hit[batch], hit_counts[batch])
                ]
                windows = self._windows_around(
                    tokens, words.offsets, text_pos, item_pos
                )
                spans = _merge_spans(np.concatenate([spans, windows]))
        return spans

    def _windows_around(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Return the span covered by each hit's matching windows, dropping hits that have none."""
        text = np.searchsorted(offsets, text_pos, "right") - 1
        item = np.searchsorted(self.offsets, item_pos, "right") - 1
        max_left = np.minimum(text_pos - offsets[text], item_pos - self.offsets[item])[
            :, None
        ]
        max_right = np.minimum(
            offsets[text + 1] - text_pos, self.offsets[item + 1] - item_pos
        )[:, None]
        width = np.minimum(self.offsets[item + 1] - self.offsets[item], WINDOW)[:, None]

        relative_pos = np.arange(1 - WINDOW, WINDOW)
        text_tokens = tokens.take(text_pos[:, None] + relative_pos, mode="clip")
        item_tokens = self.tokens.take(item_pos[:, None] + relative_pos, mode="clip")
        mismatch_cumsum = np.cumulative_sum(
            text_tokens != item_tokens, axis=1, include_initial=True
        )
        shifts = relative_pos[:WINDOW]
        starts = np.arange(WINDOW)
        mismatches = (
            np.take_along_axis(mismatch_cumsum, starts + width, axis=1)
            - mismatch_cumsum[:, :WINDOW]
        )
        is_match = mismatches <= np.where(width == WINDOW, MAX_SUBSTITUTIONS, 0)
        is_match &= (shifts >= -max_left) & (shifts + width <= max_right)

        start = text_pos - offsets[text] + np.where(is_match, shifts, 0).min(axis=1)
        end = (
            text_pos
            - offsets[text]
            + np.where(is_match, shifts + width, -WINDOW).max(axis=1)
        )
        return np.column_stack([text, item, start, end])[is_match.any(axis=1)]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (text, item, start, end) spans of the same text and item."""
    text, item, start, end = spans[np.lexsort(spans.T[::-1])].T
    # Offset each (text, item) group past the previous one, so one running maximum covers them all.
    group_offset = np.cumsum(run_start_mask(text, item)) * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(end + group_offset)
    first_rows = np.flatnonzero(
        start + group_offset > np.append(-1, running_max_end)[:-1]
    )
    merged_ends = np.maximum.reduceat(end, first_rows)
    return np.column_stack(
        [text[first_rows], item[first_rows], start[first_rows], merged_ends]
    )
