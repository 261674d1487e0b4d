"""Corpus-wide substring deduplication using relative Lempel-Ziv parsing.

The corpus is split into indexed blocks and used as its own reference (Kuruppu, Puglisi and Zobel,
2010). Each document is factorized greedily, left to right, against the preceding blocks. A factor
is a span that matches a block, extended for as long as the words are equal. A block that shares no
window with a document cannot produce a long factor, so the index prunes it without missing matches.
Factors are verified word by word, so hash collisions cannot remove original text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookend.llm.arrays import (
    to_binary_array,
    combine_hashes,
    to_list_array,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    sum_by_group,
    flatten_list_array,
)
from bookend.llm.corpus import (
    identity_columns,
    checkpoint_and_cleanup,
    valid_text,
    enrich_documents,
)
from bookend.llm.window_index import (
    BLOCK_WINDOWS,
    BUCKET_BYTES,
    SOURCE_COLUMNS,
    find_source_blocks,
)
from bookend.llm.words import Words, window_hashes
from bookend.llm.workers import make_arrow_udf, map_rows

WINDOW = 20

_BLOCKS_SCHEMA = "source_id bigint, source_tag smallint, block int, words string"
_RESULT_TYPE = """struct<
    text: string, n_words: bigint, n_removed: bigint,
    removed_spans: array<struct<start: bigint, end: bigint>>>"""
_OTHER_DOCUMENT = -(2**31)


def dedupe_substrings(
    documents: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that occurred earlier in the corpus.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts at an earlier word of
    the same document. Matching uses the original input, not the deduplicated text, and ignores
    whitespace differences. ``n_words`` is the original word count, ``n_removed`` is the number of
    words removed, and ``removed_spans`` lists their zero-based ``start`` and ``end`` positions.
    Each word is removed along with its trailing whitespace.

    A null text stays null and has no words. Null ids sort last, and a short hash breaks ties between
    texts with the same id. Every row is returned, even if all its text is removed, and duplicate
    rows get the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    id_col, version_col = identity_columns()
    join_keys = {"id": id_col, "tag": F.shiftright(version_col, 48).cast("smallint")}
    texts = documents.select(valid_text(), *join_keys.values()).toDF("text", *join_keys)

    source_blocks = checkpoint_and_cleanup(
        find_source_blocks(texts, window, bucket_bytes)
    )
    excerpts = source_blocks.join(
        _build_reference_blocks(texts, window), SOURCE_COLUMNS
    ).select(*join_keys, _excerpt(window))
    references = checkpoint_and_cleanup(
        excerpts.groupBy(*join_keys).agg(F.collect_set("excerpt").alias("excerpts"))
    )

    def dedupe_batch(texts: pa.Array, excerpts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        return _remove_words(
            words, _mark_duplicate_words(words, excerpts, window), texts.is_null()
        )

    dedupe_udf = make_arrow_udf(documents.sparkSession, dedupe_batch, _RESULT_TYPE)
    return enrich_documents(
        documents,
        references,
        lambda reference: dedupe_udf(valid_text(), reference["excerpts"]),
        on=join_keys,
    )


def _build_reference_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Split ``texts`` into reference blocks, each holding all the ``words`` its windows cover."""

    def split_into_blocks(texts: pa.Array, ids: pa.Array, tags: pa.Array) -> tuple:
        words = Words.of(texts)
        block_counts = -(-np.maximum(words.counts - window + 1, 0) // BLOCK_WINDOWS)
        row_idx = offsets_to_group_ids(counts_to_offsets(block_counts))
        block_idx = concat_ranges(0, block_counts)
        starts = words.offsets[row_idx] + block_idx * BLOCK_WINDOWS
        sizes = np.minimum(
            words.offsets[row_idx + 1] - starts, BLOCK_WINDOWS + window - 1
        )
        block_words = to_list_array(
            words.strings().take(concat_ranges(starts, sizes)), counts_to_offsets(sizes)
        )
        return (
            ids.take(row_idx),
            tags.take(row_idx),
            block_idx,
            pc.binary_join(block_words, " "),
        )

    return map_rows(texts, split_into_blocks, _BLOCKS_SCHEMA)


def _excerpt(window: int) -> Column:
    """Extract a block's candidate span, with its start position if it is from the same document."""
    is_same_document = "source_id = id AND source_tag = tag"
    prefix_expr = f"substring_index(words, ' ', high + {window})"
    return F.expr(f"""struct(
            if({is_same_document}, block * {BLOCK_WINDOWS} + low, {_OTHER_DOCUMENT}) AS start,
            substring_index({prefix_expr}, ' ', low - high - {window}) AS words
        ) AS excerpt""")


def _mark_duplicate_words(words: Words, excerpts: pa.Array, window: int) -> np.ndarray:
    """Return a mask of the ``words`` covered by a long factor from their row's ``excerpts``."""
    flat_excerpts, excerpt_offsets = flatten_list_array(excerpts)
    reference = Words.of(flat_excerpts.field("words"))
    all_words = pa.concat_arrays([words.strings(), reference.strings()])
    codes = pc.dictionary_encode(all_words).indices.to_numpy()
    text_codes, ref_codes = np.split(codes, [len(words.starts)])

    excerpt_idx, ref_starts = reference.windows(window)
    ref_positions = (
        flat_excerpts.field("start").to_numpy()[excerpt_idx]
        + ref_starts
        - reference.offsets[excerpt_idx]
    )
    ref_hashes = combine_hashes(
        window_hashes(mix64(ref_codes), window)[ref_starts],
        offsets_to_group_ids(excerpt_offsets)[excerpt_idx],
    )
    sort_order = np.lexsort([ref_positions, ref_hashes])

    row_idx, text_starts = words.windows(window)
    has_excerpts = np.diff(excerpt_offsets)[row_idx] > 0
    row_idx = row_idx[has_excerpts]
    text_starts = text_starts[has_excerpts]
    text_hashes = combine_hashes(
        window_hashes(mix64(text_codes), window)[text_starts], row_idx
    )
    hit_idx = (
        pc.index_in(text_hashes, value_set=pa.array(ref_hashes[sort_order]))
        .fill_null(-1)
        .to_numpy()
    )
    row_idx = row_idx[hit_idx >= 0]
    text_starts = text_starts[hit_idx >= 0]
    match_idx = sort_order[hit_idx[hit_idx >= 0]]
    is_earlier = ref_positions[match_idx] < text_starts - words.offsets[row_idx]
    row_idx = row_idx[is_earlier]
    text_starts = text_starts[is_earlier]
    match_idx = match_idx[is_earlier]

    max_lengths = np.minimum(
        words.offsets[row_idx + 1] - text_starts,
        reference.offsets[excerpt_idx[match_idx] + 1] - ref_starts[match_idx],
    )
    is_duplicate = np.zeros(len(text_codes), bool)
    for start, end in _find_long_factors(
        text_codes, ref_codes, text_starts, ref_starts[match_idx], max_lengths, window
    ):
        is_duplicate[start:end] = True
    return is_duplicate


def _find_long_factors(
    text: np.ndarray,
    reference: np.ndarray,
    text_starts: np.ndarray,
    ref_starts: np.ndarray,
    max_lengths: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int]]:
    """Greedily parse ``text``, yielding the start and end of each factor of at least ``window`` words.

    Factors can start only at ``text_starts``, where the index matched a window at ``ref_starts`` in
    ``reference``, and are limited to ``max_lengths`` words. A duplicate window may cross the end of a
    factor and be split into two short factors, so parsing resumes at the last such window rather
    than at the boundary.
    """
    i = 0
    while i < len(text_starts):
        start = text_starts.item(i)
        ref_start = ref_starts.item(i)
        max_length = max_lengths.item(i)
        mismatches = (
            text[start : start + max_length]
            != reference[ref_start : ref_start + max_length]
        )
        first_mismatch = int(mismatches.argmax())
        end = start + (first_mismatch if mismatches[first_mismatch] else max_length)
        if end - start < window:
            i += 1
            continue
        yield start, end
        last_idx = int(text_starts.searchsorted(end, "right")) - 1
        i = last_idx if text_starts.item(last_idx) + window > end else last_idx + 1


def _remove_words(words: Words, remove_mask: np.ndarray, is_null: pa.Array) -> pa.Array:
    """Remove the words flagged in ``remove_mask`` and return a ``_RESULT_TYPE`` struct per text."""
    row_idx = offsets_to_group_ids(words.offsets)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(remove_mask, row_idx)), len(row_idx)
    )
    is_removed_run = remove_mask[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_removed_run]
    span_ends = run_offsets[1:][is_removed_run]
    row_idx = row_idx[span_starts]

    # The last byte of each text is an appended separator, so remove it too.
    separator_positions = words.byte_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    span_byte_lengths = (
        np.minimum(next_word_starts, separator_positions[row_idx])
        - words.starts[span_starts]
    )
    data = np.delete(
        words.data,
        np.append(
            concat_ranges(words.starts[span_starts], span_byte_lengths),
            separator_positions,
        ),
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(words.offsets)))
    lengths = (
        np.diff(words.byte_offsets) - 1 - sum_by_group(span_byte_lengths, span_offsets)
    )
    spans = to_struct_array(
        start=span_starts - words.offsets[row_idx],
        end=span_ends - words.offsets[row_idx],
    )
    return to_struct_array(
        text=pc.if_else(
            is_null,
            None,
            to_binary_array(data, counts_to_offsets(lengths), pa.string()),
        ),
        n_words=words.counts,
        n_removed=sum_by_group(span_ends - span_starts, span_offsets),
        removed_spans=to_list_array(spans, span_offsets),
    )
