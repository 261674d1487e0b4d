"""Exact token counts, updated incrementally on edits without re-encoding whole documents.

Each document has a segment tree. Its leaves cover short runs of pre-tokens, and each node stores
the character and token counts of its subtree. An edit locates its leaves by character offset. Those
leaves are re-encoded with one character of context on each side, and their ancestors are updated.
"""

import os
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookend.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
    sum_by_group,
)
from bookend.llm.corpus import valid_text, enrich_documents, with_struct_fields
from bookend.llm.tokenizer import CHUNK_BYTES, Encoder, SharedTokenizer, pre_tokenize
from bookend.llm.workers import make_arrow_udf

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
LEAF_PRE_TOKENS = 16

_CHARACTERS, _TOKENS = 0, 1


def count_tokens(documents: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Add ``n_tokens`` for each document's ``text``, and a ``token_tree`` to store for later edits.

    No special tokens are added. Null or empty text has zero tokens. Rows are counted independently.
    """
    tokenizer = SharedTokenizer.read(documents.sparkSession, tokenizer_file)

    def build_trees(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_serialize_trees(
                list(map(SegmentTree.over, _build_leaves(texts, tokenizer.encoder)))
            )
        )

    return_type = "struct<n_tokens: bigint, token_tree: binary>"
    count_udf = make_arrow_udf(
        documents.sparkSession, build_trees, return_type, CHUNK_BYTES
    )
    return with_struct_fields(documents, count_udf(valid_text()))


def apply_edits(
    documents: DataFrame,
    edits: DataFrame | Column,
    tokenizer_file: str | os.PathLike,
    trees: Column | str | None = None,
) -> DataFrame:
    """Apply ``edits`` to each document's ``text``, and update ``n_tokens`` and ``token_tree``.

    An edit replaces the characters in ``[start, end)`` with ``replacement``, using zero-based
    offsets into the input text. ``edits`` is either a DataFrame of edits with a ``doc_id``, or a
    column of ``EDITS_TYPE``, which avoids the join. ``trees`` is the column of trees produced for
    these texts by ``count_tokens`` or an earlier call. A tree is rebuilt if it is missing or does
    not match the text length. ``tokens_before`` is the token count before the edits, and
    ``reencoded_chars`` is the number of characters re-encoded because of them.

    Edits are applied in order of start, end and replacement; an overlapping edit starts where the
    previous one ended. Offsets are clamped to the text. A null end means an insertion, a null
    replacement a deletion, and edits with a null start or id are ignored. Edits are deduplicated
    and apply to every row with their id. Null text is treated as empty, and stays null if it has
    no edits.
    """
    tokenizer = SharedTokenizer.read(documents.sparkSession, tokenizer_file)

    def update_trees(
        texts: pa.Array, serialized_trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        return _apply_edits_batch(
            texts,
            serialized_trees.to_pylist(),
            edit_lists.to_pylist(),
            tokenizer.encoder,
        )

    return_type = """struct<
        text: string, tokens_before: bigint, reencoded_chars: bigint,
        n_tokens: bigint, token_tree: binary>"""
    update_udf = make_arrow_udf(
        documents.sparkSession, update_trees, return_type, CHUNK_BYTES
    )
    tree_col = F.lit(None).cast("binary") if trees is None else trees

    def build_update_expr(edits_col: Column) -> Column:
        return update_udf(valid_text(), tree_col, edits_col.cast(EDITS_TYPE))

    if isinstance(edits, Column):
        return with_struct_fields(documents, build_update_expr(edits))
    edit_struct = F.struct("start", "end", "replacement")
    edits_by_doc = (
        edits.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_set(edit_struct))
    )
    return enrich_documents(
        documents,
        edits_by_doc.toDF("doc_id", "edits"),
        lambda matched: build_update_expr(matched["edits"]),
        on={"doc_id": F.col("doc_id")},
    )


class SegmentTree:
    """Character and token sums. Node 1 is the root; ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree._assign(0, leaves)
        return tree

    @classmethod
    def restored(
        cls, serialized: bytes | None, text_length: int
    ) -> "SegmentTree | None":
        """Deserialize a tree, or return None if it is invalid or does not match ``text_length``."""
        if (
            serialized is None
            or len(serialized) < 16
            or len(serialized).bit_count() != 1
        ):
            return None
        nodes = np.frombuffer(serialized, "<i4").reshape(-1, 2).copy()
        return cls(nodes) if nodes[1, _CHARACTERS] == text_length else None

    @property
    def width(self) -> int:
        return len(self.nodes) // 2

    @property
    def tokens(self) -> int:
        return self.nodes.item(1, _TOKENS)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at ``position``, clamped to the text."""
        get_count, width = self.nodes.item, self.width
        position = min(max(position, 0), get_count(1, _CHARACTERS) - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= (middle := start + get_count(node, _CHARACTERS)):
                node, start = node + 1, middle
        return node - width, start, start + get_count(node, _CHARACTERS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` with ``leaves``, without moving earlier ones.

        A single extra leaf is merged into its neighbour. A larger overflow rebuilds the tree from
        its leaves, which still needs no re-encoding.
        """
        capacity = last + 1 - first
        if len(leaves) > capacity + 1:
            old_leaves = self.nodes[self.width :]
            trailing = old_leaves[last + 1 :][old_leaves[last + 1 :, _CHARACTERS] > 0]
            self.nodes = self.over(
                np.concatenate([old_leaves[:first], leaves, trailing])
            ).nodes
            return
        padded = np.zeros((capacity + 1, 2), self.nodes.dtype)
        padded[: len(leaves)] = leaves
        padded[capacity - 1] += padded[capacity]
        self._assign(first, padded[:capacity])

    def _assign(self, first: int, leaves: np.ndarray) -> None:
        nodes, low = self.nodes, self.width + first
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, their character range, and the edits within it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _build_leaves(texts: pa.Array, encoder: Encoder) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    if not len(texts):
        return []
    pre_tokens, offsets = pre_tokenize(texts)
    ids, indices = encoder.encode(pre_tokens)
    leaf_counts = -(-np.diff(offsets) // LEAF_PRE_TOKENS)
    starts = np.repeat(offsets[:-1], leaf_counts) + LEAF_PRE_TOKENS * concat_ranges(
        0, leaf_counts
    )
    leaf_offsets = np.append(starts, len(pre_tokens))
    sizes = (
        pc.utf8_length(pre_tokens).to_numpy(),
        ids.value_lengths().to_numpy()[indices],
    )
    leaves = np.column_stack([sum_by_group(size, leaf_offsets) for size in sizes])
    return [
        leaves[start:end] for start, end in pairwise(counts_to_offsets(leaf_counts))
    ]


def _normalize_edits(
    edits: list[dict | None] | None, length: int
) -> list[tuple[int, int, str]]:
    """Deduplicate, sort and clamp edits into non-overlapping (start, end, replacement) tuples."""
    distinct = {
        (
            edit["start"],
            edit["start"] if edit["end"] is None else edit["end"],
            edit["replacement"],
        )
        for edit in edits or ()
        if edit and edit["start"] is not None
    }
    normalized, cursor = [], 0
    for start, end, replacement in sorted(
        (*span, text or "") for *span, text in distinct
    ):
        start = min(max(start, cursor), length)
        cursor = min(max(end, start), length)
        normalized.append((start, cursor, replacement))
    return normalized


def _find_edit_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Return the regions that must be re-encoded.

    A pre-token boundary depends on the character on each side of it. Each region includes the
    characters adjacent to its edits, so its own boundaries are guaranteed to remain valid.
    """
    regions: list[_EditRegion] = []
    for edit in edits:
        first, start, _ = tree.locate(edit[0] - 1)
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, start))
        regions[-1].last, _, regions[-1].end = tree.locate(edit[1])
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(
    text: str, start: int, end: int, edits: Iterable[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edits_batch(
    text_array: pa.Array, serialized_trees: list, edit_lists: list, encoder: Encoder
) -> pa.Array:
    texts = text_array.to_pylist()
    trees = [
        SegmentTree.restored(tree, len(text or ""))
        for tree, text in zip(serialized_trees, texts)
    ]
    rows_to_rebuild = np.flatnonzero([tree is None for tree in trees])
    for row, leaves in zip(
        rows_to_rebuild, _build_leaves(text_array.take(rows_to_rebuild), encoder)
    ):
        trees[row] = SegmentTree.over(leaves)
    tokens_before = np.array([tree.tokens for tree in trees])

    dirty_regions = []
    region_texts = []
    reencoded_chars = np.zeros(len(texts), np.int64)
    for row, (tree, raw_edits) in enumerate(zip(trees, edit_lists)):
        text = texts[row] or ""
        if edits := _normalize_edits(raw_edits, len(text)):
            texts[row] = _splice_edits(text, 0, len(text), edits)
            # Iterate in reverse so that a replacement never shifts leaves still to be replaced.
            for region in reversed(_find_edit_regions(tree, edits)):
                dirty_regions.append((tree, region))
                region_texts.append(
                    _splice_edits(text, region.start, region.end, region.edits)
                )
                reencoded_chars[row] += len(region_texts[-1])
    for (tree, region), leaves in zip(
        dirty_regions, _build_leaves(pa.array(region_texts, pa.string()), encoder)
    ):
        tree.replace(region.first, region.last, leaves)
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        tokens_before=tokens_before,
        reencoded_chars=reencoded_chars,
        **_serialize_trees(trees),
    )


def _serialize_trees(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens for tree in trees], pa.int64()),
        "token_tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
    }
