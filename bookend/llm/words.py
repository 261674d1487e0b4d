"""Vectorised word and character operations on flat arrays. Null text is treated as empty."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookend.llm.arrays import (
    to_binary_array,
    combine_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
    sum_by_group,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that adjacent texts stay delimited in the flat buffer."""
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets of each text."""
    decoded = [text or "" for text in texts.to_pylist()]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return codes, counts_to_offsets(np.array([len(text) for text in decoded]))


def all_characters() -> np.ndarray:
    """Return all Unicode characters, indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype="<u4").view("<U1")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` holds the text boundaries in words, and ``byte_offsets`` holds them in bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_separator: Callable = is_space) -> "Words":
        data, byte_offsets = to_utf8_bytes(append_newline(texts))
        boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries, pa.string()).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, of any length, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine_hashes(
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
                remaining,
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = hash_blocks(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_word_idx] += sum_by_group(
            block_hashes, counts_to_offsets(extra_blocks)
        )
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window within a text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash ``hashes[i:i+window_size]`` for each ``i``, in a logarithmic number of passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes
