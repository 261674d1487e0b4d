"""Language-agnostic line features for the quality classifier."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from bookend.llm.arrays import (
    combine_hashes,
    first_occurrence_indices,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    sum_by_group,
)
from bookend.llm.words import (
    Words,
    all_characters,
    code_points,
    append_newline,
    window_hashes,
)

CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
)
FEATURES = (
    *CHARACTER_CLASSES,
    "brevity",
    "short_words",
    "repeated_phrases",
    "repeated_line",
    "ends_sentence",
)

_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。，、"
_LINE_FEED = ord("\n")
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class LineFeatures:
    """The ``FEATURES`` and ``lengths`` of all non-blank lines, and each text's ``offsets``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for the non-blank lines of ``texts``, treating each text independently."""
    class_counts = _character_counts(texts)
    words = Words.of(texts)
    line_ends = np.flatnonzero(words.data == _LINE_FEED)
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    has_words = word_counts > 0
    class_counts = class_counts[has_words]
    word_counts = word_counts[has_words]
    offsets = np.searchsorted(line_ends[has_words], words.byte_offsets)
    line_offsets = counts_to_offsets(word_counts)
    lengths = class_counts.sum(axis=1)

    hashes = words.hashes()
    text_ids, starts = words.windows(_PHRASE_WORDS)
    is_duplicate_phrase = np.zeros(len(hashes), bool)
    is_duplicate_phrase[starts] = _is_duplicate(
        window_hashes(hashes, _PHRASE_WORDS)[starts], text_ids
    )
    line_hashes = sum_by_group(
        combine_hashes(hashes, concat_ranges(0, word_counts)), line_offsets
    )

    columns = (
        np.sqrt(class_counts / lengths[:, None]),
        1 / np.sqrt(word_counts),
        sum_by_group(words.ends - words.starts <= _SHORT_WORD_BYTES, line_offsets)
        / word_counts,
        sum_by_group(is_duplicate_phrase, line_offsets) / word_counts,
        _is_duplicate(line_hashes, offsets_to_group_ids(offsets)),
        np.isin(words.data[words.ends[line_offsets[1:] - 1] - 1], list(b".?")),
    )
    return LineFeatures(np.column_stack(columns), lengths, offsets)


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term, each line's features, and those of the previous and next lines.

    At a chain boundary, the line's own features are used in place of the missing neighbour's.
    """
    line_idx = np.arange(len(features))
    chain_ids = offsets_to_group_ids(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[chain_ids])
    next_idx = np.minimum(line_idx + 1, offsets[chain_ids + 1] - 1)
    return np.column_stack(
        [np.ones(len(line_idx)), features, features[prev_idx], features[next_idx]]
    )


def _is_duplicate(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    return first_occurrence_indices(combine_hashes(hashes, text_ids)) < np.arange(
        len(hashes)
    )


@cache
def _build_character_class_table() -> np.ndarray:
    characters = all_characters()
    class_members = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "punctuation": [ord(char) for char in _PUNCTUATION],
        "exclamation": [ord("!")],
    }
    class_ids = np.full(len(characters), CHARACTER_CLASSES.index("symbol"), np.uint8)
    for class_name, members in class_members.items():
        class_ids[members] = CHARACTER_CLASSES.index(class_name)
    return class_ids


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Count each line's characters by character class, including the trailing line feed."""
    codes, _ = code_points(append_newline(texts))
    offsets = np.append(0, np.flatnonzero(codes == _LINE_FEED) + 1)
    num_classes = len(CHARACTER_CLASSES)
    bin_ids = offsets_to_group_ids(
        offsets
    ) * num_classes + _build_character_class_table().take(codes)
    return np.bincount(bin_ids, minlength=(len(offsets) - 1) * num_classes).reshape(
        -1, num_classes
    )
