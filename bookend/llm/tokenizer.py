"""Batch text encoding with a ``tokenizers`` file, cached to avoid re-encoding repeated words.

Texts are split into *pre-tokens*: a word plus its leading whitespace. A tokenizer that splits on
whitespace encodes a pre-token the same way alone as in context, so each executor caches the token
ids of recently used pre-tokens and calls the tokenizer only on cache misses.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bookend.llm.arrays import to_binary_array, to_list_array, batch_slices
from bookend.llm.words import is_space, to_utf8_bytes
from bookend.llm.workers import MEGABYTE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each encode call scans the whole cache, so chunks must be large enough to amortize that cost.
CHUNK_BYTES = 6 * MEGABYTE

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_LENGTH = 48
_BYTES_PER_CALL = 4096
# Pre-tokens from the interior of a text are safe to concatenate, joined by the separator below.
_INNER_PRE_TOKEN_PATTERN = r"(?s)^[\x20\x09-\x0D].*[^\pZ\pC]\z"
_SEPARATOR = " ^"
_PROBE_TEXT = "It's 1,024  words,\n\n\tor so (Ünḯ ΟΔΟΣ 語).  　\nThe end. "

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenizer_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` wherever ASCII whitespace follows non-whitespace.

    Return the pre-tokens and each text's offsets into them.
    """
    data, byte_offsets = to_utf8_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries, pa.string()), np.searchsorted(
        boundaries, byte_offsets
    )


class Encoder:
    """A tokenizer with a bounded LRU cache of encoded pre-tokens.

    Raises ``ValueError`` if a probe text shows that tokens depend on context across whitespace.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._divider_ids = self._ids([_SEPARATOR])[0]
        self._known = pa.array([], pa.string())
        self._known_ids = self._singly(self._known)
        ids, indices = self.encode(pre_tokenize(pa.array([_PROBE_TEXT]))[0])
        if [ids.take(indices).flatten().to_pylist()] != self._ids([_PROBE_TEXT]):
            raise ValueError(
                "the tokenizer does not encode words independently of each other"
            )

    def encode(self, pre_tokens: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each distinct pre-token, and each input's index into them."""
        dict_encoded = pc.dictionary_encode(pre_tokens)
        distinct = dict_encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
        )
        distinct_to_cache = np.full(len(distinct), -1)
        distinct_to_cache[cache_to_distinct[cache_to_distinct >= 0]] = np.flatnonzero(
            cache_to_distinct >= 0
        )
        misses = np.flatnonzero(distinct_to_cache < 0)
        is_inner = pc.match_substring_regex(
            distinct.take(misses), _INNER_PRE_TOKEN_PATTERN
        ).to_numpy(False)
        inner, outer = misses[is_inner], misses[~is_inner]
        distinct_to_cache[np.append(inner, outer)] = len(cache_to_distinct) + np.arange(
            len(misses)
        )

        inner = distinct.take(inner)
        outer = distinct.take(outer)
        new_ids = [
            *map(self._together, _batch_pre_tokens(inner)),
            *map(self._singly, _batch_pre_tokens(outer)),
        ]
        cache_keys = pa.concat_arrays([self._known, inner, outer])
        cache_ids = pa.concat_arrays([self._known_ids, *new_ids])
        is_cacheable = pc.binary_length(distinct).to_numpy() <= _MAX_CACHED_LENGTH
        retained = np.append(
            distinct_to_cache[is_cacheable], np.flatnonzero(cache_to_distinct < 0)
        )[:_MAX_CACHE_ENTRIES]
        self._known, self._known_ids = cache_keys.take(retained), cache_ids.take(
            retained
        )
        return cache_ids.take(distinct_to_cache), dict_encoded.indices.to_numpy()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _singly(self, pre_tokens: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(pre_tokens.to_pylist()), pa.list_(pa.uint32()))

    def _together(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode inner pre-tokens as one separator-joined string, which is about twice as fast."""
        joined = _SEPARATOR.join(pre_tokens.to_numpy(zero_copy_only=False)) + _SEPARATOR
        ids = np.array(self._ids([joined])[0], np.uint32)
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(ends) != len(pre_tokens):
            return self._singly(pre_tokens)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _batch_pre_tokens(pre_tokens: pa.Array) -> Iterator[pa.Array]:
    return (
        pre_tokens[batch]
        for batch in batch_slices(
            pc.binary_length(pre_tokens).to_numpy(), _BYTES_PER_CALL
        )
    )


_get_encoder = lru_cache(maxsize=1)(Encoder)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, read on the driver and broadcast to the executors."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str | os.PathLike) -> "SharedTokenizer":
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")))

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, reused across tasks."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _get_encoder(self.definition.value)
