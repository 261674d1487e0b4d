"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter stores the member keys. The second stores the first's false positives from a known
universe, the third stores the member keys that pass the second, and so on until a filter has no
false positives. A key is a member if it passes an odd number of consecutive filters.
"""

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.llm.arrays import combine_hashes, mix64, flatten_list_array
from bookend.llm.corpus import checkpoint_and_cleanup
from bookend.llm.words import to_utf8_bytes
from bookend.llm.workers import MEGABYTE, make_arrow_udf, map_rows

MAX_FILTER_BYTES = 64 * MEGABYTE
_MIN_FILTER_BYTES = 1024
# Each probe halves the false positive rate. More probes mean fewer levels and fewer Spark jobs.
_MIN_PROBES = 6


class CascadeTooLargeError(ValueError):
    """Raised when a cascade's filters would exceed the size limit."""


@dataclass(frozen=True)
class Share:
    """A hash partition: keys whose first four digest bytes modulo ``count`` equal ``number``."""

    number: int
    count: int

    def halves(self) -> list["Share"]:
        return [
            Share(self.number + offset, 2 * self.count) for offset in (0, self.count)
        ]

    def of_table(self, digests_df: DataFrame) -> DataFrame:
        if self.count == 1:
            return digests_df
        prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
        return digests_df.filter(prefix % self.count == self.number)

    def indices(self, digests: np.ndarray) -> np.ndarray:
        return np.flatnonzero(digests.view(">u4")[:, 0] % self.count == self.number)


ALL_KEYS = Share(0, 1)


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter over 128-bit digests. Its level ``number`` seeds its hash functions."""

    number: int
    probes: int
    words: np.ndarray

    def accepts(self, digests: np.ndarray) -> np.ndarray:
        """Return the indices of the ``digests`` whose probed bits are all set."""
        candidates = np.arange(len(digests))
        for probe in range(self.probes):
            word, mask = _probe_position(
                digests[candidates], self.number, probe, len(self.words)
            )
            candidates = candidates[self.words[word] & mask != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for all members and for the universe it was built from.

    Keys outside its hash partition, ``share``, are treated as non-members.
    """

    levels: tuple[_BloomFilter, ...]
    share: Share

    @property
    def size_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def first_listed(self, spark: SparkSession, keys: Column) -> Column:
        """Return the index of the first member in an array of non-null string ``keys``, or null."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        def probe_cascade(digest_lists: pa.Array) -> pa.Array:
            flat, offsets = flatten_list_array(digest_lists)
            digests = _split_digests(flat)
            is_member = np.zeros(len(flat), bool)
            candidates = broadcast_cascade.value.share.indices(digests)
            for level in broadcast_cascade.value.levels:
                candidates = candidates[level.accepts(digests[candidates])]
                is_member[candidates] = ~is_member[candidates]
            hits = np.append(np.flatnonzero(is_member), len(flat))
            first_hits = hits[np.searchsorted(hits, offsets[:-1])]
            return pa.array(
                first_hits - offsets[:-1], pa.int32(), mask=first_hits >= offsets[1:]
            )

        return make_arrow_udf(spark, probe_cascade, "int")(F.transform(keys, _digest))


def with_first_match_index(
    df: DataFrame,
    output_col: str,
    keys: Column,
    lookup_df: DataFrame,
    most_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``output_col`` with the index of the first of each row's ``keys`` found in ``lookup_df``.

    At most ``most_bytes`` of filters are broadcast at once. A larger lookup set is repeatedly split
    in half by hash until each partition fits, and each partition takes a separate pass over ``df``.
    """
    if most_bytes < _MIN_FILTER_BYTES:
        raise ValueError(
            f"the filters need room for at least {_MIN_FILTER_BYTES} bytes"
        )
    universe_df = df.select(F.explode(keys).alias("key"))
    df = df.withColumn(output_col, F.lit(None).cast("int"))
    pending_partitions = [ALL_KEYS]
    while pending_partitions:
        partition = pending_partitions.pop()
        try:
            cascade = build_cascade(lookup_df, universe_df, most_bytes, partition)
        except CascadeTooLargeError:
            pending_partitions += partition.halves()
            continue
        df = df.withColumn(
            output_col, F.least(output_col, cascade.first_listed(df.sparkSession, keys))
        )
        if pending_partitions:
            df = checkpoint_and_cleanup(df)
    return df


def build_cascade(
    lookup_df: DataFrame,
    universe_df: DataFrame,
    most_bytes: int = MAX_FILTER_BYTES,
    partition: Share = ALL_KEYS,
) -> BloomCascade:
    """Build the cascade for one hash ``partition`` of the lookup and universe keys.

    Both DataFrames have a string ``key`` column, which may contain duplicates and nulls.

    Each filter is sized to give no more false positives than it has members. The cascade therefore
    takes a few bytes per lookup key and grows only logarithmically with the universe. Universe keys
    are shuffled only if they pass the first filter. Raises ``CascadeTooLargeError`` if the cascade
    would exceed ``most_bytes``.
    """
    members_df = checkpoint_and_cleanup(
        partition.of_table(_digest_keys(lookup_df)).distinct()
    )
    candidates_df = partition.of_table(_digest_keys(universe_df))
    member_count = members_df.count()
    candidate_count = candidates_df.count()
    cascade = BloomCascade((), partition)
    while member_count:
        probe_count = max(_MIN_PROBES, ceil(log2(1 + candidate_count / member_count)))
        word_count = ceil(member_count * probe_count / log(2) / 64)
        if cascade.size_bytes + 8 * word_count > most_bytes:
            raise CascadeTooLargeError(
                f"a cascade for these keys needs more than {most_bytes} bytes"
            )
        level = _build_filter(members_df, len(cascade.levels), probe_count, word_count)
        false_positives_df = _apply_filter(candidates_df, level)
        if not cascade.levels:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "digest", "anti"
            )
        cascade = BloomCascade((*cascade.levels, level), partition)
        members_df, candidates_df = (
            checkpoint_and_cleanup(false_positives_df),
            members_df,
        )
        member_count, candidate_count = members_df.count(), member_count
    return cascade


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def _digest_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.filter("key IS NOT NULL").select(
        _digest(F.col("key")).alias("digest")
    )


def _split_digests(digests: pa.Array) -> np.ndarray:
    return to_utf8_bytes(digests)[0].view("<u8").reshape(-1, 2)


def _probe_position(
    digests: np.ndarray, level_index: int, probe: int, word_count: int
) -> tuple:
    """Return the word index and bit mask that a probe checks for each of ``digests``."""
    hashes = combine_hashes(
        mix64(digests[:, 0] + np.uint64(level_index << 32 | probe)), digests[:, 1]
    )
    return ((hashes >> 6) % word_count).view(np.int64), (1 << (hashes & 63)).view(
        np.int64
    )


def _build_filter(
    members_df: DataFrame, level_index: int, probe_count: int, word_count: int
) -> _BloomFilter:
    def compute_bit_positions(digests: pa.Array) -> np.ndarray:
        return np.hstack(
            [
                _probe_position(_split_digests(digests), level_index, n, word_count)
                for n in range(probe_count)
            ]
        )

    bits_df = map_rows(members_df, compute_bit_positions, "word bigint, bit bigint")
    nonzero_words = bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(word_count, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return _BloomFilter(level_index, probe_count, words)


def _apply_filter(digests_df: DataFrame, level: _BloomFilter) -> DataFrame:
    broadcast_filter = digests_df.sparkSession.sparkContext.broadcast(level)

    def probe_level(digests: pa.Array) -> list:
        return [digests.take(broadcast_filter.value.accepts(_split_digests(digests)))]

    return map_rows(digests_df, probe_level, "digest binary")
