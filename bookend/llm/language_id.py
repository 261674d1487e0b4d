"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram *binds* its letters: each vector is
rotated by its position, and the three are multiplied. A text's profile *bundles* its trigrams by
summing them, and a language's prototype bundles the profiles of its texts. Vectors come from a hash
of the letter, so there is no vocabulary to build, and a model has a fixed size per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookend.llm.arrays import (
    combine_hashes,
    to_list_array,
    mix64,
    counts_to_offsets,
    batch_slices,
    to_struct_array,
    sum_by_group,
)
from bookend.llm.corpus import checkpoint_and_cleanup, valid_text, with_struct_fields
from bookend.llm.words import all_characters, code_points, append_newline
from bookend.llm.workers import make_arrow_udf, map_rows

UNDETERMINED = "und"
DIMENSIONS = 4096
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_LETTER_BITS = 21
# Profiles are scaled to this norm and rounded to integers, so their sum is order-independent.
_PROFILE_LENGTH = 2**20
# Bit vectors of this total weight, plus one more vector, sum without overflowing one-byte counters.
_BYTE_COUNT = 220


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit prototypes on all ``examples`` with a non-null ``lang`` and a letter in their ``text``.

    Rows are weighted equally and are not deduplicated. More than ``MAX_LANGUAGES`` languages
    raises ``ValueError``, which bounds the size of the broadcast model.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def sum_profiles_by_language(texts: pa.Array, languages: pa.Array) -> tuple:
        totals: dict[str, np.ndarray] = {}
        for language, profile in zip(
            languages.to_pylist(), _trigram_profiles(texts, dimensions)
        ):
            if profile.any():
                quantized = np.rint(profile * _PROFILE_LENGTH).astype(np.int64)
                totals[language] = totals.get(language, 0) + quantized
        flat = np.array(list(totals.values()), np.int64).ravel()
        return list(totals), to_list_array(
            flat, dimensions * np.arange(len(totals) + 1)
        )

    labelled = examples.filter("lang IS NOT NULL").select(
        valid_text(), F.col("lang").cast("string")
    )
    partial_sums = map_rows(
        labelled, sum_profiles_by_language, "lang string, total array<bigint>"
    )
    exploded = partial_sums.select(
        "lang", F.posexplode("total").alias("dimension", "value")
    )
    totals = checkpoint_and_cleanup(
        exploded.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    )
    if totals.count() > MAX_LANGUAGES * dimensions:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    table = totals.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    prototypes = table["value"].to_numpy().astype(float).reshape(-1, dimensions)
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(tuple(table["lang"].unique().to_pylist()), prototypes)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is nearest to each document's ``text``.

    ``score`` is their cosine similarity, clipped at 0. Ties are broken alphabetically. A text that
    is null or has no letters gets ``und`` and a score of 0, as does every text if the model has no
    languages. Each row is classified independently, using its full text.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = broadcast_model.value.languages
        prototypes = broadcast_model.value.prototypes
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, profile in enumerate(_trigram_profiles(texts, prototypes.shape[1])):
            if languages and profile.any():
                similarities = prototypes @ profile
                labels[row], scores[row] = (
                    languages[similarities.argmax()],
                    similarities.max(),
                )
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()), score=scores.clip(0, 1)
        )

    return_type = "struct<lang_pred: string, score: double>"
    predict_udf = make_arrow_udf(documents.sparkSession, predict_batch, return_type)
    return with_struct_fields(documents, predict_udf(valid_text()))


@cache
def _build_letter_table() -> np.ndarray:
    characters = all_characters()
    return np.where(np.strings.isalpha(characters), characters.view("<u4"), _SPACE)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of ``texts``, with a space after each run, and text offsets."""
    codes, offsets = code_points(append_newline(pc.utf8_lower(texts)))
    letters = _build_letter_table().take(codes)
    keep_mask = letters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return letters[keep_mask], counts_to_offsets(sum_by_group(keep_mask, offsets))


def _trigram_profiles(texts: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Yield each text's unit-length profile, or a zero vector if it has no letters.

    A trigram's weight grows by one each time its frequency doubles, so repeated phrases do not
    dominate the profile. Vectors are bit-packed, which turns multiplication into XOR.
    """
    letters, offsets = _extract_letters(texts)
    letters = np.append(_SPACE, letters)
    is_present = np.bincount(letters) > 0
    letter_ids = (np.cumsum(is_present) - 1).take(letters)
    vectors = combine_hashes(
        mix64(np.flatnonzero(is_present))[:, None], np.arange(dimensions // 64)
    )
    rotated = [np.roll(vectors, position, axis=1) for position in range(3)]
    trigrams = (
        letter_ids[:-2] << 2 * _LETTER_BITS
        | letter_ids[1:-1] << _LETTER_BITS
        | letter_ids[2:]
    )

    for start, end in pairwise(offsets):
        if start == end:
            yield np.zeros(dimensions)
            continue
        distinct, counts = np.unique(trigrams[start : end - 1], return_counts=True)
        weights = np.frexp(counts)[1].astype(np.uint64)
        ids_by_position = [
            distinct >> position * _LETTER_BITS & (2**_LETTER_BITS - 1)
            for position in range(3)
        ]
        negative_counts = np.zeros(dimensions, np.int32)
        for batch in batch_slices(weights, _BYTE_COUNT):
            trigram_vectors = rotated[0].take(ids_by_position[0][batch], axis=0)
            trigram_vectors ^= rotated[1].take(ids_by_position[1][batch], axis=0)
            trigram_vectors ^= rotated[2].take(ids_by_position[2][batch], axis=0)
            counters = np.unpackbits(trigram_vectors.view(np.uint8), axis=1).view(
                np.uint64
            )
            negative_counts += np.einsum("i,ij->j", weights[batch], counters).view(
                np.uint8
            )
        profile = weights.sum() - 2.0 * negative_counts
        yield profile / np.linalg.norm(profile)
