"""Line-level document quality classifier based on a conditional random field (CRF).

Each line is classified as good or bad from its own features and its neighbours' features and
labels. A document's quality score is the expected fraction of its characters that are in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookend.llm.arrays import (
    to_list_array,
    offsets_to_group_ids,
    to_struct_array,
    sum_by_group,
    flatten_list_array,
)
from bookend.llm.corpus import (
    WORD_PATTERN,
    checkpoint_and_cleanup,
    valid_text,
    with_struct_fields,
)
from bookend.llm.crf import ChainModel, fit_chains
from bookend.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_context_features,
)
from bookend.llm.workers import make_arrow_udf

SAMPLE_DOCUMENTS = 10_000
SAMPLE_LINES = 100_000
_TRAINING_CHAIN_LINES = 16


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over features standardized as ``(features - centre) / scale``."""

    centre: np.ndarray
    scale: np.ndarray
    chain: ChainModel


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> QualityModel:
    """Train on the ``documents`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The model is fitted on a deterministic random sample of whole documents, limited to
    ``sample_documents`` documents and ``sample_lines`` lines in total. Each line inherits its
    document's label. Documents are concatenated and split into chains so that the model also sees
    transitions between good and bad text, which never occur within a single labelled document.

    Null ids, null labels and ids with conflicting labels are excluded, and rows are deduplicated.
    With no training data, the model assigns every line a probability of 0.5.
    """
    sample = (
        _sample_training_data(documents, labels, sample_documents, sample_lines)
        .toArrow()
        .sort_by("place")
    )
    values, offsets = flatten_list_array(sample["features"].combine_chunks())
    features = values.to_numpy().astype(float).reshape(-1, len(FEATURES))
    line_labels = np.repeat(
        sample["quality"].to_numpy(), np.diff(offsets) // len(FEATURES)
    )

    centre = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(((features - centre) ** 2).sum(axis=0) / max(len(features), 1)) + 0.05
    )
    chain_offsets = np.append(
        np.arange(0, len(features), _TRAINING_CHAIN_LINES), len(features)
    )
    inputs = add_context_features((features - centre) / scale, chain_offsets)
    return QualityModel(centre, scale, fit_chains(inputs, line_labels, chain_offsets))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality scores computed from each document's full ``text``.

    ``line_scores`` holds, for each line containing a word, the probability that it is good.
    ``score`` is their length-weighted mean, and ``predicted`` is 1 if ``score`` is at least 0.5,
    else 0. A text that is null or has no words scores 0. Rows are scored independently, regardless
    of id.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        inputs = add_context_features(
            (lines.features - model.centre) / model.scale, lines.offsets
        )
        line_scores = model.chain.marginals(inputs, lines.offsets)
        weighted_sums = np.bincount(
            offsets_to_group_ids(lines.offsets), line_scores * lines.lengths, len(texts)
        )
        score = (
            weighted_sums / np.maximum(sum_by_group(lines.lengths, lines.offsets), 1)
        ).clip(0, 1)
        predicted = (score >= 0.5).astype(np.int32)
        return to_struct_array(
            score=score,
            predicted=predicted,
            line_scores=to_list_array(line_scores, lines.offsets),
        )

    return_type = "struct<score: double, predicted: int, line_scores: array<double>>"
    score_udf = make_arrow_udf(documents.sparkSession, score_batch, return_type)
    return with_struct_fields(documents, score_udf(valid_text()))


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Return each sampled document's ``quality`` label, line ``features`` and sort key ``place``."""
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        matched_labels.orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        .select("doc_id", "quality")
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    texts = checkpoint_and_cleanup(
        texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    )

    num_lines = F.size(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    ).alias("lines")
    line_counts = texts.select("draw", num_lines).filter(
        F.col("lines").between(1, max_lines)
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy("draw"))
    candidates = (
        line_counts.orderBy("draw")
        .limit(max_documents)
        .withColumn("place", cumulative_lines)
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return to_list_array(
            lines.features.astype(np.float32).ravel(), lines.offsets * len(FEATURES)
        )

    features_udf = make_arrow_udf(
        documents.sparkSession, featurize_batch, "array<float>"
    )
    sample = texts.join(
        F.broadcast(candidates.filter(F.col("place") <= max_lines)), "draw"
    )
    return sample.select(
        "place", "quality", features_udf(valid_text()).alias("features")
    )
