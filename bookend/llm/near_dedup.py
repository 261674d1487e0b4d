"""Near-duplicate document clustering using a chosen-path similarity join on MinHash signatures.

Documents with identical shingle sets are first collapsed into one item, so exact duplicates add no
further cost. ``chosen_path`` then generates candidates, ``leaf_links`` verifies candidate pairs on
their full shingle sets, and the connected components of the verified edges form the clusters.
"""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookend.functions.sql import named_columns, union_by_name
from bookend.llm.arrays import to_list_array
from bookend.llm.chosen_path import Search, assign_leaves
from bookend.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    checkpoint_and_cleanup,
    valid_text,
    enrich_documents,
    join_summary,
)
from bookend.llm.leaf_links import find_verified_edges
from bookend.llm.shingles import shingle_sets, minhash_signatures, minhash_sketches
from bookend.llm.stars import find_connected_components
from bookend.llm.workers import map_rows

THRESHOLD = 0.75
SHINGLE_WORDS = 5
RECALL = 0.9999

_DOCUMENT_TYPE = "struct<id: bigint, version: bigint, doc_id: bigint>"
_PROFILES_SCHEMA = f"""
    document {_DOCUMENT_TYPE}, digest binary, size bigint, signature array<int>, sketch array<bigint>"""
_SETS_SCHEMA = f"item bigint, name struct<document: {_DOCUMENT_TYPE}, digest: binary>, shingles array<bigint>"


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    Each document is represented by its distinct shingles of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is a single shingle. Two documents share an edge if their Jaccard
    similarity is at least ``threshold``. Every edge is verified on the full shingle sets, and a pair
    exactly at the threshold is found with probability at least ``recall``. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and ``kept`` flags the earliest document in each
    cluster (see ``bookend.llm.corpus``).

    A text that is null or has no words matches nothing and is kept. ``component_id`` is null if no
    document in the cluster has an id. Duplicate rows get the same result.
    """
    clusters = _cluster_documents(documents, threshold, shingle_words, recall)
    return enrich_documents(
        documents, clusters, lambda result: result.dropFields(*IDENTITY_COLUMNS)
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, unmodified and without duplicate rows."""
    representatives = _cluster_documents(
        documents, threshold, shingle_words, recall
    ).filter("kept")
    unique_rows = documents.select(
        F.struct("*").alias("row"), *identity_columns()
    ).dropDuplicates(IDENTITY_COLUMNS)
    return unique_rows.join(representatives, IDENTITY_COLUMNS, "semi").select("row.*")


def _cluster_documents(
    documents: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    """Return one cluster assignment per document identity."""
    profiles = checkpoint_and_cleanup(_compute_profiles(documents, shingle_words))
    earliest_profile_agg = named_columns(
        first="min(struct(document, size, signature, sketch))"
    )
    unique_profiles = (
        profiles.filter("size > 0").groupBy("digest").agg(*earliest_profile_agg)
    )
    item_id_expr = "monotonically_increasing_id() AS item"
    items = checkpoint_and_cleanup(
        unique_profiles.selectExpr(item_id_expr, "digest", "first.*")
    )
    search = Search.planned(threshold, recall, items.count())

    def hash_shingles(texts: pa.Array, item_ids: pa.Array, names: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, shingle_words)
        return item_ids, names, to_list_array(shingles.view(np.int64), offsets)

    def load_shingle_sets(requested_items: DataFrame) -> DataFrame:
        named_items = items.selectExpr(
            "item", "document.*", "struct(document, digest) AS name"
        )
        sources = named_items.join(requested_items.select("item").distinct(), "item")
        texts = documents.select(
            valid_text().alias("text"), *identity_columns()
        ).dropDuplicates(IDENTITY_COLUMNS)
        return map_rows(
            texts.join(sources, IDENTITY_COLUMNS)["text", "item", "name"],
            hash_shingles,
            _SETS_SCHEMA,
        )

    edges = find_verified_edges(
        assign_leaves(items, search), items, load_shingle_sets, search
    )
    candidate_representatives = union_by_name(
        items.selectExpr("digest", "document AS first"),
        find_connected_components(edges).selectExpr(
            "node.digest", "lowest.document AS first"
        ),
    )
    representatives = candidate_representatives.groupBy("digest").agg(
        *named_columns(first="min(first)")
    )
    results = join_summary(profiles, representatives, "digest", "left").selectExpr(
        "document.id",
        "document.version",
        "size AS n_shingles",
        "coalesce(first, document).doc_id AS component_id",
        "coalesce(first, document) = document AS kept",
    )
    return checkpoint_and_cleanup(results.dropDuplicates(IDENTITY_COLUMNS))


def _compute_profiles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the digest, size, MinHash signature and sketch of each document's shingle set."""

    def profile_batch(texts: pa.Array, document_keys: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, shingle_words)
        digests = [
            blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        signatures = minhash_signatures(shingles, offsets)
        matrices = (signatures.view(np.int32), minhash_sketches(signatures))
        columns = (
            to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(offsets)))
            for matrix in matrices
        )
        return document_keys, digests, np.diff(offsets), *columns

    document_key = F.struct(
        *identity_columns(), F.col("doc_id").cast("bigint").alias("doc_id")
    )
    return map_rows(
        documents.select(valid_text(), document_key), profile_batch, _PROFILES_SCHEMA
    )
