"""Trees for the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of each tree. A node samples ``1 / threshold`` hash functions on
average and routes each set to one child per function, keyed by the set's MinHash value. Two sets
share a child with probability equal to their similarity, so a pair at the threshold keeps one
common path on average, while less similar pairs are separated. Independent trees increase recall.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookend.functions.sql import named_columns, union_by_name
from bookend.llm.arrays import (
    combine_hashes,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    flatten_list_array,
)
from bookend.llm.corpus import checkpoint_and_cleanup, join_summary
from bookend.llm.shingles import NUM_HASH_FUNCTIONS
from bookend.llm.workers import map_rows

SMALL_NODE_SIZE = 8

_LEVELS_PER_SHUFFLE = 3
# Trees must be deep enough to separate unrelated sets: add a shuffle each time the number of sets
# grows by this factor.
_SETS_PER_SHUFFLE = 1000
_MEMBERS_SCHEMA = "node bigint, item bigint, parent_size bigint, paths int"


@dataclass(frozen=True)
class Search:
    """Search parameters: tree count, depth and the minimum number of matching hashes per pair."""

    threshold: float
    trees: int
    depth: int
    least_agreement: int

    @classmethod
    def planned(cls, threshold: float, recall: float, set_count: int) -> "Search":
        """Plan the cheapest search that finds a pair at ``threshold`` with probability ``recall``.

        This holds even if the pair reaches the maximum depth, which grows logarithmically with
        ``set_count``. Most pairs reach a leaf sooner, and more similar pairs have higher recall.
        """
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and recall between 0 and 1"
            )
        match_counts = np.arange(NUM_HASH_FUNCTIONS + 1)
        binomial_coeffs = np.array(
            [float(comb(NUM_HASH_FUNCTIONS, n)) for n in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 5, "right"))

        depth = _LEVELS_PER_SHUFFLE * max(
            2, ceil(log(set_count + 1, _SETS_PER_SHUFFLE))
        )
        min_children, extra_child_prob = divmod(1 / threshold, 1)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(depth):
            child_miss_prob = 1 - match_counts / NUM_HASH_FUNCTIONS * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[:min_matches] = 1
        tree_count = next(n for n in count(1) if pmf @ miss_prob**n <= 1 - recall)
        return cls(threshold, tree_count, depth, min_matches)


def assign_leaves(signatures_df: DataFrame, search: Search) -> DataFrame:
    """Return one row per set and leaf, with ``node``, ``item``, ``pivot`` and a ``small`` flag.

    ``signatures_df`` holds each ``item`` and its ``signature``. Nodes with a single set are
    dropped, and those with at most ``SMALL_NODE_SIZE`` sets are small leaves. A larger node becomes
    a leaf at the maximum depth, or as soon as it shrinks no faster than sets at the threshold
    would, since branching cannot separate similar sets.

    A set's ``centrality`` increases with the number of large nodes it belonged to. A leaf's
    ``pivot`` is the ``item`` with the highest centrality.
    """
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(search.trees)),
        lambda tree: F.struct(
            F.xxhash64(tree).alias("node"), F.lit(2**62).alias("size")
        ),
    )
    frontier_df = signatures_df.withColumn("nodes", roots)
    leaf_dfs = []

    def expand_batch(signatures: pa.Array, items: pa.Array, nodes: pa.Array) -> tuple:
        return _expand_nodes(signatures, items, nodes, search.threshold)

    centrality = "shiftleft(bigint(paths), 40) + shiftrightunsigned(xxhash64(item), 24)"
    pivot = (
        f"struct(max({centrality}) AS centrality, max_by(item, {centrality}) AS item)"
    )
    is_shrinking = (
        f"count(*) < max(parent_size) * {search.threshold**_LEVELS_PER_SHUFFLE}D"
    )
    for depth in range(_LEVELS_PER_SHUFFLE, search.depth + 1, _LEVELS_PER_SHUFFLE):
        members_df = map_rows(
            frontier_df.select("signature", "item", "nodes"),
            expand_batch,
            _MEMBERS_SCHEMA,
        )
        should_expand = f"count(*) > {SMALL_NODE_SIZE} AND {is_shrinking} AND {depth < search.depth}"
        nodes_df = members_df.groupBy("node").agg(
            *named_columns(size="count(*)", grows=should_expand, pivot=pivot)
        )
        assignments_df = checkpoint_and_cleanup(
            join_summary(
                members_df["node", "item"], nodes_df.filter("size > 1"), "node"
            )
        )
        leaf_dfs.append(assignments_df.filter("NOT grows"))
        paths_df = (
            assignments_df.filter("grows")
            .groupBy("item")
            .agg(F.collect_list(F.struct("node", "size")))
        )
        frontier_df = signatures_df.join(paths_df.toDF("item", "nodes"), "item")
    return union_by_name(*leaf_dfs).selectExpr(
        "node", "item", "pivot", f"size <= {SMALL_NODE_SIZE} AS small"
    )


def _expand_nodes(
    signatures: pa.Array, items: pa.Array, nodes: pa.Array, threshold: float
) -> tuple:
    """Route each item ``_LEVELS_PER_SHUFFLE`` levels down. Node IDs seed the choice of hashes."""
    minhashes = (
        signatures.flatten().to_numpy().view(np.uint32).reshape(-1, NUM_HASH_FUNCTIONS)
    )
    parents, offsets = flatten_list_array(nodes)
    row_idx = offsets_to_group_ids(offsets)
    parent_idx = np.arange(len(parents))
    node_ids = parents.field("node").to_numpy().view(np.uint64)
    for _ in range(_LEVELS_PER_SHUFFLE):
        child_counts = (1 / threshold + (mix64(node_ids) >> 32) / 2**32).astype(
            np.int64
        )
        branch_hashes = combine_hashes(
            np.repeat(node_ids, child_counts), concat_ranges(1, child_counts)
        )
        parent_idx = np.repeat(parent_idx, child_counts)
        node_ids = combine_hashes(
            branch_hashes,
            minhashes[row_idx[parent_idx], branch_hashes % NUM_HASH_FUNCTIONS],
        )
    parent_sizes = parents.field("size").take(parent_idx)
    path_counts = np.diff(offsets)[row_idx[parent_idx]]
    return (
        node_ids.view(np.int64),
        items.take(row_idx[parent_idx]),
        parent_sizes,
        path_counts,
    )
