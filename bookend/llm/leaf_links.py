"""Exact Jaccard verification of the sets within the leaves of a chosen-path search.

Sets are not shuffled pair by pair. They are grouped into *tiles* of bounded size, each of which
compares all its sets at once and returns only the edges needed to connect the similar ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookend.functions.sql import named_columns, union_by_name
from bookend.llm.arrays import flatten_list_array
from bookend.llm.chosen_path import Search
from bookend.llm.corpus import checkpoint_and_cleanup, join_summary
from bookend.llm.shingles import (
    NUM_HASH_FUNCTIONS,
    SKETCH_BITS,
    SKETCH_WORDS,
    intersection_sizes,
)
from bookend.llm.workers import map_groups

_SETS_PER_PART = 256
_SHINGLES_PER_PART = 500_000
# Thresholds such as 0.8 are inexact in floating point; this keeps pairs exactly at the threshold.
_EPSILON = 1e-12


def find_verified_edges(
    leaves: DataFrame,
    item_sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    search: Search,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar pairs of sets in a leaf, and no others.

    ``item_sketches`` holds each ``item`` with its ``size`` and ``sketch``. ``load_sets`` returns
    the ``shingles`` of the given items and the ``name`` that identifies them in edges. It is called
    only for items that may have a match.

    A large leaf is mostly one cluster of near duplicates. Each of its sets is first compared with a
    central pivot, and sets similar to the same pivot need not be compared with each other. The cost
    for a cluster therefore scales with its size times the number of outliers around it.
    """
    threshold = search.threshold - _EPSILON
    pairs = checkpoint_and_cleanup(
        _find_candidate_pairs(
            leaves.filter("small"), item_sketches, threshold, search.least_agreement
        )
    )
    large_leaves = leaves.filter("NOT small")
    sets = checkpoint_and_cleanup(
        load_sets(
            union_by_name(pairs.selectExpr("stack(2, a, b) AS item"), large_leaves)
        )
    )
    pivot_assignments = checkpoint_and_cleanup(
        _assign_pivots(large_leaves, sets, threshold)
    )

    def find_tile_edges(names: pa.Array, shingles: pa.Array) -> tuple:
        order = pc.sort_indices(names, [(names.type[0].name, "ascending")]).to_numpy()
        return names, names.take(_find_component_roots(order, shingles, threshold))

    # Duplicates of one text share the same minimum candidate, so they land in the same tile.
    tiled_pairs = pairs.withColumn("tile", F.min("a").over(Window.partitionBy("b")))
    tile_items = union_by_name(
        tiled_pairs.selectExpr("tile", "stack(2, a, b) AS item"),
        _assign_comparison_tiles(pivot_assignments),
    )
    tile_sets = (
        tile_items.distinct().join(sets, "item").select("tile", "name", "shingles")
    )
    name_type = sets.schema["name"].dataType.simpleString()
    pivot_edges = pivot_assignments.filter("linked").selectExpr(
        "name AS a", "pivot_name AS b"
    )
    return union_by_name(
        map_groups(tile_sets, "tile", find_tile_edges, f"a {name_type}, b {name_type}"),
        pivot_edges,
    )


def _find_candidate_pairs(
    small_leaves: DataFrame,
    item_sketches: DataFrame,
    threshold: float,
    min_agreement: int,
) -> DataFrame:
    """Return the pairs within small leaves that pass both the size and the sketch filter."""
    members = small_leaves.groupBy("node").agg(
        *named_columns(items="sort_array(collect_list(item))")
    )
    exploded = members.selectExpr("items", "posexplode(items) AS (n, b)")
    pairs = exploded.selectExpr("explode(slice(items, 1, n)) AS a", "b").distinct()
    sketches = item_sketches.selectExpr("item", "struct(size, sketch)")
    joined = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")

    def mismatch_count_sql(word: int) -> str:
        bit_planes = range(word, SKETCH_BITS * SKETCH_WORDS, SKETCH_WORDS)
        return f"bit_count({' | '.join(f'(x.sketch[{n}] ^ y.sketch[{n}])' for n in bit_planes)})"

    sketch_filter = f"{' + '.join(map(mismatch_count_sql, range(SKETCH_WORDS)))} <= {NUM_HASH_FUNCTIONS - min_agreement}"
    size_filter = f"least(x.size, y.size) >= {threshold}D * greatest(x.size, y.size)"
    return joined.filter(f"{size_filter} AND {sketch_filter}").select("a", "b")


def _assign_pivots(
    large_leaves: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each ``item`` of a large leaf a ``pivot``, and set ``linked`` if the two are similar.

    The pivot is the most central one in ``venues``, which holds the pivots of all the item's leaves.
    """
    pivot_aggs = named_columns(
        pivot="max(pivot).item", venues="collect_set(pivot.item)"
    )
    pivots = sets.selectExpr(
        "item AS pivot", "name AS pivot_name", "shingles AS central"
    )
    joined = (
        large_leaves.groupBy("item")
        .agg(*pivot_aggs)
        .join(sets, "item")
        .join(pivots, "pivot")
    )
    intersection_size = "size(array_intersect(shingles, central))"
    linked_expr = f"{intersection_size} * (1 + {threshold}D) >= {threshold}D * (size(shingles) + size(central)) AS linked"
    return joined.selectExpr(
        "* EXCEPT (shingles, central)", "size(shingles) AS size", linked_expr
    )


def _assign_comparison_tiles(pivot_assignments: DataFrame) -> DataFrame:
    """Return (``tile``, ``item``) rows for the remaining comparisons in large leaves.

    Each pivot has two groups: the sets linked to it, and the rest. Groups are hash-partitioned, and
    any two groups with a common pivot in ``venues`` get one tile per pair of partitions. A linked
    group does not need to be compared with itself.
    """
    grouped = pivot_assignments.selectExpr(
        "item", "size", "venues", "2 * pivot + int(linked) AS group"
    )
    capacity_fraction = f"cast(greatest(1 / {_SETS_PER_PART}, size / {_SHINGLES_PER_PART}) AS decimal(18, 9))"
    num_partitions = (
        f"least(count_if(n = 0), ceil(sum({capacity_fraction}) FILTER (WHERE n = 0)))"
    )
    groups = (
        grouped.selectExpr("group", "size", "posexplode(venues) AS (n, venue)")
        .groupBy("group")
        .agg(
            *named_columns(
                parts=f"bigint({num_partitions})", venues="collect_set(venue)"
            )
        )
    )
    pivot_groups = groups.selectExpr("explode(venues) AS venue", "group", "parts")
    group_pairs = pivot_groups.join(
        pivot_groups.toDF("venue", "other", "other_parts"), "venue"
    ).drop("venue")
    pairs_to_compare = group_pairs.filter("group <> other OR group % 2 = 0").distinct()
    replicated_items = join_summary(grouped, pairs_to_compare, "group").selectExpr(
        "item",
        "array(group, pmod(xxhash64(item), parts)) AS own",
        "other",
        "explode(sequence(0L, other_parts - 1)) AS other_part",
    )
    tile_key = "xxhash64(sort_array(array(own, array(other, other_part))))"
    return replicated_items.selectExpr(f"{tile_key} AS tile", "item")


def _find_component_roots(
    order: np.ndarray, sets: pa.Array, threshold: float
) -> np.ndarray:
    """Map each set to the first member, in ``order``, of its connected component of similar sets."""
    shingles, offsets = flatten_list_array(sets)
    intersections = intersection_sizes(shingles.to_numpy(), offsets)
    sizes = np.diff(offsets)
    is_similar = intersections * (1 + threshold) >= threshold * (sizes[:, None] + sizes)
    roots = np.full(len(order), -1)
    for root in order.tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (roots < 0))
    return roots
