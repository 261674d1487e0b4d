"""Connected components and shortest paths for graphs with high-degree nodes and long chains.

Graphs are tables of undirected edges ``(a, b)``. Each iteration is checkpointed, which truncates
lineage and limits recomputation after executor loss to one iteration. Joins on node ids use
``lookup``, so the edges of a high-degree node never end up in a single task.
"""

from pyspark.sql import DataFrame

from bookend.functions.sql import named_columns, union_by_name
from bookend.operators.lookup import SizedTable, lookup, materialize_with_size
from bookend.sources.scratch import IterationCheckpointer, keep, keep_as_table

_PASSES_PER_MERGE = 16


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _relabel_nodes(df: DataFrame, column: str, labels: SizedTable) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = lookup(df, labels.renamed(column, "_leader"), [column])
    other_columns = (name for name in df.columns if name != column)
    return joined.selectExpr(*other_columns, f"coalesce(_leader, {column}) AS {column}")


def _random_sort_key(node: str, seed: int) -> str:
    """Return a SQL sort key that puts nodes in a deterministic pseudorandom order."""
    return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS id)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its lowest-hash neighbour, then follows that neighbour's parent pointers. The graph shrinks
    by a constant fraction regardless of its shape, so the number of iterations is logarithmic.
    """
    checkpoint = IterationCheckpointer()
    remaining = materialize_with_size(_simplify_edges(edges), checkpoint)
    label_history: list[SizedTable] = []
    while remaining.count:
        node_key, neighbour_key = (
            _random_sort_key(node, seed=len(label_history))
            for node in ("node", "neighbour")
        )
        parent_expr = f"least({node_key}, min({neighbour_key})).id"
        parents = materialize_with_size(
            _symmetrize_edges(remaining.rows)
            .groupBy("node")
            .agg(*named_columns(component=parent_expr))
        )
        ancestors = _relabel_nodes(parents.rows, "component", parents)
        representatives = materialize_with_size(
            _relabel_nodes(ancestors, "component", parents)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining.rows, "a", representatives), "b", representatives
        )
        remaining = materialize_with_size(_simplify_edges(contracted), checkpoint)
        label_history.append(representatives)

    if not label_history:
        return remaining.rows.toDF("node", "component")
    labels = label_history.pop()
    while label_history:
        labels = materialize_with_size(
            _relabel_nodes(label_history.pop().rows, "component", labels)
        )
    return labels.rows


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each source or reachable ``node``.

    Ties go to the smallest source id. Chains are contracted and leaves pruned recursively, so trees
    and long paths take a logarithmic number of iterations. Edge-by-edge relaxation is used only on
    a core that no longer shrinks enough.
    """
    arcs = keep(
        _symmetrize_edges(_simplify_edges(edges)).selectExpr("*", "1L AS length")
    )
    routes = _compute_routes(
        arcs, arcs.count(), keep(sources.select("node").distinct())
    )
    return routes.select("node", "route.*")


def _candidate_routes(arcs: DataFrame, routes: SizedTable) -> DataFrame:
    """Return a candidate ``route`` for each ``node`` via each neighbour with a known route."""
    extended_route = (
        "struct(route.distance + length AS distance, route.source) AS route"
    )
    joined = lookup(arcs, routes.renamed("neighbour", "route"), ["neighbour"], "inner")
    return joined.selectExpr("node", extended_route)


def _select_best_routes(*routes: DataFrame) -> DataFrame:
    return (
        union_by_name(*routes).groupBy("node").agg(*named_columns(route="min(route)"))
    )


def _compute_routes(arcs: DataFrame, arc_count: int, sources: DataFrame) -> DataFrame:
    """Find shortest routes on the core of sources and branch nodes, then extend them to the rest."""
    neighbour_aggs = named_columns(
        degree="count(*)", low="min(neighbour)", high="max(neighbour)"
    )
    nodes = keep_as_table(
        arcs.groupBy("node").agg(*neighbour_aggs).join(sources, "node", "anti")
    )
    low_degree_nodes = nodes.filter("degree <= 2").select("node")
    shortcuts = _contract_chains(arcs, nodes.filter("degree = 2").drop("degree"))
    shortcuts = keep_as_table(
        shortcuts.join(low_degree_nodes.toDF("neighbour"), "neighbour", "anti")
    )
    core = shortcuts.filter("node <> neighbour").join(low_degree_nodes, "node", "anti")
    core = keep_as_table(
        core.groupBy("node", "neighbour").agg(*named_columns(length="min(length)"))
    )
    if 0 < 4 * (core_count := core.count()) <= 3 * arc_count:
        core_routes = materialize_with_size(
            _compute_routes(core, core_count, sources), keep_as_table
        )
    else:
        core_routes = materialize_with_size(_relax_routes(core, sources), keep_as_table)
    return _select_best_routes(
        core_routes.rows, _candidate_routes(shortcuts, core_routes)
    )


def _relax_routes(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Find shortest routes by edge relaxation, writing only the improved routes per iteration."""
    improved = materialize_with_size(
        sources.selectExpr("node", "struct(0L AS distance, node AS source) AS route")
    )
    known_routes = [improved.rows]
    checkpoint = IterationCheckpointer()
    while improved.count:
        candidates = _select_best_routes(_candidate_routes(arcs, improved))
        existing = union_by_name(*known_routes).toDF("reached", "old")
        is_no_better = (candidates["node"] == existing["reached"]) & (
            candidates["route"] >= existing["old"]
        )
        improved = materialize_with_size(
            candidates.join(existing, is_no_better, "anti"), keep_as_table
        )
        known_routes.append(improved.rows)
        if len(known_routes) > _PASSES_PER_MERGE:
            known_routes = [checkpoint(_select_best_routes(*known_routes))]
    return _select_best_routes(*known_routes)


def _contract_chains(arcs: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each arc to the first ``neighbour`` outside ``chain_nodes``, summing the lengths.

    Chain nodes have degree two, so a path that ends on one has a single next hop, ``onward``.
    Pointer jumping appends the path that starts there, doubling path lengths in each iteration.
    Paths on an isolated cycle never terminate; only they remain once an iteration completes none.
    """
    checkpoint = IterationCheckpointer()
    paths = checkpoint(
        lookup(
            arcs, chain_nodes.withColumnRenamed("node", "neighbour"), ["neighbour"]
        ).selectExpr(
            "node",
            "neighbour",
            "neighbour AS end",
            "if(low = node, high, low) AS onward",
            "length",
        )
    )
    previous_active_count = 0
    while True:
        completed = paths.filter("onward IS NULL")
        active = paths.filter("onward IS NOT NULL")
        if (active_count := active.count()) in (0, previous_active_count):
            return completed.selectExpr("node", "end AS neighbour", "length")
        continuations = paths.toDF(
            "end", "onward", "far_end", "far_onward", "far_length"
        )
        extended = active.join(continuations, ["end", "onward"]).selectExpr(
            "node",
            "neighbour",
            "far_end AS end",
            "far_onward AS onward",
            "length + far_length AS length",
        )
        paths = checkpoint(union_by_name(completed, extended))
        previous_active_count = active_count
