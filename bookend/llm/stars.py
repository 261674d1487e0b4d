"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from bookend.functions.sql import named_columns
from bookend.llm.corpus import checkpoint_and_cleanup, join_summary

# Large-star connects a node's larger neighbours to the minimum node in its neighbourhood. Small-star
# does the same for the node itself and its smaller neighbours. Neither increases the edge count.
_STAR_STEPS = (
    "if(neighbour > node, neighbour, NULL)",
    "CASE WHEN neighbour = lowest THEN node WHEN neighbour < node THEN neighbour END",
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``lowest`` node in its component.

    Iterates until every component is a star centred on its minimum node. Components that are already
    stars, as most duplicate clusters are, converge in very few iterations. A long chain takes a
    logarithmic number.
    """
    symmetric_edges_expr = "stack(2, a, b, b, a) AS (node, neighbour)"
    graph = checkpoint_and_cleanup(
        edges.filter("a <> b").selectExpr(symmetric_edges_expr)
    )
    neighbour_aggs = named_columns(
        lowest="least(node, min(neighbour))",
        is_done="node < min(neighbour) OR min(neighbour) = max(neighbour)",
    )
    for step_expr in cycle(_STAR_STEPS):
        nodes = checkpoint_and_cleanup(graph.groupBy("node").agg(*neighbour_aggs))
        if nodes.filter("NOT is_done").isEmpty():
            return nodes.select("node", "lowest")
        updated_edges = join_summary(graph, nodes, "node").selectExpr(
            f"{step_expr} AS a", "lowest AS b"
        )
        graph = checkpoint_and_cleanup(
            updated_edges.filter("a IS NOT NULL")
            .distinct()
            .selectExpr(symmetric_edges_expr)
        )
