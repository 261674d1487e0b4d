"""Payments linked by reused correlation ids, whose confirmations callers cannot tell apart.

A shared correlation id is modelled as a graph node with an edge to each booking that used it.
This avoids creating an edge for every pair of bookings that share the id.
"""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.sql import named_columns
from bookend.operators.codec import valid
from bookend.operators.graph import connected_components, nearest_sources
from bookend.operators.lookup import lookup
from bookend.plans.inputs import read_requests, read_responses
from bookend.sources.logs import DataSource
from bookend.sources.scratch import keep

_BOOKING_NODE = "concat('b', booking_id)"
_CORRELATION_NODE = "concat('c', correlation_id)"


def _read_booking_correlation_pairs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the distinct (booking id, correlation id) pairs from valid requests."""
    requests = valid(read_requests(spark, data))
    return keep(requests.select("booking_id", "correlation_id").distinct())


def _get_shared_correlation_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs with a shared correlation id, adding its lowest booking id as ``first_user``."""
    shared_ids = (
        pairs.filter("correlation_id <> ''")
        .groupBy("correlation_id")
        .agg(*named_columns(users="count(*)", first_user="min(booking_id)"))
        .filter("users > 1")
    )
    return lookup(pairs, shared_ids, ["correlation_id"], "inner")


def linked_payment_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group bookings that are linked, directly or transitively, by reused correlation ids.

    Each group is identified by its lowest booking id. Unlinked bookings are excluded.
    """
    edges = _get_shared_correlation_pairs(
        _read_booking_correlation_pairs(spark, data)
    ).selectExpr("booking_id AS a", "first_user AS b")
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        *named_columns(group_id="min(node)", group_size="count(*)")
    )
    return lookup(components, groups, ["component"]).selectExpr(
        "node AS booking_id", "group_id", "group_size"
    )


def misrouting_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each reachable booking's distance to the nearest suspect, in shared correlation ids.

    A response is misrouted if its key and body refer to different bookings. Both are then suspects,
    provided that they were requested.
    """
    pairs = _read_booking_correlation_pairs(spark, data)
    suspects = (
        read_responses(spark, data)
        .filter("booking_id <> booking_request_id")
        .selectExpr("explode(array(booking_id, booking_request_id)) AS booking_id")
        .distinct()
        .join(pairs.select("booking_id").distinct(), "booking_id")
    )
    edges = _get_shared_correlation_pairs(pairs).selectExpr(
        f"{_BOOKING_NODE} AS a", f"{_CORRELATION_NODE} AS b"
    )
    distances = nearest_sources(edges, suspects.selectExpr(f"{_BOOKING_NODE} AS node"))
    return distances.filter("startswith(node, 'b')").selectExpr(
        "substring(node, 2) AS booking_id",
        "int(distance div 2) AS hops",
        "substring(source, 2) AS nearest_suspect",
    )
