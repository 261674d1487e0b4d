"""The four results of correlation: matches, pending requests, orphans and superseded requests."""

from pyspark.sql import DataFrame, SparkSession

from bookend.operators.codec import valid
from bookend.operators.correlate import (
    CONFIRMED,
    LIVE_ORDERING,
    ORPHAN,
    REPLAY_ORDERING,
    SINCE_PREVIOUS_MS,
    SUPERSEDED,
    UNTIL_NEXT_MS,
    get_matched_responses,
    get_pending_requests,
    get_request_outcomes,
    with_previous,
)
from bookend.operators.lookup import salted_lookup
from bookend.operators.positions import with_arrival_times
from bookend.operators.sequence import (
    partition_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from bookend.operators.service import CALLER_COLUMNS, RAW_IF_NEEDED
from bookend.operators.traffic import REPLAY_ORDER
from bookend.plans.inputs import read_events, read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import (
    LOG_COLUMNS,
    POSITION_COLUMNS,
    DataSource,
    read_arrivals,
)
from bookend.sources.outputs import Outputs
from bookend.sources.scratch import keep
from bookend.topics import POSTING_REQUESTS


def correlate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match each response to the pending request with the same key.

    The latest request is matched, a response of any status consumes it, and no record is reused.
    """
    events = read_events(spark, data, *CALLER_COLUMNS, "status")
    return get_matched_responses(
        events, *POSITION_COLUMNS, "record_ts", *CALLER_COLUMNS
    ).selectExpr(
        "partition_no AS response_partition",
        "record_offset AS response_offset",
        "prev.partition_no AS request_partition",
        "prev.record_offset AS request_offset",
        "booking_id",
        "prev.payment_uid",
        "prev.correlation_id",
        "status",
        "prev.record_ts AS requested_at",
        "record_ts AS responded_at",
        f"{SINCE_PREVIOUS_MS} AS latency_ms",
    )


def pending_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the requests still awaiting a response at the end of the logs, regardless of age."""
    request_columns = POSTING_REQUESTS.columns
    records = valid(read_traffic(spark, data)).select(
        "booking_id", *REPLAY_ORDER, *request_columns
    )
    return get_pending_requests(records).selectExpr(
        "booking_id",
        *POSITION_COLUMNS,
        *request_columns,
        "unix_millis(record_ts) AS stored_at",
    )


def orphan_responses(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Write the responses that had no pending request, with their raw records and a reason.

    The reason is ``null_key``; ``unknown`` if the booking was never requested; ``early`` if it was
    requested only later; or ``repeated`` if an earlier response had consumed the request.
    """
    # An id can be unknown or early only if its first event is a response, in which case its first
    # request directly follows a response. All other requests can be filtered out.
    is_relevant = f"{ORPHAN} OR (NOT is_response AND prev.is_response)"
    linked = with_previous(
        read_events(spark, data, "status", *RAW_IF_NEEDED), where=is_relevant
    )
    enriched = with_window_aggregates(
        keep(linked),
        REPLAY_ORDERING,
        opens_with_response=partition_agg("max", "prev IS NULL"),
        first_request_ts=partition_agg("min", "if(is_response, NULL, record_ts)"),
    )
    reason_expr = """CASE WHEN booking_id IS NULL THEN 'null_key'
                     WHEN NOT opens_with_response OR first_request_ts <= record_ts THEN 'repeated'
                     WHEN first_request_ts IS NULL THEN 'unknown'
                     ELSE 'early' END AS reason"""
    orphans = enriched.filter("is_response")
    orphans = orphans.selectExpr(*LOG_COLUMNS, "booking_id", "status", reason_expr)
    stored = Outputs(spark, output_dir).replace("orphan_responses", orphans)
    return stored.select(
        *POSITION_COLUMNS, "record_ts", "booking_id", "status", "reason"
    )


def superseded_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the requests that were silently replaced by a newer one.

    ``caller_answered`` distinguishes a harmless retry from a caller that got no response: it is
    true if any request with the same booking id and correlation id was confirmed.
    """
    events = read_events(spark, data, "correlation_id")
    requests = keep(get_request_outcomes(events, "record_ts", "correlation_id"))
    join_keys = ("booking_id", "correlation_id")
    confirmed = (
        requests.filter(CONFIRMED).selectExpr(*join_keys, "true AS answered").distinct()
    )
    return salted_lookup(requests.filter(SUPERSEDED), confirmed, join_keys).selectExpr(
        *POSITION_COLUMNS,
        *join_keys,
        "next.correlation_id AS next_correlation_id",
        f"{UNTIL_NEXT_MS} AS gap_ms",
        "answered IS NOT NULL AS caller_answered",
    )


def reconcile_live_with_replay(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the requests whose confirmation a backfill would add, remove or change.

    The live service processed records in broker append order, whereas a backfill uses event time.
    ``difference`` is ``live_only``, ``replay_only``, ``other_status`` or, for a different
    response with the same status, ``other_response``.
    """
    events = keep(read_events(spark, data, "topic", "correlation_id", "status"))
    events = keep(with_arrival_times(events, read_arrivals(spark, data)).drop("topic"))
    response_columns = ("is_response", *POSITION_COLUMNS, "status")
    for name, ordering in (("live", LIVE_ORDERING), ("replay", REPLAY_ORDERING)):
        linked = with_adjacent_rows(events, ordering, following=response_columns)
        events = linked.selectExpr(
            "* EXCEPT (next)", f"if({CONFIRMED}, next, NULL) AS {name}"
        )
    difference_expr = """CASE WHEN replay IS NULL THEN 'live_only'
                         WHEN live IS NULL THEN 'replay_only'
                         WHEN live.status <=> replay.status THEN 'other_response'
                         ELSE 'other_status' END AS difference"""
    fields = {
        "partition": "partition_no",
        "offset": "record_offset",
        "status": "status",
    }
    return events.filter("NOT live <=> replay").selectExpr(
        *POSITION_COLUMNS,
        "booking_id",
        "correlation_id",
        difference_expr,
        *(
            f"{mode}.{fields[suffix]} AS {mode}_{suffix}"
            for mode in ("live", "replay")
            for suffix in fields
        ),
    )
