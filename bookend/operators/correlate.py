"""Request/response correlation: the latest request is matched to at most one response.

Each booking id has at most one pending request. A new request replaces it; a response of any
status consumes it, or is an orphan if none is pending. This state depends only on the previous
record, so correlation only needs to compare adjacent records. Neither an equi-join nor an as-of
join gives the same results, because both can match a request more than once.

Inputs come from ``traffic.events``: deduplicated records with their booking id and replay order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bookend.functions.clock import MINUTE_MS, millis_between
from bookend.functions.sql import sql_list, union_by_name
from bookend.operators.sequence import (
    Ordering,
    get_last_row_per_key,
    cumulative_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from bookend.operators.traffic import REPLAY_ORDER


def _order_by_time(timestamp_col: str) -> Ordering:
    minute = f"unix_millis({timestamp_col}) div {MINUTE_MS}"
    return Ordering(
        ("booking_id",), (timestamp_col, *REPLAY_ORDER[1:]), minute, has_bursts=True
    )


# Stored logs are replayed by producer timestamp; a live service sees broker arrival order.
REPLAY_ORDERING = _order_by_time("record_ts")
LIVE_ORDERING = _order_by_time("arrived_at")

# Predicates on adjacent records. Records with a null booking id are never correlated.
AFTER_REQUEST = "(booking_id IS NOT NULL AND prev.is_response <=> false)"
MATCHED = f"(is_response AND {AFTER_REQUEST})"
ORPHAN = f"(is_response AND NOT {AFTER_REQUEST})"
CONFIRMED = "(NOT is_response AND next.is_response <=> true)"
SUPERSEDED = "(NOT is_response AND next.is_response <=> false)"
OUTCOME = f"""CASE WHEN {MATCHED} THEN 'matched'
                   WHEN is_response THEN 'orphan'
                   WHEN {CONFIRMED} THEN 'confirmed'
                   WHEN {SUPERSEDED} THEN 'superseded'
                   ELSE 'pending' END"""

IS_STATE_ENTRY = "(record_ts IS NULL)"
STATUS_TEXT = "coalesce(status, 'NONE')"
SINCE_PREVIOUS_MS = millis_between("prev.record_ts", "record_ts")
UNTIL_NEXT_MS = millis_between("record_ts", "next.record_ts")


def with_previous(
    events: DataFrame, *columns: str, among: str = "true", where: str = "true"
) -> DataFrame:
    """Add a ``prev`` struct with ``columns`` from the previous record for the same booking id."""
    previous = ("is_response", *columns)
    return with_adjacent_rows(
        events, REPLAY_ORDERING, previous=previous, among=among, where=where
    )


def get_matched_responses(events: DataFrame, *columns: str) -> DataFrame:
    """Return the responses that matched a request, with the request's ``columns`` in ``prev``."""
    return with_previous(events, *columns, among="is_response", where=MATCHED)


def get_request_outcomes(events: DataFrame, *columns: str) -> DataFrame:
    """Return the requests, with ``columns`` of the response or superseding request in ``next``."""
    following = ("is_response", *columns)
    return with_adjacent_rows(
        events, REPLAY_ORDERING, following=following, among="NOT is_response"
    )


def with_outcomes(
    events: DataFrame,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    ordering: Ordering = REPLAY_ORDERING,
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``prev``, ``next`` and ``outcome`` to every event.

    A request is ``confirmed``, ``superseded`` or ``pending``; a response ``matched`` or ``orphan``.
    ``busy`` is passed through to ``with_adjacent_rows``.
    """
    linked_events = with_adjacent_rows(
        events,
        ordering,
        ("is_response", *previous),
        ("is_response", *following),
        busy=busy,
    )
    return linked_events.selectExpr("*", f"{OUTCOME} AS outcome")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest record for each booking id. The input may contain duplicates."""
    return get_last_row_per_key(
        events.filter("booking_id IS NOT NULL"),
        REPLAY_ORDERING.key,
        REPLAY_ORDERING.order,
    )


def get_pending_requests(events: DataFrame) -> DataFrame:
    """Return the requests not yet answered or superseded. The input may contain duplicates."""
    return get_latest_events(events).filter("NOT is_response")


def prepend_pending_state(events: DataFrame, state: DataFrame) -> DataFrame:
    """Union ``events`` with the saved pending ``state``, which has at most one row per booking id.

    State entries become requests with a null ``record_ts``, so they sort before every record.
    Use ``IS_STATE_ENTRY`` to identify them.
    """
    return union_by_name(
        events, state.drop("record_ts").selectExpr("*", "false AS is_response")
    )


def with_latest_request(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each response with the latest preceding ``request`` for the same ``key``, if any.

    This is an as-of join, so requests are not consumed. ``request`` holds the replay order and
    ``columns``. ``events`` is read twice, so it should be cheap to read.
    """
    request = f"if(is_response, NULL, struct({sql_list(*REPLAY_ORDER, *columns)}))"
    return with_window_aggregates(
        events, REPLAY_ORDERING.per(key), request=cumulative_agg("max", request)
    ).filter("is_response")
