"""Decoding of requests and responses into a common schema."""

from pyspark.sql import DataFrame

from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import union_by_name
from bookend.operators.codec import decode, valid
from bookend.operators.messages import to_booking_id
from bookend.topics import BOOKING_RESPONSES, POSTING_REQUESTS

# Logs are replayed in timestamp order. On a tie, a request sorts before the response it may cause.
REPLAY_ORDER = ("record_ts", "is_response", "partition_no", "record_offset")


def decode_requests(log: DataFrame) -> DataFrame:
    """Decode posting requests, deriving ``booking_id`` from the message body."""
    booking_id = (
        f"if(reason IS NULL, {to_booking_id('payment_uid')}, NULL) AS booking_id"
    )
    return decode(log, POSTING_REQUESTS).selectExpr(
        "*", "false AS is_response", booking_id
    )


def decode_responses(log: DataFrame) -> DataFrame:
    """Decode booking responses, taking ``booking_id`` from the record key rather than the body."""
    booking_id = f"if(reason IS NULL, {KEY_TEXT}, NULL) AS booking_id"
    return decode(log, BOOKING_RESPONSES).selectExpr(
        "*", "true AS is_response", booking_id
    )


def decode_traffic(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Decode and union both raw logs. Invalid rows have a ``reason`` and a null booking id."""
    return union_by_name(decode_requests(requests), decode_responses(responses))


def events(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select the booking id, replay order and ``columns`` of valid records, and deduplicate.

    Duplicates are removed map-side, so a heavily duplicated record cannot overload a single task.
    """
    return valid(decoded).selectExpr("booking_id", *REPLAY_ORDER, *columns).distinct()
