"""Transformations that build the payment flow's outgoing messages from incoming ones.

Each transformation sets ``out_key`` and the fields of the output topic, ready for ``codec.encode``,
and leaves other columns unchanged. All of them support batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from bookend.functions.sql import assign, quoted

# Downstream systems expect these exact strings, including the misspelling.
BOOKING_ID_SUFFIX = "-b"
BOOKING_REQUEST_TEXT = "Booking request for "
ACKNOWLEDGEMENT_TEXT = "Successfully booked"
CONFIRMATION_TEXT = "Posting complted for "


def _null_as_string(payment_uid: str) -> str:
    return f"coalesce({payment_uid}, 'null')"


def to_booking_id(payment_uid: str) -> str:
    """Return a SQL expression for a payment's booking id; null payment ids map to ``null-b``."""
    return f"concat({_null_as_string(payment_uid)}, {quoted(BOOKING_ID_SUFFIX)})"


def rekey(requests: DataFrame) -> DataFrame:
    """Key posting requests by booking id, ignoring the original record key."""
    return assign(requests, out_key=to_booking_id("payment_uid"))


def build_booking_requests(
    requests: DataFrame, payload_prefix: str = BOOKING_REQUEST_TEXT
) -> DataFrame:
    """Build one booking request per posting request, including retries."""
    return assign(
        rekey(requests),
        booking_request_id="out_key",
        payload=f"concat({quoted(payload_prefix)}, {_null_as_string('payment_uid')})",
    )


def build_acknowledgements(
    bookings: DataFrame,
    status: str = quoted("SUCCESS"),
    payload: str = quoted(ACKNOWLEDGEMENT_TEXT),
) -> DataFrame:
    """Build one response per booking request, keyed by the id in the request body.

    ``status`` and ``payload`` are SQL expressions over the request's columns.
    """
    return assign(
        bookings, out_key="booking_request_id", status=status, payload=payload
    )


def build_confirmations(
    matched_responses: DataFrame,
    clock: str = "record_ts",
    payload_prefix: str = CONFIRMATION_TEXT,
) -> DataFrame:
    """Build one confirmation per matched response, regardless of status, keyed by payment id.

    ``prev`` must hold the request's payment and correlation ids. The event time defaults to the
    response timestamp so replays are deterministic; set ``clock`` to ``now()`` for wall-clock time.
    """
    return assign(
        matched_responses,
        out_key="prev.payment_uid",
        event_time=f"unix_millis({clock})",
        correlation_id="prev.correlation_id",
        payload=f"concat({quoted(payload_prefix)}, {_null_as_string('prev.payment_uid')})",
    )
