"""Topic definitions for the payment flow, including each topic's JSON schema.

Records carry no type information, so the topic determines how a value is deserialized.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Mapping from a top-level JSON field to a table column."""

    name: str
    column: str
    type: str = "string"
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Topic:
    """A partitioned topic, the table storing its captured records, and its ordered fields."""

    name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)


EVENT_TIME = Field("eventTime", "event_time", "bigint")
PAYMENT_UID = Field("paymentUID", "payment_uid")
CORRELATION_ID = Field("correlationId", "correlation_id")
BOOKING_REQUEST_ID = Field("bookingRequestId", "booking_request_id")
PAYLOAD = Field("payload", "payload")
STATUS = Field("status", "status", allowed=("SUCCESS", "FAIL"))

POSTING_REQUESTS = Topic(
    "orchestrator.posting.request",
    "posting_requests",
    (EVENT_TIME, PAYMENT_UID, CORRELATION_ID, PAYLOAD),
)
REKEYED_REQUESTS = Topic(
    "posting.booking.repartition", "rekeyed_requests", POSTING_REQUESTS.fields
)
BOOKING_REQUESTS = Topic(
    "posting.booking.request", "booking_inbox", (BOOKING_REQUEST_ID, PAYLOAD)
)
BOOKING_RESPONSES = Topic(
    "booking.posting.response",
    "booking_responses",
    (BOOKING_REQUEST_ID, STATUS, PAYLOAD),
)
CONFIRMATIONS = Topic(
    "posting.orchestrator.response",
    "confirmation_feed",
    (EVENT_TIME, CORRELATION_ID, PAYLOAD, STATUS),
)
STORE_CHANGELOG = Topic(
    "correlation-store-changelog", "store_changelog", POSTING_REQUESTS.fields
)

INPUT_TOPICS = (POSTING_REQUESTS, BOOKING_RESPONSES)
OUTPUT_TOPICS = (BOOKING_REQUESTS, CONFIRMATIONS)
