"""Output record builders shared by the batch and streaming correlation services."""

from pyspark.sql import DataFrame

from bookend.functions.sql import assign
from bookend.operators import messages
from bookend.operators.codec import encode, valid
from bookend.operators.correlate import MATCHED, ORPHAN
from bookend.operators.traffic import REPLAY_ORDER
from bookend.sources.logs import LOG_COLUMNS, LOG_SCHEMA, POSITION_COLUMNS
from bookend.sources.tables import PART
from bookend.topics import (
    BOOKING_REQUESTS,
    BOOKING_RESPONSES,
    CONFIRMATIONS,
    REKEYED_REQUESTS,
)

TARGET_PARTITIONS = 16
REKEYED_SCHEMA = f"{LOG_SCHEMA}, target_partition int"

# Columns copied from a request to its confirmation.
CALLER_COLUMNS = ("payment_uid", "correlation_id")


def select_raw_if(condition: str, *extra_columns: str) -> tuple[str, ...]:
    """Return expressions that null the raw and extra columns unless ``condition`` holds."""
    columns = ("record_key", "record_value", "headers", *extra_columns)
    return tuple(f"if({condition}, {column}, NULL) AS {column}" for column in columns)


# Responses and invalid records may be quarantined, so they retain their raw record through
# correlation. Valid requests drop it.
MAY_BE_QUARANTINED = "is_response OR reason IS NOT NULL"
RAW_IF_NEEDED = select_raw_if(MAY_BE_QUARANTINED, "topic")


class FatalRecordError(RuntimeError):
    """Raised when strict correlation encounters an orphan response or a null value."""


def raise_on_fatal_records(fatal_records: DataFrame) -> None:
    """Raise ``FatalRecordError`` with the earliest record's ``cause`` and location, if any."""
    earliest = (
        fatal_records.select("topic", *REPLAY_ORDER, "cause")
        .orderBy(*REPLAY_ORDER)
        .first()
    )
    if earliest:
        location = f"{earliest.topic}, partition {earliest.partition_no}, offset {earliest.record_offset}"
        raise FatalRecordError(f"{earliest.cause} at {location}")


def prune_service_columns(decoded: DataFrame) -> DataFrame:
    """Drop or null out fields that the service does not need to store, forward or quarantine."""
    return assign(
        decoded.drop("booking_request_id"),
        record_key=f"if({MAY_BE_QUARANTINED}, record_key, NULL)",
        record_value=f"if({MAY_BE_QUARANTINED}, record_value, NULL)",
        payload="if(is_response, NULL, payload)",
    )


def build_booking_request_records(decoded: DataFrame) -> DataFrame:
    """Build a booking request record for each valid posting request."""
    requests = valid(decoded).filter("NOT is_response")
    return encode(messages.build_booking_requests(requests), BOOKING_REQUESTS)


def build_acknowledgement_records(decoded: DataFrame) -> DataFrame:
    """Build a success response record for each valid booking request."""
    return encode(messages.build_acknowledgements(valid(decoded)), BOOKING_RESPONSES)


def build_rekeyed_records(
    requests: DataFrame, num_partitions: int = TARGET_PARTITIONS
) -> DataFrame:
    """Rekey valid requests by booking id and hash that id to a ``target_partition``.

    The output is range-partitioned and sorted, so a hot key can span consecutive files while
    staying in replay order.
    """
    partition_expr = f"int(pmod(xxhash64(record_key), {num_partitions}))"
    records = encode(messages.rekey(valid(requests)), REKEYED_REQUESTS)
    with_partition = records.selectExpr(
        "*", f"{partition_expr} AS target_partition", f"{partition_expr} AS {PART}"
    )
    sort_columns = (PART, "record_key", "record_ts", *POSITION_COLUMNS)
    return with_partition.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def build_confirmation_records(
    correlated: DataFrame, *columns: str, clock: str = "record_ts"
) -> DataFrame:
    """Build a confirmation record for each matched response, preserving the response's headers.

    ``clock`` is the SQL expression for the event time, and ``columns`` are passed through.
    """
    return encode(
        messages.build_confirmations(correlated.filter(MATCHED), clock),
        CONFIRMATIONS,
        *columns,
    )


def get_orphan_records(correlated: DataFrame) -> DataFrame:
    """Return the raw records of responses with no pending request."""
    return correlated.filter(ORPHAN).select(*LOG_COLUMNS)


def is_mass_failure(
    failures: str, total: str, min_failures: int = 2, min_percent: int = 30
) -> str:
    """Return a SQL predicate that checks both the failure count and failure rate thresholds."""
    return f"({failures} >= {min_failures} AND {failures} * 100 >= {total} * {min_percent})"
