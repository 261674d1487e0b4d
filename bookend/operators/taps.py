"""Audit taps that record the service's traffic at four points."""

from pyspark.sql import DataFrame

from bookend.functions.bodies import to_service_json
from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import quoted, union_by_name
from bookend.operators import messages
from bookend.sources.logs import POSITION_COLUMNS
from bookend.topics import (
    BOOKING_REQUESTS,
    BOOKING_RESPONSES,
    CONFIRMATIONS,
    POSTING_REQUESTS,
    Topic,
)


def _select_tap(name: str, df: DataFrame, key_expr: str, topic: Topic) -> DataFrame:
    value_expr = f"{to_service_json(topic)} AS tap_value"
    return df.selectExpr(
        f"{quoted(name)} AS tap",
        *POSITION_COLUMNS,
        f"{key_expr} AS tap_key",
        value_expr,
    )


def build_tap_records(records: DataFrame, matched_responses: DataFrame) -> DataFrame:
    """Return the keys and values at the source and sink of the request and response branches.

    ``records`` is valid traffic with all fields, and ``matched_responses`` is derived from it.
    """
    requests = records.filter("NOT is_response")
    responses = records.filter("is_response")
    # Tap names match those that operators see in the service's logs.
    return union_by_name(
        _select_tap("peek-request-source", requests, KEY_TEXT, POSTING_REQUESTS),
        _select_tap(
            "peek-request-sink",
            messages.build_booking_requests(requests),
            "out_key",
            BOOKING_REQUESTS,
        ),
        _select_tap("peek-response-source", responses, KEY_TEXT, BOOKING_RESPONSES),
        _select_tap(
            "peek-response-sink",
            messages.build_confirmations(matched_responses),
            "out_key",
            CONFIRMATIONS,
        ),
    )
