"""Dry runs that return each payment flow stage's output as typed rows, without publishing."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT
from bookend.operators import messages
from bookend.operators.codec import valid
from bookend.operators.correlate import get_matched_responses
from bookend.operators.service import CALLER_COLUMNS
from bookend.plans.inputs import read_decoded, read_events, read_requests
from bookend.sources.logs import POSITION_COLUMNS, DataSource
from bookend.topics import BOOKING_REQUESTS, BOOKING_RESPONSES, CONFIRMATIONS


def rekey(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each posting request's input key and the booking id that replaces it."""
    rekeyed_df = messages.rekey(valid(read_requests(spark, data)))
    return rekeyed_df.selectExpr(
        *POSITION_COLUMNS, f"{KEY_TEXT} AS in_key", "out_key"
    ).distinct()


def booking_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the booking request for each valid posting request."""
    bookings_df = messages.build_booking_requests(valid(read_requests(spark, data)))
    return bookings_df.select(
        *POSITION_COLUMNS, "out_key", *BOOKING_REQUESTS.columns
    ).distinct()


def acknowledge(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the acknowledgement response for each valid booking request."""
    responses_df = messages.build_acknowledgements(
        valid(read_decoded(spark, data, BOOKING_REQUESTS))
    )
    return responses_df.select(
        *POSITION_COLUMNS, "out_key", *BOOKING_RESPONSES.columns
    ).distinct()


def confirmations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the confirmation for each matched response."""
    matched_df = get_matched_responses(
        read_events(spark, data, *CALLER_COLUMNS, "status"), *CALLER_COLUMNS
    )
    return messages.build_confirmations(matched_df).select(
        *POSITION_COLUMNS, "out_key", *CONFIRMATIONS.columns
    )
