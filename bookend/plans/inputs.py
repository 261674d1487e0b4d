"""Shared readers that load and decode job inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import HOUR_MS
from bookend.functions.sql import union_by_name
from bookend.operators.codec import decode, valid
from bookend.operators.periods import latest_timestamp_ms
from bookend.operators.traffic import events, decode_requests, decode_responses
from bookend.sources.logs import DataSource, read_log
from bookend.topics import BOOKING_RESPONSES, POSTING_REQUESTS, Topic


def read_decoded(spark: SparkSession, data: DataSource, topic: Topic) -> DataFrame:
    """Read all rows of a topic with their typed fields and, if invalid, a rejection reason."""
    return decode(read_log(spark, data, topic), topic)


def read_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    return decode_requests(read_log(spark, data, POSTING_REQUESTS))


def read_responses(spark: SparkSession, data: DataSource) -> DataFrame:
    return decode_responses(read_log(spark, data, BOOKING_RESPONSES))


def read_traffic(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read all rows of both input topics, including invalid rows and duplicates."""
    return union_by_name(read_requests(spark, data), read_responses(spark, data))


def read_events(spark: SparkSession, data: DataSource, *columns: str) -> DataFrame:
    """Read valid, deduplicated requests and responses for correlation, with extra ``columns``."""
    return events(read_traffic(spark, data), *columns)


def get_latest_valid_ms(spark: SparkSession, data: DataSource, *topics: Topic) -> str:
    """Return the latest valid record's epoch milliseconds as a SQL literal (null if there is none).

    Jobs use this as their as-of time. Only the last hour of the logs is decoded, unless it contains
    no valid record.
    """
    log_end_ms = latest_timestamp_ms(read_log(spark, data, *topics))
    timestamps = union_by_name(
        *(valid(read_decoded(spark, data, t)).select("record_ts") for t in topics)
    )
    return latest_timestamp_ms(
        timestamps.filter(f"record_ts >= timestamp_millis({log_end_ms} - {HOUR_MS})"),
        timestamps,
    )
