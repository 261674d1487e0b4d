"""Helpers for building small test logs and data directories."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REQUESTS = "orchestrator.posting.request"
RESPONSES = "booking.posting.response"
BOOKINGS = "posting.booking.request"
CONFIRMATIONS = "posting.orchestrator.response"
CHANGELOG = "correlation-store-changelog"
LOG_TABLES = {
    REQUESTS: "posting_requests",
    RESPONSES: "booking_responses",
    BOOKINGS: "booking_inbox",
    CONFIRMATIONS: "confirmation_feed",
    CHANGELOG: "store_changelog",
}

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
START = 1_704_067_200_000

_TIMESTAMP_TYPE = pa.timestamp("ms", "UTC")
_HEADER_TYPE = pa.struct({"header_key": pa.string(), "header_value": pa.binary()})
_LOG_SCHEMA = pa.schema(
    {
        "record_offset": pa.int64(),
        "partition_no": pa.int32(),
        "topic": pa.string(),
        "record_ts": _TIMESTAMP_TYPE,
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "headers": pa.list_(_HEADER_TYPE),
    }
)
_SIDE_TABLES = {
    "pending_snapshot": {
        "booking_id": pa.string(),
        "event_time": pa.int64(),
        "payment_uid": pa.string(),
        "correlation_id": pa.string(),
        "payload": pa.string(),
        "stored_at": pa.int64(),
    },
    "offset_commits": {
        "consumer_group": pa.string(),
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "next_offset": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
    },
    "send_acks": {
        "acked_at": _TIMESTAMP_TYPE,
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "record_offset": pa.int64(),
        "record_ts": _TIMESTAMP_TYPE,
        "error_name": pa.string(),
    },
    "record_arrivals": {
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "record_offset": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
    },
}


def as_bytes(value):
    if isinstance(value, dict | list):
        value = json.dumps(value, separators=(",", ":"))
    return value.encode() if isinstance(value, str) else value


def log_row(topic, offset, ms, key, value, partition=0, headers=None):
    """Build a log row with timestamp ``START + ms``. Headers are (name, value) pairs."""
    if headers is not None:
        headers = [header and (header[0], as_bytes(header[1])) for header in headers]
    return {
        "record_offset": offset,
        "partition_no": partition,
        "topic": topic,
        "record_ts": START + ms,
        "record_key": as_bytes(key),
        "record_value": as_bytes(value),
        "headers": headers,
    }


def request(
    offset, ms, payment_uid, correlation_id, key="ignored", event_time=START, **kwargs
):
    body = {
        "eventTime": event_time,
        "paymentUID": payment_uid,
        "correlationId": correlation_id,
        "payload": "x",
    }
    return log_row(REQUESTS, offset, ms, key, body, **kwargs)


def response(offset, ms, key, status="SUCCESS", body_id=None, **kwargs):
    body = {"bookingRequestId": body_id or key, "status": status, "payload": "y"}
    return log_row(RESPONSES, offset, ms, key, body, **kwargs)


def log_table(rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _LOG_SCHEMA)


def write_data(data_dir: Path, rows=(), **side_tables) -> str:
    """Write all input tables as Parquet: log ``rows`` split by topic, side tables from tuples."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for topic, table_name in LOG_TABLES.items():
        arrow_table = log_table(r for r in rows if r["topic"] == topic)
        pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    for table_name, column_types in _SIDE_TABLES.items():
        records = [
            dict(zip(column_types, values))
            for values in side_tables.get(table_name, ())
        ]
        arrow_table = pa.Table.from_pylist(records, pa.schema(column_types))
        pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def deliver(input_dir: Path, *rows) -> None:
    """Split ``rows`` by topic and add one Parquet file to each topic's input directory."""
    for topic in {r["topic"] for r in rows}:
        topic_dir = input_dir / topic
        topic_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(topic_dir.iterdir()))
        arrow_table = log_table(r for r in rows if r["topic"] == topic)
        pq.write_table(arrow_table, topic_dir / f"part-{file_index}.parquet")


def frame(spark, schema: str, rows):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, values)) for values in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
