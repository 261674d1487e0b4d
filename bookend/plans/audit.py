"""Audit tables for the records the service consumed, processed and produced."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import millis_between
from bookend.functions.records import KEY_TEXT, TYPE_HEADER, decode_utf8, drop_header
from bookend.functions.sql import assign, named_columns
from bookend.operators.codec import valid
from bookend.operators.correlate import get_matched_responses
from bookend.operators.positions import count_records
from bookend.operators.service import CALLER_COLUMNS
from bookend.operators.taps import build_tap_records
from bookend.operators.traffic import decode_traffic
from bookend.plans.inputs import read_events, read_requests, read_responses
from bookend.sources.folders import Location
from bookend.sources.logs import (
    LOG_COLUMNS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_acks,
    read_log,
    table_name,
)
from bookend.sources.outputs import CONSUMED, TAPS, Outputs
from bookend.sources.scratch import keep
from bookend.topics import (
    BOOKING_RESPONSES,
    INPUT_TOPICS,
    OUTPUT_TOPICS,
    POSTING_REQUESTS,
)

_HEADER_COUNT = "coalesce(array_size(headers), 0)"


def audit_taps(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Record each key and value at the source and the sink of the service's two branches."""
    fields = dict.fromkeys(POSTING_REQUESTS.columns + BOOKING_RESPONSES.columns)
    events = keep(read_events(spark, data, "record_key", *fields))
    table = Outputs(spark, output_dir).table(TAPS)
    table.add_missing(
        build_tap_records(events, get_matched_responses(events, *CALLER_COLUMNS)),
        ("tap", *POSITION_COLUMNS),
    )
    return table.read()


def audit_consumed(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store a raw copy of every delivered row and return a summary of each stored record.

    Duplicate deliveries are preserved. Reruns append only new deliveries.
    """
    table = Outputs(spark, output_dir).table(CONSUMED)
    table.add_missing(read_log(spark, data, *INPUT_TOPICS))
    summary_exprs = {
        "key_text": KEY_TEXT,
        "value_bytes": "bigint(length(record_value))",
        "value_sha256": "sha2(record_value, 256)",
        "header_count": _HEADER_COUNT,
    }
    delivery_counts = (
        table.read()
        .groupBy(*RECORD_ID_COLUMNS, "record_ts", *named_columns(**summary_exprs))
        .count()
    )
    return delivery_counts.selectExpr(
        *RECORD_ID_COLUMNS, "record_ts", "count AS deliveries", *summary_exprs
    )


def audit_offsets(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store the offset to commit for each input partition once it is fully consumed."""
    offset_ranges = count_records(
        read_log(spark, data, *INPUT_TOPICS),
        PARTITION_COLUMNS,
        first_offset=("min", "record_offset"),
        newest=("max", "struct(record_offset, record_ts)"),
    )
    commit_offsets = offset_ranges.selectExpr(
        *PARTITION_COLUMNS,
        "first_offset",
        "newest.record_offset + 1 AS next_offset",
        "records",
        "newest.record_ts AS last_record_ts",
    )
    return Outputs(spark, output_dir).replace("positions", commit_offsets)


def audit_produced(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store every produced record with its broker acknowledgements, if any."""
    log = read_log(spark, data, *OUTPUT_TOPICS)
    produced = log.selectExpr(
        *RECORD_ID_COLUMNS, "record_ts", f"{KEY_TEXT} AS key_text"
    ).distinct()
    ack_stats = (
        read_acks(spark, data)
        .filter("error_name IS NULL")
        .groupBy(*RECORD_ID_COLUMNS)
        .agg(
            *named_columns(
                acks="count(DISTINCT acked_at)", first_acked_at="min(acked_at)"
            )
        )
    )
    audit_records = assign(
        produced.join(ack_stats, list(RECORD_ID_COLUMNS), "left"),
        acks="coalesce(acks, 0)",
        ack_delay_ms=millis_between("record_ts", "first_acked_at"),
    )
    return Outputs(spark, output_dir).replace("audit_produced", audit_records)


def strip_type_header(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store input records without the producer's class-name header and return their headers.

    Everything else is preserved, including the order and duplicates of the other headers.
    """
    stripped = assign(
        read_log(spark, data, *INPUT_TOPICS),
        headers=drop_header(TYPE_HEADER),
        removed=f"coalesce(array_size(headers) - array_size({drop_header(TYPE_HEADER)}), 0)",
    )
    outputs = Outputs(spark, output_dir)
    outputs.add_records({"stripped": stripped.distinct()})
    decoded_header = (
        f"struct(entry.header_key, {decode_utf8('entry.header_value')} AS header_value)"
    )
    headers_expr = f"transform(headers, entry -> if(entry IS NULL, NULL, {decoded_header})) AS headers"
    return outputs.read("stripped").selectExpr(
        *RECORD_ID_COLUMNS, headers_expr, "removed"
    )


def audit_sample(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    share: float = 0.05,
) -> DataFrame:
    """Store a deterministic sample of bookings with their full histories and return its records.

    Sampling hashes only the booking id, so correlating the sample gives the same outcomes as a
    full run. The output folder can be used as the data folder for other jobs.
    """
    is_sampled = f"shiftrightunsigned(xxhash64(booking_id), 32) < {int(share * 2**32)}"

    def sample_records(decoded: DataFrame) -> DataFrame:
        sampled = decoded.filter(f"booking_id IS NOT NULL AND {is_sampled}")
        return sampled.select(*LOG_COLUMNS).distinct()

    samples_by_table = {
        table_name(POSTING_REQUESTS.table): sample_records(read_requests(spark, data)),
        table_name(BOOKING_RESPONSES.table): sample_records(
            read_responses(spark, data)
        ),
    }
    outputs = Outputs(spark, output_dir)
    outputs.add_records(samples_by_table)
    return valid(decode_traffic(*map(outputs.read, samples_by_table))).select(
        *RECORD_ID_COLUMNS, "record_ts", "booking_id"
    )
