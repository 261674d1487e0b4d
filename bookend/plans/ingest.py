"""Ingest raw topics into typed tables and route undecodable records to the dead-letter table."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import union_by_name
from bookend.operators.codec import decode, get_rejected_records, valid
from bookend.operators.service import (
    REKEYED_SCHEMA,
    TARGET_PARTITIONS,
    select_raw_if,
    build_rekeyed_records,
)
from bookend.plans.inputs import read_decoded, read_requests, read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import POSITION_COLUMNS, RECORD_ID_COLUMNS, DataSource
from bookend.sources.outputs import DEAD_LETTERS, Outputs
from bookend.sources.scratch import keep
from bookend.sources.tables import VersionedTable
from bookend.topics import BOOKING_RESPONSES, POSTING_REQUESTS, REKEYED_REQUESTS, Topic


def _ingest(
    decoded: DataFrame, topic: Topic, key_column: str, outputs: Outputs
) -> DataFrame:
    typed_columns = (*POSITION_COLUMNS, "record_ts", key_column, *topic.columns)
    keyed = decoded.selectExpr("*", f"{KEY_TEXT} AS {key_column}")
    records = keyed.selectExpr(
        *typed_columns, "reason", *select_raw_if("reason IS NOT NULL", "topic")
    )
    records = keep(records.distinct())
    outputs.add_records(
        {
            topic.table: valid(records).select(*typed_columns),
            DEAD_LETTERS: get_rejected_records(records),
        }
    )
    return outputs.read(topic.table)


def ingest_requests(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Load posting requests into a typed table, one row per valid record, and return the table.

    Invalid records go to the dead-letter table. Previously loaded records are skipped.
    """
    decoded = read_decoded(spark, data, POSTING_REQUESTS)
    return _ingest(decoded, POSTING_REQUESTS, "key_text", Outputs(spark, output_dir))


def ingest_responses(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Load booking responses into a typed table, one row per valid record, and return the table.

    The record key is used as ``booking_id``, even if the body has a different booking id.
    Invalid records go to the dead-letter table. Previously loaded records are skipped.
    """
    decoded = read_decoded(spark, data, BOOKING_RESPONSES)
    return _ingest(decoded, BOOKING_RESPONSES, "booking_id", Outputs(spark, output_dir))


def dead_letters(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store the undecodable records of both input topics as raw bytes and return them.

    Each has a rejection reason: ``empty``, ``malformed`` or ``bad_field``.
    """
    outputs = Outputs(spark, output_dir)
    outputs.add_records(
        {DEAD_LETTERS: get_rejected_records(read_traffic(spark, data)).distinct()}
    )
    return outputs.read(DEAD_LETTERS).selectExpr(
        *RECORD_ID_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS key_text",
        "lower(hex(record_value)) AS value_hex",
        "reason",
    )


def repartition_requests(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    partitions: int = TARGET_PARTITIONS,
) -> DataFrame:
    """Store requests rekeyed and hash-partitioned by booking id, and return the stored records.

    The target partition depends only on the id, and each id's records are in replay order. If there
    are new requests, they are merged with the stored ones and written as a new table version.
    """
    requests = valid(read_requests(spark, data))
    table = VersionedTable(
        Outputs(spark, output_dir).folder / REKEYED_REQUESTS.name, REKEYED_SCHEMA
    )
    stored = table.read()
    if not (
        table.batches()
        and requests.join(stored, list(POSITION_COLUMNS), "anti").isEmpty()
    ):
        required_columns = (
            *POSITION_COLUMNS,
            "record_ts",
            "headers",
            "reason",
            *REKEYED_REQUESTS.columns,
        )
        merged = (
            union_by_name(requests, decode(stored, REKEYED_REQUESTS))
            .select(*required_columns)
            .distinct()
        )
        stored = table.replace(build_rekeyed_records(merged, partitions))
    return decode(stored, REKEYED_REQUESTS).selectExpr(
        *POSITION_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS booking_id",
        "target_partition",
        *REKEYED_REQUESTS.columns,
    )
