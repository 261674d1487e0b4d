"""Downstream jobs that acknowledge the service's booking requests and consume its confirmations."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import assign, union_by_name
from bookend.operators.codec import decode, get_rejected_records, valid
from bookend.operators.sequence import get_last_row_per_key
from bookend.operators.service import build_acknowledgement_records
from bookend.sources.folders import Location
from bookend.sources.logs import POSITION_COLUMNS
from bookend.sources.outputs import DEAD_LETTERS
from bookend.sources.tables import KeyedTable
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay, in_any_order
from bookend.topics import BOOKING_REQUESTS, BOOKING_RESPONSES, CONFIRMATIONS

CONFIRMATIONS_TABLE = "confirmations"
STATUS_SCHEMA = (
    "payment_uid string, status string, correlation_id string, event_time bigint, "
    "confirmed_at timestamp, partition_no int, record_offset bigint"
)


def _keep_raw_if_rejected(decoded: DataFrame, *columns: str) -> DataFrame:
    """Null out the raw ``columns`` in valid rows, keeping them only for dead-letter records."""
    return assign(
        decoded, **{column: f"if(reason IS NULL, NULL, {column})" for column in columns}
    )


class Acknowledger(MicroBatchJob):
    """Publishes one successful response for each valid booking request, in any order."""

    TOPICS = (BOOKING_REQUESTS,)

    def rows(self) -> DataFrame:
        decoded = decode(self.log(BOOKING_REQUESTS), BOOKING_REQUESTS).drop("payload")
        return _keep_raw_if_rejected(decoded, "record_key", "record_value")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        responses = build_acknowledgement_records(rows)
        batch.append(
            {
                BOOKING_RESPONSES.name: responses,
                DEAD_LETTERS: get_rejected_records(rows),
            }
        )


class ConfirmationLander(MicroBatchJob):
    """Appends every delivered confirmation to a typed table, without deduplication."""

    TOPICS = (CONFIRMATIONS,)
    DROPS_REPEATS = False

    def rows(self) -> DataFrame:
        decoded = decode(self.log(CONFIRMATIONS), CONFIRMATIONS)
        return _keep_raw_if_rejected(decoded, "record_value", "headers")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        key_expr = f"{KEY_TEXT} AS payment_uid"
        confirmations = valid(rows).selectExpr(
            *POSITION_COLUMNS, "record_ts", key_expr, *CONFIRMATIONS.columns
        )
        batch.append(
            {
                CONFIRMATIONS_TABLE: confirmations,
                DEAD_LETTERS: get_rejected_records(rows),
            }
        )


class PaymentStatusKeeper(MicroBatchJob):
    """Upserts the latest confirmation for each payment, regardless of arrival order or duplicates.

    Confirmations are ordered by record timestamp, then partition and offset. Those with a null key
    are quarantined.
    """

    TOPICS = (CONFIRMATIONS,)
    DROPS_REPEATS = False

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.outputs.folder / "payment_status", STATUS_SCHEMA, ["payment_uid"]
        )

    def rows(self) -> DataFrame:
        decoded = decode(self.log(CONFIRMATIONS), CONFIRMATIONS)
        return assign(
            decoded, reason="coalesce(reason, if(record_key IS NULL, 'null_key', NULL))"
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        updates = valid(rows).selectExpr(
            f"{KEY_TEXT} AS payment_uid",
            "status",
            "correlation_id",
            "event_time",
            "record_ts AS confirmed_at",
            *POSITION_COLUMNS,
        )
        candidates = union_by_name(
            updates, self.table.read(before=batch.number, keys=updates)
        )
        latest = get_last_row_per_key(
            candidates, ["payment_uid"], ("confirmed_at", *POSITION_COLUMNS)
        )
        batch.defer(self.table.merge, batch.number, latest)
        batch.append({DEAD_LETTERS: get_rejected_records(rows).distinct()})


def acknowledge_bookings_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream the received booking requests, acknowledge each, and return the responses."""
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(Acknowledger, in_any_order)
    return job.outputs.read(BOOKING_RESPONSES.name).selectExpr(
        *POSITION_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS out_key",
        "string(record_value) AS out_value",
    )


def land_confirmations_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream the confirmations into a typed table, including duplicates, and return the table."""
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(ConfirmationLander, in_any_order)
    return job.outputs.read(CONFIRMATIONS_TABLE)


def upsert_payment_status_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Upsert streamed confirmations into the payment status table and return the table."""
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(PaymentStatusKeeper, in_any_order)
    return job.table.read()
