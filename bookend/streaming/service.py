"""Streaming implementation of the end-to-end correlation service."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT, TRACE
from bookend.functions.sql import union_by_name
from bookend.operators.codec import get_rejected_records, valid
from bookend.operators.correlate import MATCHED, ORPHAN
from bookend.operators.service import (
    CALLER_COLUMNS,
    RAW_IF_NEEDED,
    build_confirmation_records,
    build_booking_request_records,
    get_orphan_records,
    raise_on_fatal_records,
    prune_service_columns,
)
from bookend.operators.taps import build_tap_records
from bookend.operators.traffic import decode_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import HEADERS_TYPE, POSITION_COLUMNS, read_snapshot
from bookend.sources.outputs import DEAD_LETTERS, ORPHANS, TAPS
from bookend.streaming.batches import Batch
from bookend.streaming.correlator import (
    EVENT_COLUMNS,
    OUTCOMES,
    Correlator,
    get_response_outcomes,
)
from bookend.streaming.replay import NUM_DELIVERIES, Replay
from bookend.topics import BOOKING_REQUESTS, CONFIRMATIONS, OUTPUT_TOPICS


@dataclass
class CorrelationService(Correlator):
    """Forwards each posting request and confirms each matching response, exactly once.

    Each output topic has its own directory, alongside the outcomes, orphans and dead letters. A
    ``snapshot`` of pending requests is loaded on the first start only, and is not forwarded again.
    With ``taps``, all keys and values are recorded for audit. With ``strict``, an orphan or a null
    value fails the query before any output of its batch is published. Set ``clock`` to ``now()``
    to timestamp confirmations with processing time instead of the response's event time.
    """

    snapshot: DataFrame | None = None
    taps: bool = False
    strict: bool = False
    clock: str = "record_ts"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.snapshot is not None:
            self.store.start_from_snapshot(self.snapshot)

    def rows(self) -> DataFrame:
        decoded = decode_traffic(*map(self.log, self.TOPICS))
        return decoded if self.taps else prune_service_columns(decoded)

    def events(self, records: DataFrame) -> DataFrame:
        return valid(records).selectExpr(*EVENT_COLUMNS, *RAW_IF_NEEDED)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        correlated = self.settle(self.events(rows), batch)
        if self.strict:
            orphans = correlated.filter(ORPHAN).selectExpr("*", "'orphan' AS cause")
            null_values = get_rejected_records(rows).filter("record_value IS NULL")
            raise_on_fatal_records(
                union_by_name(
                    orphans, null_values.selectExpr("*", "'null_value' AS cause")
                )
            )
        if self.taps:
            batch.append(
                {TAPS: build_tap_records(valid(rows), correlated.filter(MATCHED))}
            )

        # Save state before publishing booking requests, so no response can precede its stored request.
        save_state = partial(self.remember, correlated, batch.number)
        requests_table = self.outputs.table(BOOKING_REQUESTS.name)
        batch.defer(
            requests_table.write,
            build_booking_request_records(rows),
            batch.number,
            save_state,
        )
        batch.append(
            {
                CONFIRMATIONS.name: build_confirmation_records(
                    correlated, clock=self.clock
                ),
                OUTCOMES: get_response_outcomes(correlated),
                ORPHANS: get_orphan_records(correlated),
                DEAD_LETTERS: get_rejected_records(rows),
            }
        )


class ConfirmationPublisher(Correlator):
    """Publishes only confirmations, without headers, for monitors that need no other output."""

    def process(self, rows: DataFrame, batch: Batch) -> None:
        correlated = self.settle(self.events(rows), batch)
        batch.defer(self.remember, correlated, batch.number)
        with_null_headers = correlated.selectExpr(
            "*", f"cast(NULL AS {HEADERS_TYPE}) AS headers"
        )
        batch.append(
            {CONFIRMATIONS.name: build_confirmation_records(with_null_headers)}
        )


def correlation_service_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream the logs through the correlation service and return all published records."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        CorrelationService
    )
    return union_by_name(
        *(job.outputs.read(topic.name) for topic in OUTPUT_TOPICS)
    ).selectExpr(
        "topic AS out_topic",
        *POSITION_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS out_key",
        "string(record_value) AS out_value",
        f"{TRACE} AS trace",
    )


def resume_from_snapshot_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Start the service from a pending-request snapshot and return each response's match source.

    ``matched_from`` is ``snapshot`` for a request restored from the snapshot, ``log`` for a later
    one, and ``none`` for an orphan.
    """
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(CorrelationService, snapshot=read_snapshot(spark, data_dir))
    outcomes = job.outputs.read(OUTCOMES)
    return outcomes.select(
        *POSITION_COLUMNS, "booking_id", "status", "matched_from", *CALLER_COLUMNS
    )
