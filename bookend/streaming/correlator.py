"""Streaming correlation, with pending requests persisted between micro-batches.

Each micro-batch uses the same correlation operator as a batch run, seeded with the state entries
for its booking ids. Only hot keys are split into slices. A per-key stateful function would instead
send all rows of a hot key through a single task, and every key through Python.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookend.operators.codec import get_rejected_records, valid
from bookend.operators.correlate import (
    IS_STATE_ENTRY,
    LIVE_ORDERING,
    REPLAY_ORDERING,
    prepend_pending_state,
    with_outcomes,
)
from bookend.operators.positions import with_arrival_times
from bookend.operators.sequence import find_hot_keys
from bookend.operators.service import CALLER_COLUMNS, select_raw_if
from bookend.operators.traffic import REPLAY_ORDER, decode_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import (
    ARRIVALS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    read_arrivals,
    read_log,
    table_name,
)
from bookend.sources.outputs import DEAD_LETTERS
from bookend.sources.pending import PendingStore
from bookend.sources.scratch import fits_one_task, keep_as_table
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob
from bookend.streaming.replay import (
    NUM_DELIVERIES,
    Replay,
    split_by_arrival_order,
    in_even_shares,
)
from bookend.topics import INPUT_TOPICS, POSTING_REQUESTS

OUTCOMES = "outcomes"
EVENT_COLUMNS = ("booking_id", *REPLAY_ORDER, *POSTING_REQUESTS.columns, "status")


def get_response_outcomes(correlated: DataFrame) -> DataFrame:
    """Return each response's outcome and, if matched, its caller and the source of the match."""
    return correlated.filter("is_response").selectExpr(
        *POSITION_COLUMNS,
        "record_ts",
        "booking_id",
        "status",
        "outcome",
        "if(outcome = 'matched', coalesce(prev.origin, 'log'), 'none') AS matched_from",
        *(f"prev.{column}" for column in CALLER_COLUMNS),
    )


class Correlator(MicroBatchJob):
    """Appends the outcome of every response to a table, and quarantines invalid records.

    Batches are processed in arrival order, and records within a batch in replay order. If the
    batches also follow replay order, the outcomes match those of a batch run.
    """

    TOPICS = INPUT_TOPICS
    ORDERING = REPLAY_ORDERING

    @cached_property
    def store(self) -> PendingStore:
        """The state store of pending requests, readable whether or not the job is running."""
        return PendingStore(self.state / "pending")

    def rows(self) -> DataFrame:
        columns = (
            "topic",
            *EVENT_COLUMNS,
            "reason",
            *select_raw_if("reason IS NOT NULL"),
        )
        return decode_traffic(*map(self.log, INPUT_TOPICS)).selectExpr(*columns)

    def events(self, records: DataFrame) -> DataFrame:
        """Select the columns needed for correlation from a batch's valid records."""
        return valid(records).select(*EVENT_COLUMNS)

    def settle(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Correlate events and return response outcomes, pending requests and loaded state entries.

        A large batch with at least as many rows as the store skips the key lookup. It loads all
        entries in full, including ``stored_at``, so the result contains the complete next state.
        """
        if not fits_one_task(events) and self._outnumbers_store(events, batch.number):
            entries = self.store.read(before=batch.number)
        else:
            matching_entries = self.store.read(before=batch.number, keys=events)
            entries = matching_entries.select("booking_id", *CALLER_COLUMNS, "origin")
        seeded = prepend_pending_state(events, entries)
        hot_keys = find_hot_keys(events, self.ORDERING)
        correlated = with_outcomes(
            seeded, (*CALLER_COLUMNS, "origin"), ordering=self.ORDERING, busy=hot_keys
        )
        return batch.cached(
            correlated.filter(f"is_response OR outcome = 'pending' OR {IS_STATE_ENTRY}")
        )

    def _outnumbers_store(self, events: DataFrame, batch_number: int) -> bool:
        return events.count() >= self.store.versions(before=batch_number).count()

    def remember(self, correlated: DataFrame, batch_number: int) -> None:
        """Replace the state entries loaded by the batch with the requests still pending."""
        if "stored_at" in correlated.columns:
            is_null_key_request = "NOT is_response AND booking_id IS NULL"
            self.store.keep_only(
                batch_number,
                correlated.filter(f"outcome = 'pending' OR {is_null_key_request}"),
            )
        else:
            loaded_entries = correlated.filter(IS_STATE_ENTRY)
            self.store.apply(
                batch_number,
                requests=correlated.filter("outcome = 'pending'"),
                removed=loaded_entries,
            )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        correlated = self.settle(self.events(rows), batch)
        batch.defer(self.remember, correlated, batch.number)
        batch.append(
            {
                OUTCOMES: get_response_outcomes(correlated),
                DEAD_LETTERS: get_rejected_records(rows),
            }
        )


@dataclass
class LiveOrderCorrelator(Correlator):
    """Correlates records in arrival order, ignoring their own timestamps.

    Within a micro-batch, records are ordered by broker append time if ``arrivals`` is given.
    Otherwise, and to break ties, they are ordered with requests first, then by partition and offset.
    """

    ORDERING = LIVE_ORDERING

    arrivals: DataFrame | None = None

    def events(self, records: DataFrame) -> DataFrame:
        events = valid(records).select("topic", *EVENT_COLUMNS)
        if self.arrivals is None:
            return events.selectExpr("*", "timestamp(NULL) AS arrived_at")
        min_offset, max_offset = records.selectExpr(
            "min(record_offset)", "max(record_offset)"
        ).first()
        arrivals_in_range = self.arrivals.filter(
            self.arrivals["record_offset"].between(min_offset, max_offset)
        )
        return with_arrival_times(events, arrivals_in_range)

    def settle(self, events: DataFrame, batch: Batch) -> DataFrame:
        return super().settle(
            events if self.arrivals is None else batch.cached(events), batch
        )


def correlate_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs as streams in replay order, and return the outcome of every response."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(Correlator)
    return job.outputs.read(OUTCOMES).drop("matched_from")


def correlate_live_order_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs in arrival order for minimal latency, and return each response's outcome.

    A response that arrives before its request is an orphan, regardless of record timestamps.
    Arrival order comes from the broker append times in ``record_arrivals``. If that table is
    missing, the logs are assumed to advance evenly.
    """
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    if (replay.data / table_name(ARRIVALS)).exists():
        append_times = read_arrivals(spark, data_dir)
        record_ids = read_log(spark, data_dir, *INPUT_TOPICS).select(*RECORD_ID_COLUMNS)
        arrivals = keep_as_table(with_arrival_times(record_ids, append_times))
        job = replay.through(
            LiveOrderCorrelator, split_by_arrival_order(arrivals), arrivals=arrivals
        )
    else:
        job = replay.through(LiveOrderCorrelator, in_even_shares)
    return job.outputs.read(OUTCOMES).drop("matched_from")


def pending_requests_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs as streams, stop, and return the pending requests in the state store."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(Correlator)
    return job.store.read().select("booking_id", *CALLER_COLUMNS, "stored_at")
