"""Streaming correlation with a timeout for pending requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import MINUTE_MS
from bookend.functions.sql import union_by_name
from bookend.operators.codec import get_rejected_records, valid
from bookend.operators.correlate import SINCE_PREVIOUS_MS, UNTIL_NEXT_MS, with_outcomes
from bookend.operators.periods import latest_timestamp_ms
from bookend.operators.service import MAY_BE_QUARANTINED, select_raw_if
from bookend.operators.traffic import REPLAY_ORDER, decode_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import LOG_COLUMNS, POSITION_COLUMNS
from bookend.sources.outputs import DEAD_LETTERS, ORPHANS
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay
from bookend.topics import INPUT_TOPICS

CLOSED = "closed_requests"


@dataclass
class ExpiringCorrelator(MicroBatchJob):
    """Closes each request as confirmed, superseded or, after ``timeout_ms``, expired.

    Timeouts use event time (``record_ts``), so batches must follow replay order. Any valid record
    advances event time, so a request expires even if its booking id never appears again. Only open
    requests are kept in state, and a response that arrives after the timeout is an orphan.
    """

    TOPICS = INPUT_TOPICS

    timeout_ms: int = 5 * MINUTE_MS

    def rows(self) -> DataFrame:
        columns = (
            "topic",
            "booking_id",
            *REPLAY_ORDER,
            "correlation_id",
            "status",
            "reason",
        )
        decoded = decode_traffic(*map(self.log, INPUT_TOPICS))
        return decoded.selectExpr(*columns, *select_raw_if(MAY_BE_QUARANTINED))

    def process(self, rows: DataFrame, batch: Batch) -> None:
        new_events = valid(rows).drop("reason")
        open_requests = self.carried("open_requests", new_events.schema)
        events = union_by_name(open_requests.read(before=batch.number), new_events)

        deadline_expr = f"unix_millis(record_ts) + {self.timeout_ms}"
        outcome_expr = f"""CASE
            WHEN is_response THEN if({SINCE_PREVIOUS_MS} > {self.timeout_ms}, 'orphan', outcome)
            WHEN {UNTIL_NEXT_MS} <= {self.timeout_ms} THEN outcome
            WHEN {deadline_expr} < {latest_timestamp_ms(new_events)} THEN 'expired'
            ELSE 'pending' END AS outcome"""
        correlated = with_outcomes(
            events, previous=["record_ts"], following=["record_ts", "status"]
        )
        outcomes = correlated.selectExpr("* EXCEPT (outcome, prev)", outcome_expr)
        outcomes = batch.cached(outcomes.filter("outcome <> 'matched'"))

        closed = outcomes.filter("NOT is_response AND outcome <> 'pending'").selectExpr(
            *POSITION_COLUMNS,
            "booking_id",
            "correlation_id",
            "outcome",
            "if(outcome = 'confirmed', next.status, NULL) AS status",
            f"if(outcome = 'expired', timestamp_millis({deadline_expr}), next.record_ts) AS closed_at",
        )
        orphans = outcomes.filter("outcome = 'orphan'").select(*LOG_COLUMNS)
        batch.append(
            {CLOSED: closed, ORPHANS: orphans, DEAD_LETTERS: get_rejected_records(rows)}
        )
        pending = outcomes.filter("outcome = 'pending'").select(*new_events.columns)
        batch.defer(open_requests.advance, pending, batch.number)


def expire_pending_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs as streams with a five-minute timeout, and return the closed requests."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        ExpiringCorrelator
    )
    return job.outputs.read(CLOSED)
