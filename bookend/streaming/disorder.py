"""Streaming correlation of out-of-order records."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.sql import assign, named_columns, union_by_name
from bookend.operators.codec import get_rejected_records, valid
from bookend.operators.positions import ALLOWED_DISORDER_MS, with_lateness
from bookend.plans.inputs import read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import PARTITION_COLUMNS, POSITION_COLUMNS
from bookend.sources.outputs import DEAD_LETTERS
from bookend.sources.tables import VersionedTable
from bookend.streaming.batches import Batch
from bookend.streaming.correlator import (
    EVENT_COLUMNS,
    OUTCOMES,
    Correlator,
    get_response_outcomes,
)
from bookend.streaming.replay import NUM_DELIVERIES, Replay, in_offset_order

LATE = "late"

_MILLIS = "unix_millis(record_ts)"
_MAX_TIMESTAMP_MS = 2**62
_SPANS_SCHEMA = "held_in bigint, from_ms bigint, to_ms bigint"


@dataclass
class DisorderedCorrelator(Correlator):
    """Restores replay order within ``allowed_ms`` and routes late records to a separate table.

    Each partition must arrive in offset order, but at any rate. A record is late if its partition
    has already seen a timestamp more than ``allowed_ms`` after the record's, so lateness does not
    depend on batch boundaries. On-time records are buffered until the watermark passes them. The
    watermark follows the slowest of all ``partitions`` across both topics. Spark's built-in
    watermark is unsuitable: it follows the fastest partition and would drop records from slow ones.

    If ``idle_ms`` is set, a partition that is idle, or lags the fastest by more than that, no longer
    blocks the watermark. Its records behind the watermark are then correlated as they arrive.
    """

    CLOSES_AT_END = True

    partitions: int = field(kw_only=True)
    allowed_ms: int = ALLOWED_DISORDER_MS
    idle_ms: int | None = None

    @property
    def _clocks(self) -> VersionedTable:
        """The maximum timestamp seen in each partition. The end marker's row has a null topic."""
        return self.carried(
            "clocks", "topic string, partition_no int, record_ts timestamp"
        )

    def rows(self) -> DataFrame:
        return self.with_end_marker(super().rows())

    def _advance_clocks(self, events: DataFrame, batch_number: int) -> int:
        """Save each partition's maximum timestamp and return the watermark in milliseconds."""
        max_timestamps = events.groupBy(*PARTITION_COLUMNS).agg(
            *named_columns(record_ts="max(record_ts)")
        )
        self._clocks.advance(max_timestamps, batch_number)
        partition_times = self._clocks.read(before=batch_number + 1).selectExpr(
            "topic", f"{_MILLIS} AS ms"
        )
        summary = partition_times.selectExpr(
            "count(topic)", "any(topic IS NULL)", "min(ms)", "max(ms)"
        )
        partitions_seen, stream_ended, slowest_ms, fastest_ms = summary.first()
        if stream_ended:
            return _MAX_TIMESTAMP_MS
        progress_ms = (
            slowest_ms
            if partitions_seen and partitions_seen >= self.partitions
            else -_MAX_TIMESTAMP_MS
        )
        if partitions_seen and self.idle_ms is not None:
            progress_ms = max(progress_ms, fastest_ms - self.idle_ms)
        return progress_ms - self.allowed_ms

    def _due(self, on_time: DataFrame, watermark_ms: int, batch: Batch) -> DataFrame:
        """Return new and buffered records older than the watermark, and buffer the other new ones.

        Buffered rows are written only once. A small index tracks the unprocessed time range of
        each buffered batch, so only batches with records ready to process are read.
        """
        buffer = self.appended("held_rows", on_time.schema)
        range_index = self.carried("held", _SPANS_SCHEMA)
        previous_ranges = range_index.read(before=batch.number)
        oldest_batch, ready_batches = previous_ranges.selectExpr(
            "min(held_in)",
            f"collect_list(held_in) FILTER (WHERE from_ms < {watermark_ms})",
        ).first()
        buffer.retire(before=batch.number if oldest_batch is None else oldest_batch)

        is_ready = f"{_MILLIS} < {watermark_ms}"
        to_buffer = on_time.filter(f"NOT {is_ready}")
        range_bounds = named_columns(from_ms=f"min({_MILLIS})", to_ms=f"max({_MILLIS})")
        new_ranges = to_buffer.groupBy("held_in").agg(*range_bounds)
        remaining_ranges = assign(
            previous_ranges, from_ms=f"greatest(from_ms, {watermark_ms})"
        ).filter("from_ms <= to_ms")
        batch.defer(buffer.write, to_buffer, batch.number)
        batch.defer(
            range_index.advance,
            union_by_name(remaining_ranges, new_ranges),
            batch.number,
        )
        buffered = (
            buffer.read_batches(ready_batches)
            .join(previous_ranges, "held_in")
            .filter(f"{_MILLIS} >= from_ms")
        )
        return union_by_name(buffered, on_time).filter(is_ready).select(*EVENT_COLUMNS)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        new_events = valid(rows).select("topic", *EVENT_COLUMNS)
        # A saved maximum timestamp has a null offset, so it sorts first in its partition.
        events = union_by_name(new_events, self._clocks.read(before=batch.number))
        watermark_ms = self._advance_clocks(events, batch.number)
        events_with_lateness = batch.cached(
            with_lateness(events).filter("record_offset IS NOT NULL")
        )
        late = events_with_lateness.filter(f"lateness_ms > {self.allowed_ms}")
        on_time = events_with_lateness.filter(
            f"lateness_ms <= {self.allowed_ms}"
        ).selectExpr(*EVENT_COLUMNS, f"bigint({batch.number}) AS held_in")

        correlated = self.settle(self._due(on_time, watermark_ms, batch), batch)
        batch.defer(self.remember, correlated, batch.number)
        outcomes = get_response_outcomes(
            union_by_name(correlated, late.selectExpr("*", "'late' AS outcome"))
        )
        batch.append(
            {OUTCOMES: outcomes, LATE: late, DEAD_LETTERS: get_rejected_records(rows)}
        )


def correlate_disordered_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs as they arrived, allowing records to be up to ten minutes out of order.

    Returns each response with its final outcome: ``matched``, ``orphan`` or ``late``.
    """
    num_partitions = (
        valid(read_traffic(spark, data_dir))
        .select(*PARTITION_COLUMNS)
        .distinct()
        .count()
    )
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(
        DisorderedCorrelator, in_offset_order, partitions=num_partitions
    )
    outcomes = job.outputs.read(OUTCOMES)
    return outcomes.select(
        *POSITION_COLUMNS, "booking_id", "status", "outcome", "correlation_id"
    )
