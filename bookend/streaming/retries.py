"""Deduplicate retried payment requests and detect retry storms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import HOUR_MS, MINUTE_MS, millis_between, period_number
from bookend.functions.sql import assign, named_columns, union_by_name
from bookend.operators.codec import get_rejected_records, valid
from bookend.operators.correlate import REPLAY_ORDERING, SINCE_PREVIOUS_MS
from bookend.operators.lookup import salted_lookup
from bookend.operators.periods import latest_timestamp_ms
from bookend.operators.sequence import with_adjacent_rows
from bookend.operators.traffic import REPLAY_ORDER, decode_requests
from bookend.sources.folders import Location
from bookend.sources.logs import LOG_COLUMNS, POSITION_COLUMNS, RECORD_ID_COLUMNS
from bookend.sources.outputs import DEAD_LETTERS
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay
from bookend.topics import POSTING_REQUESTS

DUPLICATES = "duplicates"
BURSTS = "bursts"
_DEDUP_KEY = ("booking_id", "correlation_id")
_BURST_KEY = ("booking_id", "started_at")


@dataclass
class RequestDeduplicator(MicroBatchJob):
    """Deduplicates posting requests by booking ID and correlation ID.

    A request is a duplicate if the same IDs were sent at most ``window_ms`` earlier, even by
    another duplicate. Requests without a correlation ID are never duplicates. Batches must arrive
    in replay order. Deduplicated records are written to the topic's directory, so the service can
    read this job's output as its input.
    """

    TOPICS = (POSTING_REQUESTS,)

    window_ms: int = HOUR_MS

    def rows(self) -> DataFrame:
        requests = decode_requests(self.log(POSTING_REQUESTS))
        return requests.select(*LOG_COLUMNS, *_DEDUP_KEY, "is_response", "reason")

    def process(self, rows: DataFrame, batch: Batch) -> None:
        valid_requests = valid(rows).drop("reason")
        state_columns = (*_DEDUP_KEY, *REPLAY_ORDER)
        state_table = self.carried(
            "recent", valid_requests.select(*state_columns).schema
        )
        with_neighbors = with_adjacent_rows(
            union_by_name(valid_requests, state_table.read(before=batch.number)),
            REPLAY_ORDERING.per(*_DEDUP_KEY),
            previous=["record_ts"],
            following=["record_ts"],
        )
        with_neighbors = batch.cached(with_neighbors)

        is_duplicate = f"(correlation_id <> '' AND {SINCE_PREVIOUS_MS} <= {self.window_ms}) IS TRUE"
        new_requests = with_neighbors.filter("topic IS NOT NULL")
        columns = (*LOG_COLUMNS, *_DEDUP_KEY)
        batch.append(
            {
                POSTING_REQUESTS.name: new_requests.filter(
                    f"NOT ({is_duplicate})"
                ).select(*columns),
                DUPLICATES: new_requests.filter(is_duplicate).select(*columns),
                DEAD_LETTERS: get_rejected_records(rows),
            }
        )
        cutoff_ts = f"timestamp_millis({latest_timestamp_ms(with_neighbors)} - {self.window_ms})"
        next_state = with_neighbors.filter(
            f"next IS NULL AND correlation_id <> '' AND record_ts >= {cutoff_ts}"
        )
        batch.defer(
            state_table.advance, next_state.select(*state_columns), batch.number
        )


@dataclass
class BurstDetector(MicroBatchJob):
    """Sessionizes each booking's requests into bursts, and emits each burst once it closes.

    Consecutive requests in a burst are at most ``gap_ms`` apart. Batches must arrive in replay
    order. A hot booking may form one unbounded burst with a correlation ID per request, so an open
    burst is stored as a single summary row and its correlation IDs are appended to a table that is
    read when it closes. Requests are pre-aggregated into time buckets of ``gap_ms``, since requests
    in the same bucket always belong to the same burst.
    """

    TOPICS = (POSTING_REQUESTS,)
    CLOSES_AT_END = True

    gap_ms: int = 5 * MINUTE_MS
    least_requests: int = 3

    def rows(self) -> DataFrame:
        requests = valid(decode_requests(self.log(POSTING_REQUESTS)))
        return self.with_end_marker(
            requests.select(*RECORD_ID_COLUMNS, "record_ts", *_DEDUP_KEY)
        )

    def _bursts_of_slots(self, partial_aggregates: DataFrame) -> DataFrame:
        """Return each booking's time buckets with their burst's start, end and request count."""
        booking_window = "OVER (PARTITION BY booking_id ORDER BY slot)"
        burst_window = "OVER (PARTITION BY booking_id, started_at)"
        gap = millis_between(f"lag(last_ts) {booking_window}", "first_ts")
        time_bounds = named_columns(first_ts="min(first_ts)", last_ts="max(last_ts)")
        return (
            partial_aggregates.groupBy("booking_id", "slot")
            .agg(*time_bounds, *named_columns(sent="sum(sent)", since="min(since)"))
            .selectExpr("*", f"if({gap} <= {self.gap_ms}, NULL, first_ts) AS opens_at")
            .selectExpr("*", f"max(opens_at) {booking_window} AS started_at")
            .selectExpr(
                "booking_id",
                "slot",
                "started_at",
                f"max(last_ts) {burst_window} AS ended_at",
                f"sum(sent) {burst_window} AS requests",
                f"min(since) {burst_window} AS since",
            )
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        new_requests = rows.filter("booking_id IS NOT NULL").selectExpr(
            *_DEDUP_KEY,
            f"{period_number('record_ts', self.gap_ms)} AS slot",
            "record_ts AS first_ts",
            "record_ts AS last_ts",
            "1L AS sent",
            f"bigint({batch.number}) AS since",
        )
        state_table = self.carried(
            "open_bursts", new_requests.drop("correlation_id").schema
        )
        previous_state = state_table.read(before=batch.number)

        is_open = f"(unix_millis(ended_at) + {self.gap_ms} < {latest_timestamp_ms(rows)}) IS NOT TRUE"
        buckets = assign(
            self._bursts_of_slots(union_by_name(previous_state, new_requests)),
            is_open=is_open,
        )
        buckets = batch.cached(
            buckets.filter(f"is_open OR requests >= {self.least_requests}")
        )
        bursts = buckets.groupBy(buckets.drop("slot").columns).agg(
            *named_columns(slot="max(slot)")
        )
        summary_columns = named_columns(
            first_ts="started_at", last_ts="ended_at", sent="requests"
        )
        next_state = bursts.filter("is_open").select(
            "booking_id", "slot", *summary_columns, "since"
        )
        batch.defer(state_table.advance, next_state, batch.number)

        new_ids = salted_lookup(
            new_requests.select(*_DEDUP_KEY, "slot"),
            buckets,
            ["booking_id", "slot"],
            "inner",
        )
        new_ids = batch.cached(
            new_ids.select(*_BURST_KEY, "correlation_id", "is_open").distinct()
        )
        ids_table = self.appended("burst_ids", new_ids.schema)
        batch.defer(ids_table.write, new_ids.filter("is_open"), batch.number)

        closed_bursts = bursts.filter("NOT is_open")
        (min_batch_to_retain,) = previous_state.selectExpr(
            f"ifnull(min(since), {batch.number})"
        ).first()
        (min_batch_to_read,) = closed_bursts.selectExpr(
            f"ifnull(min(since), {batch.number})"
        ).first()
        ids_table.retire(before=min_batch_to_retain)
        all_ids = union_by_name(
            ids_table.read_batches(range(min_batch_to_read, batch.number)), new_ids
        )
        closed_burst_ids = all_ids.drop("is_open").join(closed_bursts, list(_BURST_KEY))
        agg_columns = named_columns(correlation_ids="count(DISTINCT correlation_id)")
        batch.append(
            {
                BURSTS: closed_burst_ids.groupBy(
                    *_BURST_KEY, "ended_at", "requests"
                ).agg(*agg_columns)
            }
        )


def dedupe_requests_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream the requests and return them deduplicated within a one-hour window.

    Without deduplication, each retry would cause a second booking and an orphan response.
    """
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        RequestDeduplicator
    )
    return job.outputs.read(POSTING_REQUESTS.name).select(
        *POSITION_COLUMNS, "record_ts", *_DEDUP_KEY
    )


def retry_bursts_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream the requests and return bursts of three or more with gaps of at most five minutes."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        BurstDetector
    )
    return job.outputs.read(BURSTS)
