"""Streaming monitors for hourly throughput, failure alerts and end-to-end traces."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bookend.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    millis_between,
    period_number,
    add_millis,
    utc_hour,
)
from bookend.functions.records import TRACE, VALUE_BYTES
from bookend.functions.sql import assign, named_columns, union_by_name
from bookend.operators.codec import decode, valid
from bookend.operators.periods import latest_timestamp_ms
from bookend.operators.service import is_mass_failure
from bookend.operators.traffic import REPLAY_ORDER, decode_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import RECORD_ID_COLUMNS
from bookend.sources.tables import KeyedTable
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob, StreamJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay, in_offset_order
from bookend.streaming.service import ConfirmationPublisher
from bookend.topics import CONFIRMATIONS, INPUT_TOPICS

ALERTS = "alerts"
TRACES = "traces"
METRICS_SCHEMA = (
    "topic string, hour_start timestamp, records bigint, invalid_records bigint, "
    "null_keys bigint, value_bytes bigint, max_value_bytes bigint"
)

# The initial watermark drops rows before 1970, so shift event times 2,000 years ahead to window.
_WATERMARK_LEAD_MS = 104_355 * 7 * DAY_MS


class ThroughputMeter(MicroBatchJob):
    """Upserts hourly metrics per input topic into the throughput table.

    Windows never close, so a late record is always counted in its event-time hour.
    """

    TOPICS = INPUT_TOPICS

    @cached_property
    def table(self) -> KeyedTable:
        folder = self.outputs.folder / "throughput"
        return KeyedTable(folder, METRICS_SCHEMA, ["topic", "hour_start"])

    def rows(self) -> DataFrame:
        return decode_traffic(*map(self.log, INPUT_TOPICS)).select(
            *RECORD_ID_COLUMNS,
            *named_columns(
                hour_start=utc_hour("record_ts"),
                records="1L",
                invalid_records="bigint(reason IS NOT NULL)",
                null_keys="bigint(record_key IS NULL)",
                value_bytes=VALUE_BYTES,
                max_value_bytes=VALUE_BYTES,
            ),
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        sum_columns = ("records", "invalid_records", "null_keys", "value_bytes")
        metrics = named_columns(
            **{c: f"sum({c})" for c in sum_columns},
            max_value_bytes="max(max_value_bytes)",
        )
        stored_metrics = self.table.read(before=batch.number, keys=rows)
        hourly_metrics = (
            union_by_name(rows, stored_metrics).groupBy(*self.table.key).agg(*metrics)
        )
        batch.defer(self.table.merge, batch.number, hourly_metrics)


@dataclass
class FailureAlerter(StreamJob):
    """Appends an alert for each closed sliding window in which too many confirmations failed.

    A window closes when the watermark (the latest confirmation time minus ``allowed_delay``)
    reaches its end, or when the input ends.
    """

    TOPICS = (CONFIRMATIONS,)
    CLOSES_AT_END = True

    window: str = "60 minutes"
    slide: str = "15 minutes"
    allowed_delay: str = "10 minutes"

    def rows(self) -> DataFrame:
        confirmations = valid(decode(self.log(CONFIRMATIONS), CONFIRMATIONS))
        return (
            self.with_end_marker(confirmations.select("record_ts", "status"))
            .transform(assign, record_ts=add_millis("record_ts", _WATERMARK_LEAD_MS))
            .withWatermark("record_ts", self.allowed_delay)
            .groupBy(F.window("record_ts", self.window, self.slide))
            .agg(
                *named_columns(
                    confirmations="count(*)", failures="count_if(status = 'FAIL')"
                )
            )
            .filter(is_mass_failure("failures", "confirmations"))
            .selectExpr(
                f"{add_millis('window.start', -_WATERMARK_LEAD_MS)} AS window_start",
                f"{add_millis('window.end', -_WATERMARK_LEAD_MS)} AS window_end",
                "confirmations",
                "failures",
                "failures / confirmations AS failure_share",
            )
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option(
            "path", str(self.outputs.folder / ALERTS)
        )

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.spark.read.schema(self.plan.schema).parquet(
            str(self.outputs.folder / ALERTS)
        )


@dataclass
class TraceJoiner(MicroBatchJob):
    """Joins each request to every response with the same trace that follows within ``wait_ms``.

    Record keys are ignored and a record can match more than once. A request is emitted when its
    join window closes; an unmatched one gets a single row with -1 as the response partition and
    offset. Batches must arrive in replay order. Only the last ``wait_ms`` of a batch is kept as
    state, whereas a stream-stream join would write every record to the state store.
    """

    TOPICS = INPUT_TOPICS
    CLOSES_AT_END = True

    wait_ms: int = 5 * MINUTE_MS

    def rows(self) -> DataFrame:
        records = valid(decode_traffic(*map(self.log, INPUT_TOPICS)))
        traced = records.selectExpr(
            "topic", *REPLAY_ORDER, "status", f"{TRACE} AS trace"
        )
        return self.with_end_marker(traced.filter("trace IS NOT NULL"))

    def process(self, rows: DataFrame, batch: Batch) -> None:
        state_table = self.carried("recent", rows.schema)
        records = union_by_name(state_table.read(before=batch.number), rows)
        is_recent = f"record_ts >= timestamp_millis({latest_timestamp_ms(records)} - {self.wait_ms})"
        next_state = records.filter(f"{is_recent} AND trace IS NOT NULL")
        batch.defer(state_table.advance, next_state, batch.number)
        finalized_requests = records.filter(f"NOT is_response AND NOT {is_recent}")
        batch.append(
            {TRACES: self._pairs(finalized_requests, records.filter("is_response"))}
        )

    def _pairs(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        # Adding a time bucket to the join key spreads hot traces across tasks and compares only
        # records close in time. A matching request is in the response's bucket or the previous one.
        bucket = period_number("record_ts", self.wait_ms)
        requests = requests.selectExpr("*", f"{bucket} AS slot").alias("request")
        responses = responses.selectExpr(
            "*", f"explode(array({bucket}, {bucket} - 1)) AS slot"
        )
        latency = millis_between("request.record_ts", "response.record_ts")
        join_condition = f"""request.trace = response.trace AND request.slot = response.slot
                       AND {latency} BETWEEN 0 AND {self.wait_ms}"""
        return requests.join(
            responses.alias("response"), F.expr(join_condition), "left"
        ).select(
            named_columns(
                request_partition="request.partition_no",
                request_offset="request.record_offset",
                response_partition="coalesce(response.partition_no, -1)",
                response_offset="coalesce(response.record_offset, -1)",
                trace="request.trace",
                status="response.status",
                latency_ms=latency,
            )
        )


def throughput_windows_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream both input topics and return their hourly volume and data quality metrics."""
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(ThroughputMeter, in_offset_order)
    return job.table.read()


def failure_alerts_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Correlate the logs, monitor the resulting confirmations and return the failure alerts.

    A one-hour window, sliding every 15 minutes, raises an alert if it has at least two failures
    and a failure rate of at least 30%.
    """
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    output, state = replay.output, replay.state
    service = ConfirmationPublisher(
        spark, replay.inbox, output / "service", state / "service"
    )
    alerter = FailureAlerter(
        spark, output / "service", output / "alerter", state / "alerter"
    )
    with replay:
        for is_last in replay.deliver(INPUT_TOPICS, closes=True):
            service.catch_up()
            alerter.catch_up(final=is_last)
    return alerter.alerts()


def trace_join_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream both input topics and return requests joined to responses on the trace header."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        TraceJoiner
    )
    return job.outputs.read(TRACES)
