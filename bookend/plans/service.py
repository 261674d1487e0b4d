"""Batch jobs that run the correlation service over stored logs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT, TRACE
from bookend.functions.sql import assign, named_columns, quoted, union_by_name
from bookend.operators.codec import decode, get_rejected_records, valid
from bookend.operators.correlate import ORPHAN, with_outcomes, with_previous
from bookend.operators.lookup import lookup
from bookend.operators.messages import to_booking_id
from bookend.operators.positions import count_records
from bookend.operators.service import (
    CALLER_COLUMNS,
    MAY_BE_QUARANTINED,
    RAW_IF_NEEDED,
    FatalRecordError,
    build_acknowledgement_records,
    build_confirmation_records,
    build_booking_request_records,
    get_orphan_records,
    raise_on_fatal_records,
    prune_service_columns,
)
from bookend.operators.traffic import REPLAY_ORDER, decode_responses
from bookend.plans.inputs import read_requests, read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_log,
)
from bookend.sources.outputs import DEAD_LETTERS, ORPHANS, Outputs
from bookend.sources.scratch import keep
from bookend.topics import (
    BOOKING_REQUESTS,
    BOOKING_RESPONSES,
    CONFIRMATIONS,
    INPUT_TOPICS,
    POSTING_REQUESTS,
)

PENDING = "pending"
LEDGER = "ledger"

_log = logging.getLogger(__name__)


class UnbalancedOutputError(RuntimeError):
    """Raised when the output record counts do not reconcile with the input."""


def _get_unpublished_responses(linked_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Return linked responses with no confirmation yet, adding their ``request`` position.

    A response whose request was confirmed by an earlier load is treated as unmatched.
    """
    request_expr = "struct(prev.partition_no, prev.record_offset) AS request"
    responses_df = linked_df.filter("is_response").selectExpr("*", request_expr)
    if not outputs.table(CONFIRMATIONS.name).batches():
        return responses_df
    published_df = outputs.read(CONFIRMATIONS.name)
    consumed_df = published_df.selectExpr("request", "true AS is_consumed")
    unpublished_df = responses_df.join(
        published_df, list(POSITION_COLUMNS), "anti"
    ).join(consumed_df, "request", "left")
    return keep(assign(unpublished_df, prev="if(is_consumed, NULL, prev)"))


def _publish_responses(
    decoded_df: DataFrame, outputs: Outputs, clock: str = "record_ts"
) -> DataFrame:
    """Publish confirmations, quarantine orphans and invalid records, and return the decoded topic."""
    columns = (
        "booking_id",
        *REPLAY_ORDER,
        *CALLER_COLUMNS,
        "status",
        "reason",
        *RAW_IF_NEEDED,
    )
    records_df = decoded_df.selectExpr(*columns).distinct()
    linked_df = keep(
        with_previous(
            records_df, *CALLER_COLUMNS, *POSITION_COLUMNS, among=MAY_BE_QUARANTINED
        )
    )
    responses_df = _get_unpublished_responses(valid(linked_df), outputs)
    outputs.add_records(
        {
            CONFIRMATIONS.name: build_confirmation_records(
                responses_df, "request", clock=clock
            ),
            ORPHANS: get_orphan_records(responses_df),
            DEAD_LETTERS: get_rejected_records(linked_df),
        }
    )
    return decode(outputs.read(CONFIRMATIONS.name), CONFIRMATIONS)


def _read_distinct_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Decode, deduplicate and checkpoint requests with the columns needed to forward and match them."""
    requests_df = prune_service_columns(read_requests(spark, data)).drop(
        "event_time", "payload"
    )
    return keep(requests_df.distinct())


def forward_booking_requests(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Publish a booking request for every valid posting request, and read the topic back.

    Retries and resends are each forwarded. Requests that were forwarded before are skipped.
    """
    requests_df = _read_distinct_requests(spark, data)
    outputs = Outputs(spark, output_dir)
    outputs.add_records(
        {
            BOOKING_REQUESTS.name: build_booking_request_records(requests_df),
            DEAD_LETTERS: get_rejected_records(requests_df),
        }
    )
    return decode(outputs.read(BOOKING_REQUESTS.name), BOOKING_REQUESTS).selectExpr(
        *POSITION_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS out_key",
        "payload",
        "string(record_value) AS out_value",
    )


def publish_confirmations(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    clock: str = "record_ts",
) -> DataFrame:
    """Publish a confirmation for every matched response, and read the topic back.

    Orphans and invalid records are quarantined. Responses that are already published are skipped,
    so the job can run incrementally. Published records are never retracted, and a late response
    to an already confirmed request is an orphan; see ``restate_late_arrivals``.
    Set ``clock`` to ``now()`` to timestamp confirmations with wall-clock time.
    """
    published_df = _publish_responses(
        read_traffic(spark, data), Outputs(spark, output_dir), clock
    )
    return published_df.selectExpr(
        *POSITION_COLUMNS,
        f"{KEY_TEXT} AS out_key",
        "event_time",
        "correlation_id",
        "status",
        f"{TRACE} AS trace",
        "string(record_value) AS out_value",
    )


def round_trip(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Forward posting requests, acknowledge them all, and return the resulting confirmations.

    Each stage reads the topic written by the previous stage. Acknowledgements inherit the request
    timestamp, so when requests for one payment share a timestamp, only the last is confirmed.
    """
    requests_df = _read_distinct_requests(spark, data)
    outputs = Outputs(spark, output_dir)
    outputs.add_records(
        {BOOKING_REQUESTS.name: build_booking_request_records(requests_df)}
    )
    bookings_df = decode(outputs.read(BOOKING_REQUESTS.name), BOOKING_REQUESTS)
    outputs.add_records(
        {BOOKING_RESPONSES.name: build_acknowledgement_records(bookings_df)}
    )
    responses_df = decode_responses(outputs.read(BOOKING_RESPONSES.name))
    return _publish_responses(
        union_by_name(requests_df, responses_df), outputs
    ).selectExpr(
        f"{to_booking_id(KEY_TEXT)} AS booking_id",
        "event_time",
        f"{KEY_TEXT} AS payment_uid",
        "correlation_id",
        "payload",
        "status",
    )


def correlation_service_backfill(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Replay stored logs through the whole service and return a ledger of every input record.

    Writes booking requests, confirmations, pending requests, orphans, dead letters and the ledger,
    then reconciles their counts with the input. Each table is written once: a rerun writes only
    the tables missing after a failure, and different input requires a new output folder.
    """
    records_df = prune_service_columns(read_traffic(spark, data)).distinct()
    records_df = keep(
        with_outcomes(
            records_df,
            previous=(*POSITION_COLUMNS, *CALLER_COLUMNS),
            following=POSITION_COLUMNS,
        )
    )
    valid_df = valid(records_df)
    partner_template = "CASE WHEN outcome = 'matched' THEN prev.{0} WHEN NOT is_response THEN next.{0} END"
    ledger_df = union_by_name(
        valid_df.selectExpr(
            *RECORD_ID_COLUMNS,
            "booking_id",
            "outcome",
            f"{partner_template.format('partition_no')} AS partner_partition",
            f"{partner_template.format('record_offset')} AS partner_offset",
        ),
        get_rejected_records(records_df).selectExpr(
            *RECORD_ID_COLUMNS, "'dead_letter' AS outcome"
        ),
    )
    tables = {
        BOOKING_REQUESTS.name: build_booking_request_records(records_df),
        CONFIRMATIONS.name: build_confirmation_records(valid_df),
        PENDING: valid_df.filter("outcome = 'pending'").selectExpr(
            "booking_id",
            *POSTING_REQUESTS.columns,
            "unix_millis(record_ts) AS stored_at",
        ),
        ORPHANS: get_orphan_records(valid_df),
        DEAD_LETTERS: get_rejected_records(records_df),
        LEDGER: ledger_df,
    }
    outputs = Outputs(spark, output_dir)
    outputs.write(tables, batch=0)
    _reconcile_counts(read_log(spark, data, *INPUT_TOPICS), outputs)
    return outputs.read(LEDGER)


def _reconcile_counts(log_df: DataFrame, outputs: Outputs) -> None:
    """Recount the raw input and the stored outputs, and raise if the counts do not reconcile."""
    output_tables = (BOOKING_REQUESTS.name, CONFIRMATIONS.name, ORPHANS, DEAD_LETTERS)
    counts_df = union_by_name(
        count_records(log_df, []).selectExpr(
            "'input' AS item", "coalesce(records, 0) AS records"
        ),
        outputs.read(LEDGER).selectExpr(
            "concat('ledger ', outcome) AS item", "1L AS records"
        ),
        *(
            outputs.read(name).selectExpr(f"{quoted(name)} AS item", "1L AS records")
            for name in (*output_tables, PENDING)
        ),
    )
    counts = dict(counts_df.groupBy("item").sum("records").collect())

    def sum_counts(*names: str) -> int:
        return sum(counts.get(name, 0) for name in names)

    expected_request_count = sum_counts(
        CONFIRMATIONS.name, "ledger superseded", PENDING
    )
    if (
        sum_counts("input") != sum_counts(*output_tables)
        or sum_counts(BOOKING_REQUESTS.name) != expected_request_count
    ):
        raise UnbalancedOutputError(
            f"the tables in {outputs.folder} do not add up: {counts}"
        )


def with_fatal_causes(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate and link records, adding a ``cause`` for those that fail strict correlation."""
    records_df = decoded_df.selectExpr(
        "topic",
        "booking_id",
        *REPLAY_ORDER,
        *CALLER_COLUMNS,
        "status",
        "if(is_response, headers, NULL) AS headers",
        "reason IS NULL AS is_valid",
        "record_value IS NULL AS is_null",
    )
    cause_expr = f"CASE WHEN is_null THEN 'null_value' WHEN is_valid AND {ORPHAN} THEN 'orphan' END"
    linked_df = with_previous(records_df.distinct(), *CALLER_COLUMNS, *POSITION_COLUMNS)
    return linked_df.selectExpr("*", f"{cause_expr} AS cause")


def publish_strictly(checked_df: DataFrame, outputs: Outputs) -> None:
    """Publish confirmations from ``with_fatal_causes`` output, raising first if any record is fatal."""
    raise_on_fatal_records(checked_df.filter("cause IS NOT NULL"))
    responses_df = _get_unpublished_responses(checked_df, outputs)
    raise_on_fatal_records(
        responses_df.filter(f"is_valid AND {ORPHAN}").fillna({"cause": "orphan"})
    )
    outputs.add_records(
        {CONFIRMATIONS.name: build_confirmation_records(responses_df, "request")}
    )


def strict_correlation_gate(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Run correlation in strict mode and report counts and the first fatal offset per partition.

    In strict mode an orphan response or a null value stops the job before anything is published.
    The failure is logged, and the report is still returned.
    """
    checked_df = keep(with_fatal_causes(read_traffic(spark, data)))
    try:
        publish_strictly(checked_df, Outputs(spark, output_dir))
    except FatalRecordError as error:
        _log.error("strict correlation stopped: %s", error)

    first_fatal_aggs = named_columns(
        stop_offset="min(record_offset)", stop_cause="min_by(cause, record_offset)"
    )
    first_fatal_df = (
        checked_df.filter("cause IS NOT NULL")
        .groupBy(*PARTITION_COLUMNS)
        .agg(*first_fatal_aggs)
    )
    return (
        lookup(
            checked_df.select(*RECORD_ID_COLUMNS, "cause"),
            first_fatal_df,
            PARTITION_COLUMNS,
        )
        .groupBy(*PARTITION_COLUMNS, "stop_offset", "stop_cause")
        .agg(
            *named_columns(
                records="count(*)",
                fatal_records="count(cause)",
                safe_records="count_if(stop_offset IS NULL OR record_offset < stop_offset)",
            )
        )
        .selectExpr(
            *PARTITION_COLUMNS,
            "records",
            "fatal_records",
            "stop_offset AS first_fatal_offset",
            "stop_cause AS first_cause",
            "safe_records",
        )
    )
