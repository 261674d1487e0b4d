"""Booking lifecycle reports: attempts, responses and state transitions."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import millis_between
from bookend.functions.sql import sql_list, named_columns, union_by_name
from bookend.operators.correlate import (
    CONFIRMED,
    MATCHED,
    ORPHAN,
    REPLAY_ORDERING,
    SINCE_PREVIOUS_MS,
    STATUS_TEXT,
    get_request_outcomes,
    with_previous,
)
from bookend.operators.sequence import (
    cumulative_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from bookend.operators.traffic import REPLAY_ORDER
from bookend.plans.inputs import read_events
from bookend.sources.folders import Location
from bookend.sources.logs import DataSource
from bookend.sources.outputs import Outputs
from bookend.sources.scratch import keep

_STATE = f"if(is_response, {STATUS_TEXT}, 'PENDING')"


def payment_lifecycle(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize each requested payment: attempts, responses, state and time to first success.

    Orphan responses are counted, but never change the state.
    """
    first_request_ts = "min(record_ts) FILTER (WHERE NOT is_response)"
    first_success_ts = f"min(record_ts) FILTER (WHERE {MATCHED} AND status = 'SUCCESS')"
    latest_state = f"max_by({_STATE}, struct({sql_list(*REPLAY_ORDER)})) FILTER (WHERE NOT {ORPHAN})"
    return (
        with_previous(read_events(spark, data, "correlation_id", "status"))
        .groupBy("booking_id")
        .agg(
            *named_columns(
                requests="count_if(NOT is_response)",
                correlation_ids="count(DISTINCT correlation_id)",
                confirmed=f"count_if({MATCHED})",
                failed=f"count_if({MATCHED} AND status = 'FAIL')",
                orphans=f"count_if({ORPHAN})",
                first_requested_at=first_request_ts,
                ms_to_success=millis_between(first_request_ts, first_success_ts),
                current_state=latest_state,
            )
        )
        .filter("requests > 0")
    )


def booking_state_history(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Store each booking's state history with validity intervals (SCD Type 2).

    Every request and matched response starts a new version; the latest has a null ``valid_to``.
    """
    events = read_events(spark, data, "correlation_id", "status")
    versions = with_previous(
        events, "correlation_id", where=f"NOT {ORPHAN}"
    ).selectExpr(
        "booking_id",
        *REPLAY_ORDER,
        f"{_STATE} AS booking_state",
        "if(is_response, prev.correlation_id, correlation_id) AS correlation_id",
    )
    numbered_versions = with_window_aggregates(
        keep(versions), REPLAY_ORDERING, version_no=cumulative_agg("sum", "1")
    )
    history = with_adjacent_rows(
        numbered_versions, REPLAY_ORDERING, following=("record_ts",)
    ).selectExpr(
        "booking_id",
        "version_no",
        "booking_state",
        "correlation_id",
        "record_ts AS valid_from",
        "next.record_ts AS valid_to",
    )
    return Outputs(spark, output_dir).replace("booking_state_history", history)


def retry_effectiveness(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the success rate by attempt number and the previous attempt's result.

    Attempt numbers start at a booking's first request and reset after each success.
    """
    requests = get_request_outcomes(
        read_events(spark, data, "status"), "status"
    ).selectExpr(
        "booking_id",
        *REPLAY_ORDER,
        f"{CONFIRMED} AS answered",
        "next.status <=> 'SUCCESS' AS succeeded",
    )
    is_first_attempt = "(prev IS NULL OR prev.succeeded)"
    attempts = keep(
        with_adjacent_rows(
            requests, REPLAY_ORDERING, ("record_ts", "answered", "succeeded")
        ).selectExpr(
            "booking_id",
            *REPLAY_ORDER,
            "succeeded",
            f"if({is_first_attempt}, 'first', if(prev.answered, 'failed', 'unanswered')) AS prior_result",
            f"if({is_first_attempt}, NULL, {SINCE_PREVIOUS_MS}) AS backoff_ms",
        )
    )

    # Most requests succeed on the first attempt and can skip the numbering windows.
    is_first_attempt_success = "(prior_result = 'first' AND succeeded)"
    numbered_attempts = with_window_aggregates(
        attempts.filter(f"NOT {is_first_attempt_success}"),
        REPLAY_ORDERING,
        number=cumulative_agg("sum", "1"),
    )
    run_start = cumulative_agg("max", "if(prior_result = 'first', number, NULL)")
    with_run_start = with_window_aggregates(
        keep(numbered_attempts), REPLAY_ORDERING, run_start=run_start
    )
    return (
        union_by_name(with_run_start, attempts.filter(is_first_attempt_success))
        .groupBy(
            *named_columns(attempt_no="coalesce(number - run_start, 0) + 1"),
            "prior_result",
        )
        .agg(
            *named_columns(
                requests="count(*)",
                successes="count_if(succeeded)",
                success_share="count_if(succeeded) / count(*)",
                mean_backoff_ms="avg(backoff_ms)",
            )
        )
    )


def flow_transitions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the count, share and mean duration of each request/response state transition."""
    step_expr = f"if(is_response, {STATUS_TEXT}, 'REQUEST') AS step"
    steps = read_events(spark, data, step_expr).filter("booking_id IS NOT NULL")
    transitions_expr = f"""stack(2,
        coalesce(prev.step, 'START'), step, {SINCE_PREVIOUS_MS},
        step, if(next IS NULL, 'END', NULL), NULL) AS (from_step, to_step, gap_ms)"""
    return (
        with_adjacent_rows(
            steps, REPLAY_ORDERING, ("step", "record_ts"), ("is_response",)
        )
        .selectExpr("booking_id", transitions_expr)
        .filter("to_step IS NOT NULL")
        .groupBy("from_step", "to_step")
        .agg(
            *named_columns(
                transitions="count(*)",
                bookings="count(DISTINCT booking_id)",
                mean_gap_ms="avg(gap_ms)",
            )
        )
        .selectExpr(
            "* EXCEPT (mean_gap_ms)",
            "transitions / sum(transitions) OVER (PARTITION BY from_step) AS step_share",
            "mean_gap_ms",
        )
    )
