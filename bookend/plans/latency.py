"""Request-to-response latency reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, utc_day
from bookend.functions.records import PRODUCER
from bookend.functions.sql import sql_list, named_columns
from bookend.operators.correlate import (
    CONFIRMED,
    SINCE_PREVIOUS_MS,
    STATUS_TEXT,
    UNTIL_NEXT_MS,
    get_matched_responses,
    get_request_outcomes,
)
from bookend.operators.ranks import order_by_value, percentiles
from bookend.operators.sequence import cumulative_agg, with_window_aggregates
from bookend.plans.inputs import get_latest_valid_ms, read_events
from bookend.sources.logs import DataSource
from bookend.sources.scratch import keep
from bookend.topics import INPUT_TOPICS

HORIZONS_MS = (
    100,
    SECOND_MS,
    10 * SECOND_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
)


def latency_percentiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report exact request-to-response latency percentiles per day and status."""
    latencies = get_matched_responses(
        read_events(spark, data, "status"), "record_ts"
    ).select(
        named_columns(
            response_day=utc_day("record_ts"),
            status=STATUS_TEXT,
            latency=SINCE_PREVIOUS_MS,
        )
    )
    group_columns = ("response_day", "status")
    return percentiles(
        latencies, group_columns, "latency", p50_ms=50, p95_ms=95, p99_ms=99
    ).selectExpr(
        *group_columns,
        "size AS pairs",
        "p50_ms",
        "p95_ms",
        "p99_ms",
        "greatest AS max_ms",
        "mean AS mean_ms",
    )


def deadline_attainment(
    spark: SparkSession, data: DataSource, deadline_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Report the share of requests answered by the deadline, per day and producer, with subtotals.

    A superseded request counts as unanswered.
    """
    events = read_events(spark, data, f"{PRODUCER} AS caller")
    daily_counts = (
        get_request_outcomes(events, "record_ts")
        .groupBy(*named_columns(day=utc_day("record_ts")), "caller")
        .agg(
            *named_columns(
                asked="count(*)",
                answered=f"count_if({CONFIRMED})",
                in_time=f"count_if({CONFIRMED} AND {UNTIL_NEXT_MS} <= {deadline_ms})",
            )
        )
    )
    cube_aggs = named_columns(
        grain="array('day_producer', 'day', 'producer', 'total')[int(grouping_id())]",
        requests="sum(asked)",
        on_time="sum(in_time)",
        slow="sum(answered - in_time)",
        unanswered="sum(asked - answered)",
    )
    return (
        daily_counts.cube("day", "caller")
        .agg(*cube_aggs)
        .selectExpr(
            "grain",
            "coalesce(string(day), 'ALL') AS request_day",
            "coalesce(caller, 'ALL') AS producer",
            "requests",
            "on_time",
            "slow",
            "unanswered",
            "on_time / requests AS on_time_share",
        )
    )


def answer_time_curve(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the probability that a request is still unanswered at each horizon, per producer.

    This Kaplan-Meier survival curve helps choose a timeout. Waits ended by a newer request or by
    the end of the logs are right-censored.
    """
    as_of_ms = get_latest_valid_ms(spark, data, *INPUT_TOPICS)
    wait_columns = named_columns(
        wait=f"coalesce(unix_millis(next.record_ts), {as_of_ms}) - unix_millis(record_ts)"
    )
    histogram = (
        get_request_outcomes(
            read_events(spark, data, f"{PRODUCER} AS producer"), "record_ts"
        )
        .groupBy("producer", *wait_columns)
        .agg(*named_columns(waits="count(*)", answers=f"count_if({CONFIRMED})"))
    )
    wait_desc_ordering = order_by_value(["producer"], "-wait")
    risk_table = with_window_aggregates(
        keep(histogram), wait_desc_ordering, at_risk=cumulative_agg("sum", "waits")
    )
    survival_factor = F.expr("if(wait <= horizon_ms, 1 - answers / at_risk, 1)")
    return (
        risk_table.selectExpr(
            "*", f"explode(array({sql_list(*HORIZONS_MS)})) AS horizon_ms"
        )
        .groupBy("producer", *named_columns(horizon_ms="bigint(horizon_ms)"))
        .agg(
            *named_columns(
                answered="sum(if(wait <= horizon_ms, answers, 0))",
                still_waiting="sum(if(wait > horizon_ms, waits, 0))",
            ),
            F.product(survival_factor).alias("unanswered_chance"),
        )
    )
