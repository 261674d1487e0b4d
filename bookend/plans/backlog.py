"""Backlog reports: pending request counts, aging and daily control totals."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import DAY_MS, HOUR_MS, period_number, period_start
from bookend.functions.records import PRODUCER, UNKNOWN_PRODUCER
from bookend.functions.sql import named_columns
from bookend.operators.codec import valid
from bookend.operators.correlate import (
    AFTER_REQUEST,
    MATCHED,
    ORPHAN,
    REPLAY_ORDERING,
    get_pending_requests,
    prepend_pending_state,
    with_previous,
)
from bookend.operators.periods import fill_periods
from bookend.operators.sequence import with_adjacent_rows
from bookend.operators.traffic import REPLAY_ORDER
from bookend.plans.inputs import get_latest_valid_ms, read_events, read_traffic
from bookend.sources.logs import DataSource, read_snapshot
from bookend.topics import INPUT_TOPICS

AGE_BUCKETS_MS = {"under_1h": HOUR_MS, "under_1d": DAY_MS, "under_7d": 7 * DAY_MS}


def pending_aging(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate pending requests, including snapshot entries, by producer and age bucket.

    Pending requests never expire, so this shows which producers drive state store growth. Age is
    relative to the latest valid record; the result is empty if there is none.
    """
    as_of_ms = get_latest_valid_ms(spark, data, *INPUT_TOPICS)
    payload_size_expr = "coalesce(octet_length(payload), 0) AS bytes"
    records = valid(read_traffic(spark, data)).selectExpr(
        "booking_id", *REPLAY_ORDER, f"{PRODUCER} AS producer", payload_size_expr
    )
    snapshot = read_snapshot(spark, data).selectExpr(
        "booking_id", "stored_at", f"{UNKNOWN_PRODUCER} AS producer", payload_size_expr
    )
    age_expr = f"{as_of_ms} - coalesce(unix_millis(record_ts), stored_at) AS age_ms"
    bucket_cases = " ".join(
        f"WHEN age_ms < {ms} THEN '{bucket}'" for bucket, ms in AGE_BUCKETS_MS.items()
    )
    return (
        get_pending_requests(prepend_pending_state(records, snapshot))
        .selectExpr("producer", "bytes", age_expr)
        .filter("age_ms IS NOT NULL")
        .groupBy(
            "producer", *named_columns(age_band=f"CASE {bucket_cases} ELSE 'older' END")
        )
        .agg(
            *named_columns(
                pending="count(*)", payload_bytes="sum(bytes)", max_age_ms="max(age_ms)"
            )
        )
    )


def backlog_peaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the peak, mean and closing number of pending requests for each hour.

    Records in the same millisecond are applied together. Running totals are computed within each
    hour first, so only the hourly net changes need a global cumulative sum.
    """
    deltas_by_ms = (
        with_previous(read_events(spark, data))
        .groupBy(
            *named_columns(
                hour=period_number("record_ts", HOUR_MS),
                ms=f"pmod(unix_millis(record_ts), {HOUR_MS})",
            )
        )
        .agg(*named_columns(change=f"sum(int(NOT is_response) - int({AFTER_REQUEST}))"))
        .selectExpr("*", "sum(change) OVER (PARTITION BY hour ORDER BY ms) AS rise")
    )
    # The opening backlog can be the peak, unless a record falls on the hour's first millisecond.
    peaks_at_opening = "min(ms) > 0 AND max(rise) <= 0"
    hourly_stats = deltas_by_ms.groupBy("hour").agg(
        *named_columns(
            net="sum(change)",
            top=f"if({peaks_at_opening}, 0, max(rise))",
            top_ms=f"if({peaks_at_opening}, 0, max_by(ms, rise * {HOUR_MS} - ms))",
            mean_rise=f"sum(double(change) * ({HOUR_MS} - ms)) / {HOUR_MS}",
        )
    )
    return (
        fill_periods(hourly_stats, "hour")
        .selectExpr("*", "sum(net) OVER (ORDER BY hour) - net AS opening")
        .select(
            named_columns(
                hour_start=period_start("hour", HOUR_MS),
                peak_pending="opening + top",
                peak_at=f"timestamp_millis(hour * {HOUR_MS} + top_ms)",
                closing_pending="opening + net",
                mean_pending="opening + mean_rise",
            )
        )
    )


def daily_control_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily control totals to verify that every request and response is accounted for.

    Daily counts are derived from each record's predecessor, and the closing backlog from each
    request's successor. The two are independent, and evaluating the result fails if they disagree.
    """
    records = read_traffic(spark, data).selectExpr(
        "booking_id", *REPLAY_ORDER, "reason IS NULL AS is_valid"
    )
    sequenced = with_adjacent_rows(
        records.distinct(), REPLAY_ORDERING, ("is_response",), ("record_ts",)
    )
    metric_aggs = {
        "requests": "count_if(is_valid AND NOT is_response)",
        "responses": "count_if(is_valid AND is_response)",
        "confirmed": f"count_if({MATCHED})",
        "superseded": f"count_if(NOT is_response AND {AFTER_REQUEST})",
        "orphans": f"count_if(is_valid AND {ORPHAN})",
        "dead_letters": "count_if(NOT is_valid)",
    }
    counts_by_day_pair = sequenced.groupBy(
        *named_columns(
            own_day=period_number("record_ts", DAY_MS),
            next_day=period_number("next.record_ts", DAY_MS),
        )
    ).agg(*named_columns(**metric_aggs))

    # A request enters the backlog on its record date and leaves on the date of the next record.
    daily_counts = (
        counts_by_day_pair.selectExpr(
            "*", "stack(2, own_day, true, next_day, false) AS (day, is_own)"
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *named_columns(
                **{metric: f"sum(if(is_own, {metric}, 0))" for metric in metric_aggs}
            ),
            *named_columns(net="sum(if(is_own, requests, -requests))"),
        )
    )
    closing_backlog = "sum(net) OVER (ORDER BY day)"
    totals = fill_periods(daily_counts, "day").selectExpr(
        "date_from_unix_date(int(day)) AS record_day",
        f"{closing_backlog} - net AS opening_pending",
        *metric_aggs,
        f"{closing_backlog} AS closing_pending",
    )
    return with_balance_check(totals)


def with_balance_check(totals: DataFrame) -> DataFrame:
    """Assert that each day's totals balance, using a filter so column pruning cannot skip it."""
    return totals.filter(
        """assert_true(
               closing_pending = opening_pending + requests - confirmed - superseded
                   AND responses = confirmed + orphans,
               concat('the control totals of ', record_day, ' do not balance')) IS NULL"""
    )
