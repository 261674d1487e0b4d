"""Approximate queries backed by sketches that stay compact as the logs grow."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import utc_day
from bookend.functions.records import PRODUCER
from bookend.functions.sql import named_columns, union_by_name
from bookend.operators.correlate import SINCE_PREVIOUS_MS, get_matched_responses
from bookend.operators.fingerprints import anti_join_summary, build_fingerprint_summary
from bookend.operators.traffic import events
from bookend.plans.inputs import read_events, read_requests, read_responses
from bookend.sources.folders import Location
from bookend.sources.logs import POSITION_COLUMNS, DataSource, read_snapshot
from bookend.sources.outputs import Outputs

# 2^14 registers: at most 16 KB a day, with a standard error below 1%.
HLL_PRECISION = 14
# The rank error is at most 1/2,000 of the number of values.
QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5/16,384 of the total record count.
TRACKED_IDS = 10_000


def approx_distinct_payments(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Estimate distinct payments per day and over a trailing seven-day window.

    One HyperLogLog sketch is stored per day; these are merged for the seven-day estimates.
    """
    # Hash the payment ids because sketches ignore the empty string, which is a valid id.
    payment_hash_expr = (
        "if(payment_uid IS NULL, NULL, xxhash64(payment_uid)) AS payment"
    )
    daily_sketches_df = (
        events(read_requests(spark, data), payment_hash_expr)
        .groupBy(*named_columns(request_day=utc_day("record_ts")))
        .agg(
            *named_columns(
                requests="count(*)", sketch=f"hll_sketch_agg(payment, {HLL_PRECISION})"
            )
        )
    )
    return compute_weekly_estimates(
        Outputs(spark, output_dir).replace("daily_payment_sketches", daily_sketches_df)
    )


def compute_weekly_estimates(daily_sketches_df: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day estimates from a table with one ``sketch`` per day."""
    week_window = "OVER (ORDER BY unix_date(request_day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return daily_sketches_df.selectExpr(
        "request_day",
        "requests",
        "hll_sketch_estimate(sketch) AS payments_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) {week_window}) AS payments_7d",
    )


def approx_latency_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate p50, p90 and p99 latency per request producer using mergeable quantile sketches."""
    events_df = read_events(spark, data, f"{PRODUCER} AS producer")
    probabilities_expr = "array(0.5, 0.9, 0.99)"
    quantiles_expr = f"percentile_approx({SINCE_PREVIOUS_MS}, {probabilities_expr}, {QUANTILE_ACCURACY})"
    return (
        get_matched_responses(events_df, "record_ts", "producer")
        .groupBy("prev.producer")
        .agg(*named_columns(pairs="count(*)", ms=quantiles_expr))
        .selectExpr(
            "producer", "pairs", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )


def approx_hot_keys(
    spark: SparkSession, data: DataSource, share: float = 0.004
) -> DataFrame:
    """Find booking ids that account for at least ``share`` of all requests and responses.

    Uses a fixed-size frequent-items sketch instead of an exact count per id.
    """
    top_k_expr = f"approx_top_k(booking_id, {int(2 / share)}, {TRACKED_IDS})"
    return (
        read_events(spark, data)
        .filter("booking_id IS NOT NULL")
        .agg(*named_columns(total_records="count(*)", heaviest=top_k_expr))
        .selectExpr(
            "inline(heaviest) AS (booking_id, estimated_records)", "total_records"
        )
        .filter(f"estimated_records >= {share} * total_records")
    )


def approx_known_key_screen(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """List responses for bookings that were never requested, judged by a stored summary of ids.

    A response with a known key is never listed; one with an unknown key very rarely escapes.
    """
    requested_ids_df = read_requests(spark, data).select("booking_id")
    known_ids_df = union_by_name(
        requested_ids_df, read_snapshot(spark, data).select("booking_id")
    )
    summary_df = Outputs(spark, output_dir).replace(
        "known_ids", build_fingerprint_summary(known_ids_df, "booking_id")
    )
    responses_df = events(read_responses(spark, data)).select(
        *POSITION_COLUMNS, "booking_id"
    )
    return anti_join_summary(responses_df, "booking_id", summary_df)
