"""Input topic health: hot keys, late records, clock skew, traffic anomalies and mass failures."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_number,
    period_start,
)
from bookend.functions.records import KEY_TEXT, PRODUCER
from bookend.functions.sql import sql_list, named_columns
from bookend.operators.lookup import lookup, materialize_with_size
from bookend.operators.periods import fill_periods
from bookend.operators.positions import count_records, with_lateness
from bookend.operators.ranks import percentiles
from bookend.operators.service import is_mass_failure
from bookend.operators.traffic import events
from bookend.plans.inputs import read_requests, read_responses
from bookend.sources.logs import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_log,
)
from bookend.sources.scratch import keep
from bookend.topics import INPUT_TOPICS

ALLOWED_DELAYS_MS = (
    0,
    SECOND_MS,
    10 * SECOND_MS,
    MINUTE_MS,
    10 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
)


def partition_hot_keys(
    spark: SparkSession, data: DataSource, top: int = 3
) -> DataFrame:
    """Return each input partition's most frequent keys and its load relative to the topic mean."""
    log = read_log(spark, data, *INPUT_TOPICS)
    partition_loads = count_records(log, PARTITION_COLUMNS).selectExpr(
        *PARTITION_COLUMNS,
        "records AS partition_records",
        "records / avg(records) OVER (PARTITION BY topic) AS load_ratio",
    )
    keyed = log.filter("record_key IS NOT NULL").selectExpr(
        *RECORD_ID_COLUMNS, f"{KEY_TEXT} AS key_text"
    )
    # Spark pushes the row_number limit below the shuffle, so few keys reach the window.
    rank_window = (
        f"PARTITION BY {sql_list(*PARTITION_COLUMNS)} ORDER BY records DESC, key_text"
    )
    return (
        count_records(keyed, (*PARTITION_COLUMNS, "key_text"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS key_rank")
        .filter(f"key_rank <= {top}")
        .join(partition_loads, list(PARTITION_COLUMNS))
        .selectExpr(
            *PARTITION_COLUMNS,
            "key_rank",
            "key_text",
            "records AS key_records",
            "partition_records",
            "records / partition_records AS key_share",
            "load_ratio",
        )
    )


def lateness_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count late records per topic for each allowed delay, to help choose a streaming watermark."""
    records = (
        read_log(spark, data, *INPUT_TOPICS)
        .select(*RECORD_ID_COLUMNS, "record_ts")
        .distinct()
    )
    late_count_exprs = (
        f"struct({ms}L AS allowed_ms, count_if(lateness_ms > {ms}) AS late_records)"
        for ms in ALLOWED_DELAYS_MS
    )
    lateness_aggs = named_columns(
        records="count(*)",
        max_lateness_ms="max(lateness_ms)",
        late=f"array({sql_list(*late_count_exprs)})",
    )
    return (
        with_lateness(records)
        .groupBy("topic")
        .agg(*lateness_aggs)
        .selectExpr("*", "inline(late)")
        .selectExpr(
            "topic",
            "allowed_ms",
            "records",
            "late_records",
            "late_records / records AS late_share",
            "max_lateness_ms",
        )
    )


def producer_clock_skew(
    spark: SparkSession, data: DataSource, plausible_ms: int = DAY_MS
) -> DataFrame:
    """Measure each producer's clock skew by comparing event times with record timestamps.

    Differences beyond ``plausible_ms`` are counted separately and excluded from the statistics.
    """
    record_ms = "unix_millis(record_ts)"
    category_expr = f"""CASE WHEN event_time IS NULL THEN 'missing'
                    WHEN event_time BETWEEN {record_ms} - {plausible_ms} AND {record_ms} + {plausible_ms}
                        THEN 'plausible'
                    ELSE 'implausible' END"""
    requests = events(
        read_requests(spark, data),
        f"{PRODUCER} AS producer",
        f"{category_expr} AS kind",
        f"if({category_expr} = 'plausible', {record_ms} - event_time, NULL) AS skew_ms",
    )
    return (
        percentiles(requests, ("producer", "kind"), "skew_ms", median=50)
        .groupBy("producer")
        .agg(
            *named_columns(
                requests="sum(size)",
                missing_time="sum(if(kind = 'missing', size, 0))",
                implausible="sum(if(kind = 'implausible', size, 0))",
                min_skew_ms="min(least)",
                median_skew_ms="min(median)",
                max_skew_ms="max(greatest)",
            )
        )
    )


def traffic_anomalies(
    spark: SparkSession, data: DataSource, threshold: float = 5.0
) -> DataFrame:
    """Flag hourly traffic spikes and drops against each topic's baseline for that hour of day.

    The score is the distance from the median in median absolute deviations (MAD), so outliers do
    not distort the baseline.
    """
    hour_expr = f"{period_number('record_ts', HOUR_MS)} AS hour"
    log = read_log(spark, data, *INPUT_TOPICS).selectExpr(*RECORD_ID_COLUMNS, hour_expr)
    hour_of_day_window = "OVER (PARTITION BY topic, pmod(hour, 24))"
    return (
        fill_periods(count_records(log, ("topic", "hour")), "hour", key=["topic"])
        .selectExpr("*", f"median(records) {hour_of_day_window} AS expected")
        .selectExpr(
            "*", f"median(abs(records - expected)) {hour_of_day_window} AS spread"
        )
        .selectExpr("*", "(records - expected) / greatest(spread, 1) AS score")
        .selectExpr(
            "topic",
            f"{period_start('hour', HOUR_MS)} AS hour_start",
            "records",
            "expected",
            "spread",
            "score",
            f"""CASE WHEN score >= {threshold} THEN 'spike'
                     WHEN score <= -{threshold} THEN 'drop'
                     ELSE 'normal' END AS anomaly""",
        )
    )


def failure_incidents(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group consecutive hours of mass failure into incidents and count the affected bookings.

    A booking has not recovered if no success follows its last failure in the incident.
    """
    hourly_booking_stats = keep(
        events(read_responses(spark, data), "status")
        .groupBy("booking_id", *named_columns(hour=period_number("record_ts", HOUR_MS)))
        .agg(
            *named_columns(
                responses="count(*)",
                failures="count_if(status = 'FAIL')",
                failed_at="max(record_ts) FILTER (WHERE status = 'FAIL')",
                succeeded_at="max(record_ts) FILTER (WHERE status = 'SUCCESS')",
            )
        )
    )
    count_aggs = named_columns(responses="sum(responses)", failures="sum(failures)")
    incident_hours = materialize_with_size(
        hourly_booking_stats.groupBy("hour")
        .agg(*count_aggs)
        .filter(is_mass_failure("failures", "responses"))
        .selectExpr("*", "hour - row_number() OVER (ORDER BY hour) AS incident")
    )
    time_range_aggs = named_columns(
        started_at=period_start("min(hour)", HOUR_MS),
        ended_at=period_start("max(hour) + 1", HOUR_MS),
    )
    incidents = incident_hours.rows.groupBy("incident").agg(
        *time_range_aggs, *count_aggs
    )

    failures = hourly_booking_stats.filter("failures > 0").select(
        "booking_id", "hour", "failed_at"
    )
    latest_successes = hourly_booking_stats.groupBy("booking_id").agg(
        *named_columns(succeeded_at="max(succeeded_at)")
    )
    is_unrecovered = "booking_id IS NOT NULL AND (succeeded_at > failed_at) IS NOT TRUE"
    incident_impact = (
        lookup(failures, incident_hours, ["hour"], "inner")
        .groupBy("incident", "booking_id")
        .agg(*named_columns(failed_at="max(failed_at)"))
        .join(latest_successes, "booking_id", "left")
        .groupBy("incident")
        .agg(
            *named_columns(
                bookings_hit="count(booking_id)",
                not_recovered=f"count_if({is_unrecovered})",
            )
        )
    )
    return incidents.join(incident_impact, "incident").drop("incident")
