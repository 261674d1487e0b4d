"""Topic capture completeness and consumer progress metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.functions.clock import HOUR_MS, millis_between, utc_day
from bookend.functions.records import VALUE_BYTES
from bookend.functions.sql import named_columns, union_by_name
from bookend.operators.lookup import lookup
from bookend.operators.positions import OFFSET_ORDERING, get_latest_commits
from bookend.operators.sequence import (
    Ordering,
    cumulative_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from bookend.sources.logs import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_acks,
    read_commits,
    read_log,
)
from bookend.sources.scratch import keep
from bookend.topics import INPUT_TOPICS, OUTPUT_TOPICS

CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_COLUMNS)


def _cross_join_consumer_groups(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Replicate ``df`` for each consumer group, since every group has to read every record.

    The groups are the deployed consumers, so their number does not grow with traffic volume.
    """
    groups = commits.select(F.collect_set("consumer_group")).scalar()
    return df.withColumn("consumer_group", F.explode(groups))


def offset_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every range of missing offsets between two captured records of a partition."""
    log = read_log(spark, data, *INPUT_TOPICS, *OUTPUT_TOPICS)
    records_after_gaps = with_adjacent_rows(
        log.select(*RECORD_ID_COLUMNS, "record_ts").distinct(),
        OFFSET_ORDERING,
        previous=("record_offset", "record_ts"),
        where="record_offset - prev.record_offset > 1",
    )
    return records_after_gaps.selectExpr(
        *PARTITION_COLUMNS,
        "prev.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - prev.record_offset - 1 AS missing_offsets",
        "prev.record_ts AS before_ts",
        "record_ts AS after_ts",
    )


def consumer_lag(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the lag in records and bytes for each consumer group and input partition.

    If a group has never committed on a partition, the entire partition counts as lag.
    """
    latest_commits = keep(get_latest_commits(read_commits(spark, data)))
    boundaries = latest_commits.groupBy(*PARTITION_COLUMNS).agg(
        *named_columns(stops="collect_set(next_offset)")
    )
    log = read_log(spark, data, *INPUT_TOPICS)
    records = log.selectExpr(
        *RECORD_ID_COLUMNS, "record_ts", f"{VALUE_BYTES} AS bytes"
    ).distinct()

    # Committed offsets split a partition into a few ranges, each either fully read or fully unread
    # by any given group, so the records are aggregated only once for all groups.
    range_start = named_columns(
        stretch_start="array_max(filter(stops, stop -> stop <= record_offset))"
    )
    offset_ranges = (
        lookup(records, boundaries, PARTITION_COLUMNS)
        .groupBy(*PARTITION_COLUMNS, *range_start)
        .agg(
            *named_columns(
                records="count(*)", bytes="sum(bytes)", oldest_ts="min(record_ts)"
            )
        )
    )
    unread_filter = "FILTER (WHERE next_offset IS NULL OR stretch_start >= next_offset)"
    return (
        _cross_join_consumer_groups(offset_ranges, latest_commits)
        .join(latest_commits, list(CONSUMER_PARTITION_KEY), "left")
        .groupBy(*CONSUMER_PARTITION_KEY, "next_offset")
        .agg(
            *named_columns(
                lag_records=f"coalesce(sum(records) {unread_filter}, 0)",
                lag_bytes=f"coalesce(sum(bytes) {unread_filter}, 0)",
                oldest_unread_ts=f"min(oldest_ts) {unread_filter}",
            )
        )
    )


def commit_delay(spark: SparkSession, data: DataSource) -> DataFrame:
    """Measure the delay between records and the commits covering them, per group, topic and day.

    A record is covered by the earliest commit past its offset; later rewinds do not undo that.
    The commits of all groups split a partition into offset ranges that are covered as a whole, so
    records are aggregated once by range and day, and only the aggregates are replicated per group.
    """
    commits = read_commits(spark, data)
    records = (
        read_log(spark, data, *INPUT_TOPICS)
        .select(*RECORD_ID_COLUMNS, "record_ts")
        .distinct()
    )
    last_consumed = commits.selectExpr(
        *CONSUMER_PARTITION_KEY, "next_offset - 1 AS record_offset", "committed_at"
    )
    boundaries = last_consumed.selectExpr(
        *RECORD_ID_COLUMNS, "record_offset AS stop"
    ).distinct()

    # In descending offset order, every preceding commit covers the current row.
    offset_desc = Ordering(
        PARTITION_COLUMNS,
        ("record_offset DESC", "record_ts"),
        f"-({OFFSET_ORDERING.slice})",
    )
    with_range_end = with_window_aggregates(
        union_by_name(records, boundaries),
        offset_desc,
        last=cumulative_agg("min", "stop"),
    )
    offset_ranges = keep(
        with_range_end.filter("record_ts IS NOT NULL")
        .groupBy(
            *PARTITION_COLUMNS, "last", *named_columns(record_day=utc_day("record_ts"))
        )
        .agg(
            *named_columns(
                record_offset="max(record_offset)",
                record_ts="min(record_ts)",
                records="count(*)",
                total_ms="sum(cast(unix_millis(record_ts) AS decimal(20)))",
            )
        )
    )
    with_commit_time = with_window_aggregates(
        union_by_name(
            _cross_join_consumer_groups(offset_ranges, commits),
            last_consumed.distinct(),
        ),
        offset_desc.per(*CONSUMER_PARTITION_KEY),
        covered_at=cumulative_agg("min", "committed_at"),
    )
    total_delay_ms = (
        "sum(cast(unix_millis(covered_at) AS decimal(17)) * records - total_ms)"
    )
    covered_count = "sum(if(covered_at IS NULL, 0, records))"
    return (
        with_commit_time.filter("record_ts IS NOT NULL")
        .groupBy("consumer_group", "topic", "record_day")
        .agg(
            *named_columns(
                records="sum(records)",
                covered=covered_count,
                mean_delay_ms=f"try_divide(double({total_delay_ms}), {covered_count})",
                max_delay_ms=f"max({millis_between('record_ts', 'covered_at')})",
            )
        )
    )


def commit_rewinds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find each commit that rewound a consumer's offset, and count the records it would replay."""
    commit_ordering = Ordering(
        CONSUMER_PARTITION_KEY,
        ("committed_at", "next_offset"),
        f"unix_millis(committed_at) div {HOUR_MS}",
    )
    rewinds = with_adjacent_rows(
        read_commits(spark, data).distinct(),
        commit_ordering,
        previous=("next_offset",),
        where="next_offset < prev.next_offset",
    ).selectExpr(
        *CONSUMER_PARTITION_KEY,
        "committed_at",
        "prev.next_offset AS from_offset",
        "next_offset AS to_offset",
    )

    # A range's record count is the cumulative count at its end minus that at its start.
    endpoints_expr = "stack(2, from_offset, 1, to_offset, -1) AS (record_offset, sign)"
    records = read_log(spark, data, *INPUT_TOPICS).select(*RECORD_ID_COLUMNS).distinct()
    cumulative_counts = with_window_aggregates(
        union_by_name(records, keep(rewinds).selectExpr("*", endpoints_expr)),
        Ordering(
            PARTITION_COLUMNS,
            ("record_offset", "sign NULLS LAST"),
            OFFSET_ORDERING.slice,
        ),
        records_below=cumulative_agg("sum", "if(sign IS NULL, 1, 0)"),
    )
    replayed_count = named_columns(replayed_records="sum(sign * records_below)")
    return (
        cumulative_counts.filter("sign IS NOT NULL")
        .groupBy(*rewinds.columns)
        .agg(*replayed_count)
    )


def send_failures_and_losses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count failed sends and acknowledged records missing from their topic, per topic and day."""
    group_keys = ("topic", "ack_day")
    ack_counts = (
        read_acks(spark, data)
        .distinct()
        .groupBy(
            *RECORD_ID_COLUMNS,
            *named_columns(ack_day=utc_day("acked_at")),
            "error_name",
        )
        .agg(*named_columns(reports="count(*)"))
    )
    logged_records = read_log(spark, data, *OUTPUT_TOPICS).selectExpr(
        *RECORD_ID_COLUMNS, "true AS is_held"
    )
    is_lost = """error_name IS NULL AND is_held IS NULL
                 AND partition_no IS NOT NULL AND record_offset IS NOT NULL"""
    failure_filter = "FILTER (WHERE error_name IS NOT NULL)"
    failed_count = f"coalesce(sum(reports) {failure_filter}, 0)"
    return (
        ack_counts.join(logged_records.distinct(), list(RECORD_ID_COLUMNS), "left")
        .groupBy(*group_keys, "error_name")
        .agg(*named_columns(reports="sum(reports)", lost=f"count_if({is_lost})"))
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                reports="sum(reports)",
                failed=failed_count,
                failure_share=f"{failed_count} / sum(reports)",
                top_error=f"min_by(error_name, struct(-reports, error_name)) {failure_filter}",
                lost="sum(lost)",
            )
        )
    )
