"""Test query plan properties that small results cannot reveal: pass counts, pruning and skew."""

import re

import pytest

from bookend.functions.sql import assign
from bookend.operators.codec import valid
from bookend.operators.correlate import REPLAY_ORDERING, with_outcomes
from bookend.operators.graph import nearest_sources
from bookend.operators.lookup import salted_lookup
from bookend.operators.sequence import cumulative_agg, with_window_aggregates
from bookend.plans.inputs import read_requests
from bookend.plans.matching import correlate
from bookend.plans.offsets import offset_gaps
from bookend.plans.repair import suggest_orphan_matches
from tests.support.build import request, response, write_data
from tests.support.results import assert_rows, collect_rows

NUM_TASKS = 20
NUM_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_correlation_scans_and_parses_each_value_once(spark, data_folder, plan_of):
    plan = plan_of(correlate(spark, data_folder("awkward-0")))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (2, 3)
    assert plan.count('^\\{"') == 2
    assert not re.search("Python|Join|headers", plan)


def test_offset_gaps_prunes_value_column(spark, data_folder, plan_of):
    assert "record_value" not in plan_of(offset_gaps(spark, data_folder("awkward-0")))


def test_timestamp_filter_is_pushed_down_through_decoding(spark, data_folder, plan_of):
    requests_df = valid(read_requests(spark, data_folder("awkward-0")))
    assert "GreaterThan(record_ts" in plan_of(
        requests_df.filter("record_ts > timestamp_millis(5)")
    )


@pytest.fixture
def lopsided(spark):
    """Return alternating requests and responses, skewed so that half share one booking ID."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(NUM_TASKS))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(NUM_ROWS).selectExpr(
        "if(id % 4 < 2, 'busy', string(id div 4)) AS booking_id",
        "timestamp_millis(id * 300) AS record_ts",
        "id % 2 = 1 AS is_response",
        "0 AS partition_no",
        "id AS record_offset",
    )


def assert_balanced(df, condition: str) -> None:
    """Assert that all rows meet `condition` and each partition is under twice the average size."""
    checks_df = df.selectExpr(
        "spark_partition_id() AS task", f"int({condition}) AS is_right"
    )
    sizes = [
        size for _, size in collect_rows(checks_df.groupBy("task").sum("is_right"))
    ]
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < 2 * NUM_ROWS / NUM_TASKS


def test_correlation_avoids_skew_on_hot_key(lopsided):
    assert_balanced(with_outcomes(lopsided), "outcome IN ('confirmed', 'matched')")


def test_running_totals_avoid_skew_on_hot_key(lopsided):
    numbered_df = with_window_aggregates(
        lopsided, REPLAY_ORDERING, number=cumulative_agg("sum", "1")
    )
    preceding_pairs = "if(booking_id = 'busy', record_offset div 4, 0)"
    assert_balanced(
        numbered_df, f"number = 2 * {preceding_pairs} + int(is_response) + 1"
    )


def test_correlation_avoids_skew_on_burst_within_one_minute(lopsided):
    burst_df = assign(lopsided, record_ts="timestamp_millis(record_offset div 4)")
    assert_balanced(with_outcomes(burst_df), "outcome IN ('confirmed', 'matched')")


def test_burst_within_one_millisecond_does_not_cause_skew(lopsided):
    burst_df = assign(lopsided, record_ts="timestamp_millis(0)")
    is_matched = f"booking_id <> 'busy' OR record_offset IN (1, {NUM_ROWS - 4})"
    assert_balanced(
        with_outcomes(burst_df),
        f"(outcome IN ('confirmed', 'matched')) = ({is_matched})",
    )
    base_index = f"if(booking_id = 'busy', record_offset div 4 + {NUM_ROWS // 4 - 1} * int(is_response), 0)"
    numbered_df = with_window_aggregates(
        burst_df, REPLAY_ORDERING, number=cumulative_agg("sum", "1")
    )
    assert_balanced(numbered_df, f"number = {base_index} + int(is_response) + 1")


def test_burst_detection_does_not_decode_twice(spark, data_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    result_df = correlate(session, data_folder("awkward-0"))
    assert_rows(
        result_df.collect(), correlate(spark, data_folder("awkward-0")).collect()
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (2, 1)


def test_salted_join_avoids_skew_on_hot_key(lopsided):
    counts_df = lopsided.groupBy("booking_id").count()
    assert_balanced(
        salted_lookup(lopsided, counts_df, ["booking_id"]),
        f"count IN (2, {NUM_ROWS // 2})",
    )


def test_detects_typos_in_very_long_ids(spark, tmp_path):
    payment_id = "".join(map(str, range(22_000)))
    rows = [
        request(0, 0, payment_id, "c"),
        response(0, 1, f"{payment_id[:70_000]}{payment_id[70_001:]}-b"),
    ]
    suggestions_df = suggest_orphan_matches(spark, write_data(tmp_path, rows))
    assert collect_rows(suggestions_df, "match_rule", "booking_id") == [
        ("typo", f"{payment_id}-b")
    ]


def test_nearest_sources_job_count_is_bounded_on_comb_graph(spark):
    edges_df = spark.range(1000).selectExpr(
        "stack(2, id, id + 1, id, id + 5000) AS (a, b)"
    )
    spark.sparkContext.setJobGroup("comb", "counts the jobs of this test")
    try:
        nearest_df = nearest_sources(edges_df, spark.range(1).toDF("node"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = [(n, n, 0) for n in range(1001)] + [
        (n + 5000, n + 1, 0) for n in range(1000)
    ]
    assert_rows(collect_rows(nearest_df), expected)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("comb")) < 250
