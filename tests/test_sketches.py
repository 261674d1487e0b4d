from collections import Counter

import pytest

from bookend.plans import sketches
from tests.support.model import ms_to_date, group_by
from tests.support.results import assert_rows, job


@job(sketches.approx_distinct_payments)
def test_distinct_payment_estimates_are_within_five_percent(logs, result):
    by_day = group_by(logs.requests, lambda req: ms_to_date(req.ms))
    assert_rows(
        [row[:2] for row in result],
        [(day, len(group)) for day, group in by_day.items()],
    )
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_requests = [
            req
            for date, group in by_day.items()
            if 0 <= (day - date).days < 7
            for req in group
        ]
        for estimate, requests in (
            (daily_estimate, by_day[day]),
            (weekly_estimate, weekly_requests),
        ):
            exact = len({req.payment for req in requests} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


@job(sketches.approx_latency_quantiles)
def test_quantile_rank_error_is_within_half_a_percent(logs, result):
    by_producer = group_by(logs.run.pairs, lambda pair: pair[0].producer)
    assert_rows(
        [row[:2] for row in result],
        [(name, len(group)) for name, group in by_producer.items()],
    )
    for producer, n, *estimates in result:
        latencies = sorted(resp.ms - req.ms for req, resp in by_producer[producer])
        for permille, estimate in zip((500, 900, 990), estimates):
            low = max((permille - 5) * n // 1000, 1)
            high = min((permille + 5) * n // 1000 + 1, n)
            assert latencies[low - 1] <= estimate <= latencies[high - 1]


@job(sketches.approx_hot_keys)
def test_reports_all_hot_keys_and_no_infrequent_keys(logs, result):
    counts = Counter(
        {booking: len(history) for booking, history in logs.histories.items()}
    )
    total = counts.total()
    assert {row.booking_id for row in result} >= {
        b for b in counts if counts[b] >= 0.005 * total
    }
    for booking, estimate, reported_total in result:
        assert reported_total == total
        assert counts[booking] >= 0.003 * total
        assert abs(estimate - counts[booking]) <= 0.002 * total


@job(sketches.approx_known_key_screen)
def test_membership_filter_is_compact_and_has_no_false_negatives(logs, result):
    known_ids = logs.requested | {entry.booking_id for entry in logs.snapshot}
    rejected_ids = {row.booking_id for row in result} | {None}
    assert not rejected_ids & known_ids
    assert (
        len({resp.booking for resp in logs.responses} - known_ids - rejected_ids) <= 2
    )
    assert_rows(
        result,
        [
            (*resp.position, resp.booking)
            for resp in logs.responses
            if resp.booking in rejected_ids
        ],
    )
    files = (result.output / "known_ids").rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) <= 4 * len(known_ids) + 8_000


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 10 = 0 THEN 'hot' WHEN id % 170 = 1 THEN 'warm' ELSE string(id) END"
    responses_df = spark.range(170_000).selectExpr(
        "id AS record_offset",
        "0 AS partition_no",
        "timestamp_millis(id) AS record_ts",
        f"binary({key_expr}) AS record_key",
        "binary('{}') AS record_value",
    )
    data = {
        "posting_requests": responses_df.limit(0),
        "booking_responses": responses_df,
    }
    estimates = {
        key: count for key, count, _ in sketches.approx_hot_keys(spark, data).collect()
    }
    assert estimates == pytest.approx({"hot": 17_000, "warm": 1_000}, abs=340)
