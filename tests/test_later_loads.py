"""Tests for incremental loads: rerunning a job into the same output folder after new records arrive."""

import pytest

from bookend.plans import ingest, recovery, repair, service
from bookend.sources.outputs import Outputs
from bookend.streaming import relay, retries
from tests.support.build import (
    CONFIRMATIONS,
    HOUR,
    START,
    request,
    response,
    write_data,
)
from tests.support.results import assert_rows, collect_rows, read_parquet_rows

INITIAL_ROWS = [
    request(0, 0, "a", "1"),
    request(1, 10, "b", "2"),
    request(2, 2 * HOUR, "c", "3"),
    response(0, 20, "b-b"),
    response(1, 2 * HOUR, "nobody-b"),
]
NEWER_ROWS = [request(3, 3 * HOUR, "d", "4"), request(4, 3 * HOUR, "b", "5")]
NEWER_ROWS += [response(2, 4 * HOUR, "c-b")]
LATE_ROWS = [
    response(3, 5, "a-b"),
    request(5, HOUR, "nobody", "6"),
    request(6, 1, "d", "7"),
]


def run_twice(spark, tmp_path, job, added_rows, **options):
    """Run the job, rerun it with added rows, and return the second run's rows and input folder."""
    job(
        spark, write_data(tmp_path / "first", INITIAL_ROWS), tmp_path / "out", **options
    )
    full_data = write_data(tmp_path / "grown", INITIAL_ROWS + added_rows)
    return collect_rows(job(spark, full_data, tmp_path / "out", **options)), full_data


@pytest.mark.parametrize(
    ("job", "added", "options"),
    [
        (recovery.merge_pending_table, NEWER_ROWS + LATE_ROWS, {"loads": 2}),
        (ingest.repartition_requests, NEWER_ROWS + LATE_ROWS, {}),
        (ingest.ingest_requests, NEWER_ROWS + LATE_ROWS, {}),
        (recovery.publish_store_changelog, NEWER_ROWS, {}),
        (relay.topic_to_topic_stream, NEWER_ROWS, {"deliveries": 1}),
    ],
)
def test_incremental_run_matches_full_run(spark, tmp_path, job, added, options):
    rerun_rows, full_data = run_twice(spark, tmp_path, job, added, **options)
    assert_rows(rerun_rows, collect_rows(job(spark, full_data, **options)))


def test_rerunning_restatement_updates_stored_outcomes(spark, tmp_path):
    changes, _ = run_twice(
        spark, tmp_path, repair.restate_late_arrivals, NEWER_ROWS + LATE_ROWS
    )
    assert ("a-b", "pending", "confirmed") in [change[3:] for change in changes]
    outcomes_df = repair.get_outcome_table(Outputs(spark, tmp_path / "out")).read()
    outcomes = [
        outcome
        for (outcome,) in collect_rows(
            outcomes_df.sort("topic", "record_offset"), "outcome"
        )
    ]
    request_outcomes = ["confirmed"] * 3 + [
        "pending",
        "pending",
        "confirmed",
        "superseded",
    ]
    assert outcomes == ["matched"] * 4 + request_outcomes


def test_rejects_late_records_that_would_rewrite_changelog(spark, tmp_path):
    with pytest.raises(ValueError, match="does not continue"):
        run_twice(spark, tmp_path, recovery.publish_store_changelog, LATE_ROWS)


def test_rejects_new_records_after_end_of_input(spark, tmp_path):
    with pytest.raises(ValueError, match="has ended"):
        run_twice(
            spark, tmp_path, retries.retry_bursts_stream, NEWER_ROWS, deliveries=1
        )


def test_late_response_does_not_publish_duplicate_confirmation(spark, tmp_path):
    late_rows = [response(2, 15, "b-b")]
    published, _ = run_twice(
        spark, tmp_path, service.publish_confirmations, late_rows, clock="now()"
    )
    assert [row.record_offset for row in published] == [0]
    assert published[0].event_time > START + 24 * HOUR
    assert read_parquet_rows(tmp_path / "out" / CONFIRMATIONS, "record_offset") == [
        (0,)
    ]
    assert_rows(
        read_parquet_rows(tmp_path / "out" / "orphans", "record_offset"), [(1,), (2,)]
    )
