"""Tests for multi-task micro-batches: shuffle behaviour, stored state and result consistency.

All payments and IDs are synthetic.
"""

import pytest

from bookend.operators.correlate import REPLAY_ORDERING, with_outcomes
from bookend.operators.lookup import BROADCAST_BYTES_CONF
from bookend.sources.folders import Folder
from bookend.sources.logs import SNAPSHOT_SCHEMA
from bookend.sources.outputs import Outputs
from bookend.streaming.batches import Batch, SeenPositions
from bookend.streaming.correlator import OUTCOMES, Correlator
from tests.support.build import START, deliver, frame, request, response
from tests.support.results import assert_rows, collect_rows

POSITIONS_SCHEMA = "topic string, partition_no int, record_offset bigint"


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled, so every batch is treated as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_batch_without_duplicates_is_not_shuffled(session, tmp_path):
    # Use a derived offset: Spark knows how ``id`` is partitioned and would skip a shuffle on it anyway.
    columns = ("'t' AS topic", "0 AS partition_no", "id % 400 AS record_offset")
    input_df = session.range(0, 400, 1, 4).selectExpr(*columns)
    with Batch(0, Outputs(session, tmp_path)) as batch:
        deduped_df = SeenPositions(Folder(session, tmp_path)).first_deliveries(
            input_df, batch
        )
        task_assignments = collect_rows(
            deduped_df, "record_offset", "spark_partition_id() AS task"
        )
    assert_rows(task_assignments, [(offset, offset // 100) for offset in range(400)])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplicates_within_and_across_batches(session, tmp_path, broadcast_bytes):
    session.conf.set(BROADCAST_BYTES_CONF, str(broadcast_bytes))
    offset_counts = {
        0: 1,
        1: 2,
        63: 2,
        64: 3,
        65: 1,
        128: 4,
        129: 3,
        130: 1,
        2**40: 1,
        None: 2,
    }
    rows = [
        ("t", 0, offset)
        for offset, count in offset_counts.items()
        for _ in range(count)
    ]
    rows += [("t", 1, 1), ("u", 0, 1), *[("t", None, 5), (None, 0, 5)] * 2]
    seen = SeenPositions(Folder(session, tmp_path))
    with Batch(0, Outputs(session, tmp_path)) as batch:
        deduped_rows = collect_rows(
            seen.first_deliveries(frame(session, POSITIONS_SCHEMA, rows), batch)
        )
    assert_rows(deduped_rows, list(set(rows)))
    with Batch(1, Outputs(session, tmp_path)) as batch:
        second_batch_df = frame(
            session, POSITIONS_SCHEMA, [*rows[:5], ("t", 0, 2), ("t", 0, 2)]
        )
        assert collect_rows(seen.first_deliveries(second_batch_df, batch)) == [
            ("t", 0, 2)
        ]


def test_batch_splits_hot_key_across_tasks_and_matches_replay(session, tmp_path):
    session.conf.set("spark.sql.shuffle.partitions", "10")
    events_df = session.range(40_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'busy' WHEN 1 THEN 'busy' ELSE string(id div 8) END AS booking_id",
        "timestamp_millis(id div 1000) AS record_ts",
        "id % 3 = 1 AS is_response",
        "0 AS partition_no",
        "id AS record_offset",
        "'p' AS payment_uid",
        "string(id) AS correlation_id",
    )
    job = Correlator(session, tmp_path / "in", tmp_path / "out", tmp_path / "state")
    columns = ("record_offset", "outcome", "prev.correlation_id")
    with Batch(0, job.outputs) as batch:
        correlated_df = job.settle(events_df, batch)
        batch.defer(job.remember, correlated_df, batch.number)
        responses_df = correlated_df.filter("is_response")
        outcomes = collect_rows(responses_df, *columns)
        tasks_df = responses_df.filter("booking_id = 'busy'").selectExpr(
            "spark_partition_id() AS task"
        )
        task_sizes = [
            size for _, size in collect_rows(tasks_df.groupBy("task").count())
        ]
    replayed_df = with_outcomes(
        events_df, ["correlation_id"], ordering=REPLAY_ORDERING
    ).filter("is_response")
    assert_rows(outcomes, collect_rows(replayed_df, *columns))
    assert max(task_sizes) < 2 * sum(task_sizes) / 10


def test_batch_larger_than_state_store_compacts_history(session, tmp_path):
    def process_batch(*rows):
        deliver(tmp_path / "in", *rows)
        create_job().catch_up()

    def create_job():
        return Correlator(
            session, tmp_path / "in", tmp_path / "out", tmp_path / "state"
        )

    store = create_job().store
    snapshot_rows = [
        ("a-b", 1, "a", "ca", "x", 2),
        ("b-b", 3, "b", "cb", "y", 4),
        (None, 5, "", "", "", 6),
    ]
    store.start_from_snapshot(frame(session, SNAPSHOT_SCHEMA, snapshot_rows))
    unchanged_rows = [(*entry, "snapshot") for entry in snapshot_rows[1:]]

    requests = request(0, 0, "c", "cc"), request(1, 1, "d", "cd")
    process_batch(*requests, response(0, 2, "a-b"), response(1, 3, None))
    assert store.versions().count() == 4
    assert_rows(collect_rows(store.read(before=0).drop("origin")), snapshot_rows)

    process_batch(response(2, 4, "c-b"))
    assert store.versions().count() == 5
    pending_row = ("d-b", START, "d", "cd", "x", START + 1, "log")
    assert_rows(collect_rows(store.read()), [*unchanged_rows, pending_row])

    process_batch(
        *(response(3 + n, 5 + n, f"{payment}-b") for n, payment in enumerate("acdde"))
    )
    assert store.versions().count() == 2
    assert_rows(collect_rows(store.read()), unchanged_rows)
    matched_df = create_job().outputs.read(OUTCOMES).filter("outcome = 'matched'")
    expected = [(0, "snapshot", "ca"), (2, "log", "cc"), (5, "log", "cd")]
    assert_rows(
        collect_rows(matched_df, "record_offset", "matched_from", "correlation_id"),
        expected,
    )
