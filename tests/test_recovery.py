from bookend.plans import recovery
from tests.support.build import (
    BOOKINGS,
    CHANGELOG,
    CONFIRMATIONS,
    request,
    response,
    write_data,
)
from tests.support.model import ServiceRun, compact_json, group_by, hour_of
from tests.support.results import assert_rows, job, collect_rows


@job(recovery.restore_pending_store)
def test_restores_store_from_valid_changelog_records(logs, result):
    valid_changes = [r for r in logs.log[CHANGELOG] if r.valid or r.value is None]
    per_partition = {(r.key, r.partition): r for r in valid_changes}.values()
    latest = {
        r.key: r for r in sorted(per_partition, key=lambda r: (r.ms, r.partition))
    }.values()
    expected = [
        (r.key, *r.fields.values(), int.from_bytes(r.value[:8], "big", signed=True))
        for r in latest
        if r.valid
    ]
    assert_rows(result, expected)
    assert len(result.table("dead_letters")) == len(logs.log[CHANGELOG]) - len(
        valid_changes
    )


@job(recovery.publish_store_changelog)
def test_published_changelog_restores_pending_requests(spark, logs, result):
    partition_by_booking = {row.booking_id: row.partition_no for row in result}
    changes = (r for r in logs.events if logs.run.outcome(r) != "orphan")
    expected = [
        (partition, offset, r.ms, r.booking)
        + ((None, None) if r.is_response else (r.ms, compact_json(**r.fields)))
        for partition, group in group_by(
            changes, lambda r: partition_by_booking[r.booking]
        ).items()
        for offset, r in enumerate(group)
    ]
    assert_rows(result, expected)
    pending = [
        (req.booking, *req.fields.values(), req.ms) for req in logs.run.store.values()
    ]
    assert_rows(
        collect_rows(recovery.restore_pending_store(spark, result.output)), pending
    )


@job(recovery.resume_from_commits, twice=True)
def test_resume_publishes_only_uncommitted_records(logs, result):
    def is_uncommitted(record):
        committed_offset = logs.positions.get(
            ("correlator", record.topic, record.partition)
        )
        return committed_offset is None or record.offset >= committed_offset

    run = ServiceRun(sorted(logs.events, key=is_uncommitted))
    expected = [
        (
            *r.place,
            r.booking,
            run.outcome(r) if r.is_response else "forwarded",
            correlation_id,
        )
        for r in filter(is_uncommitted, logs.events)
        for correlation_id in [run.request_of.get(r, r).caller]
    ]
    assert_rows(result, expected)
    for topic, outcome in ((BOOKINGS, "forwarded"), (CONFIRMATIONS, "matched")):
        published = result.table(
            f"runs/batch=0/{topic}", "partition_no", "record_offset"
        )
        assert_rows(published, [row[1:3] for row in result if row.outcome == outcome])
    assert result.again == []
    assert [run_dir.name for run_dir in (result.output / "runs").iterdir()] == [
        "batch=0"
    ]


def test_second_resume_processes_new_records(spark, tmp_path):
    initial_rows = [request(0, 0, "p", "c")]
    recovery.resume_from_commits(
        spark, write_data(tmp_path / "then", initial_rows), tmp_path / "out"
    )
    updated_data = write_data(tmp_path / "now", [*initial_rows, response(0, 5, "p-b")])
    outcomes_df = recovery.resume_from_commits(spark, updated_data, tmp_path / "out")
    assert collect_rows(outcomes_df, "outcome", "correlation_id") == [("matched", "c")]


@job(recovery.merge_pending_table, twice=True)
def test_incremental_merges_produce_final_store(logs, result):
    table = {entry.booking_id: (*entry, "snapshot") for entry in logs.snapshot}
    for record in logs.events:
        table.pop(record.booking, None)
        if not record.is_response:
            table[record.booking] = (
                record.booking,
                *record.fields.values(),
                record.ms,
                "log",
            )
    assert_rows(result, table.values())
    assert_rows(result.again, result)


@job(recovery.export_pending_changes)
def test_hourly_changes_match_store_snapshot_diffs(logs, result):
    store, expected = {}, []
    for hour, records in group_by(logs.events, lambda r: hour_of(r.ms)).items():
        prev_store, store = store, ServiceRun(records, store).store
        expected += [
            (hour, booking, "delete", None, None)
            for booking in prev_store.keys() - store
        ]
        expected += [
            (
                hour,
                booking,
                "update" if booking in prev_store else "insert",
                req.caller,
                req.ms,
            )
            for booking, req in store.items()
            if prev_store.get(booking) is not req
        ]
    assert_rows(result, expected)
