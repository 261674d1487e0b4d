import pytest

from bookend.plans import service
from bookend.plans.inputs import read_traffic
from bookend.sources.outputs import Outputs
from tests.support.build import (
    BOOKINGS,
    CONFIRMATIONS,
    REQUESTS,
    RESPONSES,
    request,
    response,
    log_row,
    write_data,
)
from tests.support.model import (
    booking_request,
    compact_json,
    confirmation,
    group_by,
    expected_dead_letters,
)
from tests.support.results import assert_rows, job, read_parquet_rows

POSITION_COLUMNS = ("partition_no", "record_offset")


def orphan_rows(logs):
    return [resp.raw for resp in logs.responses if resp not in logs.run.request_of]


@job(service.forward_booking_requests, twice=True)
def test_forwards_each_request_once_with_headers(logs, result):
    def build_expected_row(req):
        body = booking_request(req)
        return (
            *req.position,
            req.ms,
            req.booking,
            body["payload"],
            compact_json(**body),
        )

    assert_rows(result, map(build_expected_row, logs.requests))
    assert_rows(result.again, result)
    headers = [(BOOKINGS, *req.position, req.passed_headers) for req in logs.requests]
    assert_rows(result.table(BOOKINGS, "topic", *POSITION_COLUMNS, "headers"), headers)
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.log[REQUESTS]))


@job(service.publish_confirmations, twice=True)
def test_confirms_each_match_once_with_response_headers(logs, result):
    def build_expected_row(req, resp):
        value = compact_json(**confirmation(req, resp))
        return (
            *resp.position,
            req.payment,
            resp.ms,
            req.caller,
            resp.status,
            resp.trace,
            value,
        )

    assert_rows(result, [build_expected_row(req, resp) for req, resp in logs.run.pairs])
    assert_rows(result.again, result)
    headers = [(*resp.position, resp.passed_headers) for resp in logs.run.request_of]
    assert_rows(result.table(CONFIRMATIONS, *POSITION_COLUMNS, "headers"), headers)
    assert_rows(result.table("orphans"), orphan_rows(logs))
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.inputs))


@job(service.round_trip)
def test_round_trip_confirms_last_request_on_timestamp_tie(logs, result):
    latest = {(req.booking, req.ms): req for req in logs.requests}.values()
    expected = [
        (
            req.booking,
            req.ms,
            req.payment,
            req.caller,
            confirmation(req, req)["payload"],
            "SUCCESS",
        )
        for req in latest
    ]
    assert_rows(result, expected)
    assert (
        len(result.table(BOOKINGS))
        == len(result.table(RESPONSES))
        == len(logs.requests)
    )
    assert len(result.table("orphans")) == len(logs.requests) - len(latest)


@job(service.correlation_service_backfill, twice=True)
def test_backfill_accounts_for_every_record(logs, result):
    run = logs.run
    linked_records = run.request_of | run.answer_to | run.replaced_by

    def build_expected_row(record):
        linked_position = (
            linked_records[record].position
            if record in linked_records
            else (None, None)
        )
        outcome = run.outcome(record) if record.valid else "dead_letter"
        return (*record.place, record.booking, outcome, *linked_position)

    assert_rows(result, map(build_expected_row, logs.inputs))
    assert_rows(result.again, result)
    confirmed = [
        (compact_json(**confirmation(req, resp)).encode(),) for req, resp in run.pairs
    ]
    assert_rows(result.table(CONFIRMATIONS, "record_value"), confirmed)
    assert_rows(
        result.table(BOOKINGS, *POSITION_COLUMNS),
        [req.position for req in logs.requests],
    )
    pending = [
        (req.booking, *req.fields.values(), req.ms) for req in run.store.values()
    ]
    assert_rows(result.table("pending"), pending)
    assert_rows(result.table("orphans"), orphan_rows(logs))
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.inputs))


def test_backfill_resumes_after_failure_but_rejects_different_input(spark, tmp_path):
    rows = [request(0, 0, "p", "c"), response(0, 5, "p-b")]
    data = write_data(tmp_path / "data", rows)
    output = tmp_path / "out"
    output.mkdir()
    conflicting_file = output / CONFIRMATIONS
    conflicting_file.write_text("a file where the job needs a folder")
    with pytest.raises(Exception, match="not a directory"):
        service.correlation_service_backfill(spark, data, output)
    conflicting_file.unlink()

    service.correlation_service_backfill(spark, data, output)
    assert (
        len(read_parquet_rows(output / BOOKINGS))
        == len(read_parquet_rows(output / CONFIRMATIONS))
        == 1
    )

    updated_data = write_data(tmp_path / "more", [*rows, request(1, 9, "q", "d")])
    with pytest.raises(service.UnbalancedOutputError):
        service.correlation_service_backfill(spark, updated_data, output)


@job(service.strict_correlation_gate)
def test_strict_mode_reports_first_fatal_offset_per_partition(logs, result):
    def get_fatal_cause(record):
        if record.value is None:
            return "null_value"
        return (
            "orphan" if record.valid and logs.run.outcome(record) == "orphan" else None
        )

    expected = []
    for partition, records in group_by(logs.inputs, lambda r: r.place[:2]).items():
        fatal = [record for record in records if get_fatal_cause(record)]
        first_failure = (
            (fatal[0].offset, get_fatal_cause(fatal[0])) if fatal else (None, None)
        )
        safe_count = records.index(fatal[0]) if fatal else len(records)
        expected.append(
            (*partition, len(records), len(fatal), *first_failure, safe_count)
        )
    assert_rows(result, expected)
    assert result.table(CONFIRMATIONS) == []


def test_strict_mode_error_identifies_fatal_record(spark, tmp_path):
    rows = [request(0, 0, "p", "c"), response(7, 1, "p-b"), response(8, 2, "p-b")]
    checked_df = service.with_fatal_causes(
        read_traffic(spark, write_data(tmp_path / "data", rows))
    )
    with pytest.raises(
        service.FatalRecordError, match=f"orphan at {RESPONSES}.*offset 8"
    ):
        service.publish_strictly(checked_df, Outputs(spark, tmp_path / "out"))


def test_strict_mode_publishes_when_no_record_is_fatal(spark, tmp_path):
    malformed_row = log_row(REQUESTS, 1, 1, "p", "{made up and cut off")
    rows = [request(0, 0, "p", "c"), malformed_row, response(0, 2, "p-b")]
    data = write_data(tmp_path / "data", rows)
    report = service.strict_correlation_gate(spark, data, tmp_path / "out").collect()
    assert_rows(
        report,
        [(REQUESTS, 0, 2, 0, None, None, 2), (RESPONSES, 0, 1, 0, None, None, 1)],
    )
    assert read_parquet_rows(tmp_path / "out" / CONFIRMATIONS, "record_key") == [
        (b"p",)
    ]
