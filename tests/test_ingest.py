from bookend.plans import ingest, stages
from tests.support.build import BOOKINGS, REQUESTS, RESPONSES
from tests.support.model import (
    booking_request,
    compact_json,
    confirmation,
    group_by,
    expected_dead_letters,
)
from tests.support.results import assert_rows, job, read_parquet_rows


@job(ingest.ingest_requests, twice=True)
def test_request_ingestion_is_idempotent_and_quarantines_invalid_records(logs, result):
    assert_rows(
        result,
        [
            (*req.position, req.ms, req.key, *req.fields.values())
            for req in logs.requests
        ],
    )
    assert_rows(result.again, result)
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.log[REQUESTS]))


@job(ingest.ingest_responses, twice=True)
def test_response_ingestion_is_idempotent_and_preserves_record_key(logs, result):
    assert_rows(
        result, [(*r.position, r.ms, r.key, *r.fields.values()) for r in logs.responses]
    )
    assert_rows(result.again, result)
    assert_rows(
        result.table("dead_letters"), expected_dead_letters(logs.log[RESPONSES])
    )


@job(ingest.dead_letters)
def test_dead_letters_include_raw_bytes_and_reason(logs, result):
    def value_to_hex(record):
        return None if record.value is None else record.value.hex()

    assert_rows(
        result,
        [(*r.place, r.ms, r.key, value_to_hex(r), r.reason) for r in logs.invalid],
    )
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.inputs))


@job(ingest.repartition_requests, twice=True)
def test_repartitioning_colocates_requests_by_booking_and_preserves_order(logs, result):
    partition_by_booking = {row.booking_id: row.target_partition for row in result}
    assert set(partition_by_booking.values()) <= set(range(16))
    expected = [
        (
            *r.position,
            r.ms,
            r.booking,
            partition_by_booking[r.booking],
            *r.fields.values(),
        )
        for r in logs.requests
    ]
    assert_rows(result, expected)
    assert_rows(result.again, result)

    files = sorted(
        (result.output / "posting.booking.repartition").glob("*/*/*.parquet")
    )
    rows_by_key = group_by(
        (row for file in files for row in read_parquet_rows(file)),
        lambda row: row.record_key,
    )
    for booking, requests in group_by(logs.requests, lambda r: r.booking).items():
        values = [row.record_value.decode() for row in rows_by_key[booking.encode()]]
        assert values == [compact_json(**r.fields) for r in requests]


@job(ingest.repartition_requests, data="sf0.01")
def test_repartitioning_distributes_bookings_evenly(result):
    bookings = {(row.target_partition, row.booking_id) for row in result}
    assert (
        max(map(len, group_by(bookings, lambda b: b[0]).values())) <= len(bookings) / 8
    )


@job(stages.rekey)
def test_rekey_derives_booking_id_from_body(logs, result):
    assert_rows(
        result, [(*req.position, req.key, req.booking) for req in logs.requests]
    )


@job(stages.booking_requests)
def test_each_request_produces_a_booking_request(logs, result):
    expected = [
        (*req.position, req.booking, *booking_request(req).values())
        for req in logs.requests
    ]
    assert_rows(result, expected)


@job(stages.acknowledge)
def test_acknowledgements_are_keyed_by_body_id(logs, result):
    ack_fields = ("SUCCESS", "Successfully booked")
    expected = [
        (*b.position, b.body_id, b.body_id, *ack_fields) for b in logs.valid(BOOKINGS)
    ]
    assert_rows(result, expected)


@job(stages.confirmations)
def test_each_match_produces_a_confirmation(logs, result):
    expected = [
        (*resp.position, req.payment, *confirmation(req, resp).values())
        for req, resp in logs.run.pairs
    ]
    assert_rows(result, expected)
