from hashlib import sha256
from math import sqrt

from bookend.plans import audit
from bookend.plans.matching import correlate
from tests.support.build import BOOKINGS, CONFIRMATIONS, request, write_data
from tests.support.model import (
    booking_request,
    compact_json,
    confirmation,
    group_by,
    text,
)
from tests.support.results import assert_rows, job, collect_rows


@job(audit.audit_taps)
def test_all_four_taps_capture_keys_and_values(logs, result):
    captured = [
        ("peek-request-source", req, req.key, req.fields) for req in logs.requests
    ]
    captured += [
        ("peek-request-sink", req, req.booking, booking_request(req))
        for req in logs.requests
    ]
    captured += [
        ("peek-response-source", resp, resp.key, resp.fields) for resp in logs.responses
    ]
    captured += [
        ("peek-response-sink", resp, req.payment, confirmation(req, resp))
        for req, resp in logs.run.pairs
    ]
    expected = [
        (tap, *r.position, key, compact_json(**body)) for tap, r, key, body in captured
    ]
    assert_rows(result, expected)


@job(audit.audit_consumed, twice=True)
def test_every_delivery_is_copied_unchanged(logs, result):
    def to_expected_row(r):
        size_and_hash = (
            (None, None)
            if r.value is None
            else (len(r.value), sha256(r.value).hexdigest())
        )
        return (
            *r.place,
            r.ms,
            r.deliveries,
            r.key,
            *size_and_hash,
            len(r.raw.headers or ()),
        )

    assert_rows(result, map(to_expected_row, logs.inputs))
    assert_rows(result.again, result)
    deliveries = [r.raw for r in logs.inputs for _ in range(r.deliveries)]
    assert_rows(result.table("audit_consumed"), deliveries)


def test_rerun_adds_redeliveries_to_audit_table(spark, tmp_path):
    record = request(0, 0, "p", "c")
    audit.audit_consumed(
        spark, write_data(tmp_path / "then", [record]), tmp_path / "out"
    )
    audit_df = audit.audit_consumed(
        spark, write_data(tmp_path / "now", [record] * 3), tmp_path / "out"
    )
    assert collect_rows(audit_df, "deliveries") == [(3,)]


@job(audit.audit_offsets, twice=True)
def test_reports_next_offset_per_partition(logs, result):
    expected = [
        (
            *partition,
            records[0].offset,
            records[-1].offset + 1,
            len(records),
            records[-1].ms,
        )
        for partition, records in group_by(logs.inputs, lambda r: r.place[:2]).items()
    ]
    assert_rows(result, expected)
    assert_rows(result.again, expected)


@job(audit.audit_produced)
def test_produced_records_are_listed_with_acks(logs, result):
    acks = group_by(
        (a for a in logs.acks if a.error_name is None), lambda ack: ack[1:4]
    )

    def to_expected_row(r):
        ack_times = {ack.acked_at for ack in acks[r.place]}
        first_ack = (
            (min(ack_times), min(ack_times) - r.ms) if ack_times else (None, None)
        )
        return (*r.place, r.ms, r.key, len(ack_times), *first_ack)

    assert_rows(
        result, map(to_expected_row, logs.log[BOOKINGS] + logs.log[CONFIRMATIONS])
    )


@job(audit.strip_type_header)
def test_only_the_type_header_is_stripped(logs, result):
    def to_expected_row(r):
        retained_headers = r.passed_headers
        decoded_headers = retained_headers and [
            h and h | {"header_value": text(h["header_value"])}
            for h in retained_headers
        ]
        return (
            *r.place,
            decoded_headers,
            len(r.raw.headers or ()) - len(retained_headers or ()),
        )

    assert_rows(result, map(to_expected_row, logs.inputs))
    output_rows = [row[:-1] for row in result.table("stripped")]
    assert_rows(
        output_rows, [r.raw._replace(headers=r.passed_headers) for r in logs.inputs]
    )


@job(audit.audit_sample)
def test_sample_contains_complete_histories_and_can_be_correlated(spark, logs, result):
    sampled_ids = {row.booking_id for row in result}
    num_bookings = len(logs.histories)
    assert abs(len(sampled_ids) - 0.05 * num_bookings) <= 1 + sqrt(num_bookings)
    assert_rows(
        result,
        [
            (*r.place, r.ms, booking_id)
            for booking_id in sampled_ids
            for r in logs.histories[booking_id]
        ],
    )
    pairs = collect_rows(
        correlate(spark, result.output), "response_offset", "request_offset"
    )
    assert_rows(
        pairs,
        [
            (resp.offset, req.offset)
            for req, resp in logs.run.pairs
            if req.booking in sampled_ids
        ],
    )
