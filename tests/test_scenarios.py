"""Test single-payment scenarios against hand-written expected outcomes."""

import pytest

from bookend.plans.matching import correlate, orphan_responses, pending_requests
from bookend.plans.service import correlation_service_backfill, round_trip
from tests.support.build import (
    BOOKINGS,
    CONFIRMATIONS,
    RESPONSES,
    request,
    response,
    write_data,
)
from tests.support.results import collect_rows, read_parquet_rows

# Each scenario is (events, confirmed correlation IDs, orphan reasons, pending correlation IDs).
# Events are one millisecond apart; each is a request's correlation ID or a response's status.
SCENARIOS = {
    "answered": ("a SUCCESS", "a", "", ""),
    "overwritten": ("a b SUCCESS", "b", "", ""),
    "retried in flight": ("a b SUCCESS SUCCESS", "b", "repeated", ""),
    "failure consumes": ("a FAIL SUCCESS", "a", "repeated", ""),
    "no status consumes": ("a NONE SUCCESS", "a", "repeated", ""),
    "key reused": ("a SUCCESS b SUCCESS", "a b", "", ""),
    "answered early": ("SUCCESS a", "", "early", "a"),
    "never requested": ("SUCCESS", "", "unknown", ""),
    "never answered": ("a b", "", "", "b"),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    rows = []
    for payment_id, (events, *_) in SCENARIOS.items():
        for ms, event in enumerate(events.split()):
            if event.isupper():
                status = None if event == "NONE" else event
                rows.append(
                    response(
                        len(rows), ms, f"{payment_id}-b", status, body_id="another-b"
                    )
                )
            else:
                rows.append(request(len(rows), ms, payment_id, event, event_time=-ms))
    rows += [response(100, 0, "tie-b"), request(101, 0, "tie", "a")]
    data = write_data(tmp_path_factory.mktemp("stories"), rows)
    return (
        collect_rows(correlate(spark, data), "booking_id", "correlation_id"),
        collect_rows(orphan_responses(spark, data), "booking_id", "reason"),
        collect_rows(pending_requests(spark, data), "booking_id", "correlation_id"),
    )


def get_payment_outcomes(outcomes, payment_id):
    return tuple(
        " ".join(
            sorted(
                value for booking_id, value in rows if booking_id == f"{payment_id}-b"
            )
        )
        for rows in outcomes
    )


@pytest.mark.parametrize("story", SCENARIOS)
def test_scenario_produces_expected_outcomes(outcomes, story):
    assert get_payment_outcomes(outcomes, story) == SCENARIOS[story][1:]


def test_request_precedes_response_on_timestamp_tie(outcomes):
    assert get_payment_outcomes(outcomes, "tie") == ("a", "", "")


def read_key_value_pairs(path):
    return [
        (record.record_key.decode(), record.record_value.decode())
        for record in read_parquet_rows(path)
    ]


def test_backfill_confirms_payment_from_booking_response(spark, tmp_path):
    rows = [request(0, 0, "payment-1", "corr-1"), response(0, 1000, "payment-1-b")]
    correlation_service_backfill(spark, write_data(tmp_path / "data", rows), tmp_path)
    booking = (
        '{"bookingRequestId":"payment-1-b","payload":"Booking request for payment-1"}'
    )
    confirmation = (
        '{"eventTime":1704067201000,"correlationId":"corr-1",'
        '"payload":"Posting complted for payment-1","status":"SUCCESS"}'
    )
    assert read_key_value_pairs(tmp_path / BOOKINGS) == [("payment-1-b", booking)]
    assert read_key_value_pairs(tmp_path / CONFIRMATIONS) == [
        ("payment-1", confirmation)
    ]


def test_round_trip_acknowledges_payment_automatically(spark, tmp_path):
    round_trip(
        spark, write_data(tmp_path / "data", [request(0, 0, "p1", "c1")]), tmp_path
    )
    ack = (
        '{"bookingRequestId":"p1-b","status":"SUCCESS","payload":"Successfully booked"}'
    )
    confirmation = (
        '{"eventTime":1704067200000,"correlationId":"c1",'
        '"payload":"Posting complted for p1","status":"SUCCESS"}'
    )
    assert read_key_value_pairs(tmp_path / RESPONSES) == [("p1-b", ack)]
    assert read_key_value_pairs(tmp_path / CONFIRMATIONS) == [("p1", confirmation)]
