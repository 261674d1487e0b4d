"""Test the streaming jobs by replaying full logs in several batches, restarting after each."""

from collections import Counter

from bookend.streaming import (
    archive,
    consumers,
    correlator,
    disorder,
    expiry,
    loop,
    monitors,
    relay,
    retries,
    service,
)
from tests.support.build import BOOKINGS, CONFIRMATIONS, HOUR, MINUTE
from tests.support.model import (
    ServiceRun,
    booking_request,
    compact_json,
    confirmation,
    group_by,
    hour_of,
    expected_dead_letters,
)
from tests.support.results import assert_rows, job

POSITION_COLUMNS = ("partition_no", "record_offset")


def outcome_rows(run, responses):
    for resp in responses:
        req = run.request_of.get(resp, resp)
        yield (
            *resp.position,
            resp.ms,
            resp.booking,
            resp.status,
            run.outcome(resp),
            req.payment,
            req.caller,
        )


@job(service.correlation_service_stream, twice=True)
def test_service_publishes_each_record_exactly_once(logs, result):
    sent = [(BOOKINGS, req, req.booking, booking_request(req)) for req in logs.requests]
    sent += [
        (CONFIRMATIONS, resp, req.payment, confirmation(req, resp))
        for req, resp in logs.run.pairs
    ]
    assert_rows(
        result,
        [
            (out_topic, *r.position, r.ms, key, compact_json(**body), r.trace)
            for out_topic, r, key, body in sent
        ],
    )
    assert_rows(result.again, result)
    for topic in (BOOKINGS, CONFIRMATIONS):
        headers = [
            (*r.position, r.passed_headers)
            for out_topic, r, _, _ in sent
            if out_topic == topic
        ]
        assert_rows(result.table(topic, *POSITION_COLUMNS, "headers"), headers)
    orphans = [resp.raw for resp in logs.responses if resp not in logs.run.request_of]
    assert_rows(result.table("orphans"), orphans)
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.inputs))


@job(service.resume_from_snapshot_stream)
def test_snapshot_entries_are_confirmed_but_not_forwarded(logs, result):
    store = {
        e.booking_id: ("snapshot", e.payment_uid, e.correlation_id)
        for e in logs.snapshot
    }
    expected = []
    for r in logs.events:
        if r.is_response:
            entry = store.pop(r.booking, ("none", None, None))
            expected.append((*r.position, r.booking, r.status, *entry))
        else:
            store[r.booking] = ("log", r.payment, r.caller)
    assert_rows(result, expected)
    assert len(result.table(BOOKINGS)) == len(logs.requests)


@job(correlator.correlate_stream)
def test_streaming_outcomes_match_single_run(logs, result):
    assert_rows(result, outcome_rows(logs.run, logs.responses))


@job(correlator.correlate_live_order_stream)
def test_live_order_follows_broker_arrival_order(logs, result):
    assert_rows(result, outcome_rows(logs.live_run, logs.responses))


@job(relay.topic_to_topic_stream)
def test_two_stages_write_repartition_topic_and_both_output_topics(logs, result):
    repartition_topic = "posting.booking.repartition"
    partition_by_key = {
        row.out_key: row.target_partition
        for row in result
        if row.out_topic == repartition_topic
    }
    sent = [
        (repartition_topic, req, req.booking, req.fields, partition_by_key[req.booking])
        for req in logs.requests
    ]
    sent += [
        (BOOKINGS, req, req.booking, booking_request(req), None)
        for req in logs.requests
    ]
    sent += [
        (CONFIRMATIONS, resp, req.payment, confirmation(req, resp), None)
        for req, resp in logs.run.pairs
    ]
    assert set(partition_by_key.values()) <= set(range(16))
    assert_rows(
        result,
        [
            (topic, *r.position, key, compact_json(**body), r.trace, partition)
            for topic, r, key, body, partition in sent
        ],
    )
    dead_letters = result.table("rekeyed/dead_letters") + result.table(
        "service/dead_letters"
    )
    assert_rows(dead_letters, expected_dead_letters(logs.inputs))


@job(correlator.pending_requests_stream)
def test_saved_state_contains_pending_requests(logs, result):
    assert_rows(
        result,
        [
            (req.booking, req.payment, req.caller, req.ms)
            for req in logs.run.store.values()
        ],
    )


@job(disorder.correlate_disordered_stream)
def test_reorders_out_of_order_events_and_quarantines_late_records(logs, result):
    run = ServiceRun(record for record in logs.events if record not in logs.late)
    expected = [
        (
            *resp.position,
            resp.booking,
            resp.status,
            outcome,
            run.request_of.get(resp, resp).caller,
        )
        for resp in logs.responses
        for outcome in ["late" if resp in logs.late else run.outcome(resp)]
    ]
    assert_rows(result, expected)
    assert_rows(
        result.table("late", "topic", *POSITION_COLUMNS),
        [record.place for record in logs.late],
    )


@job(expiry.expire_pending_stream)
def test_requests_resolve_or_expire_by_deadline(logs, result):
    closed_by = logs.run.answer_to | logs.run.replaced_by
    expected = []
    on_time = set()
    for req in logs.requests:
        deadline = req.ms + 5 * MINUTE
        successor = closed_by.get(req)
        request_fields = (*req.position, req.booking, req.caller)
        if successor and successor.ms <= deadline:
            on_time.add(successor)
            expected.append(
                (*request_fields, logs.run.outcome(req), successor.status, successor.ms)
            )
        elif logs.now > deadline:
            expected.append((*request_fields, "expired", None, deadline))
    assert_rows(result, expected)
    assert_rows(
        result.table("orphans"),
        [resp.raw for resp in logs.responses if resp not in on_time],
    )


@job(consumers.acknowledge_bookings_stream)
def test_each_booking_request_is_acknowledged_once(logs, result):
    def build_ack(b):
        payload = "Successfully booked"
        return compact_json(
            bookingRequestId=b.body_id, status="SUCCESS", payload=payload
        )

    assert_rows(
        result,
        [(*b.position, b.ms, b.body_id, build_ack(b)) for b in logs.valid(BOOKINGS)],
    )
    assert_rows(result.table("dead_letters"), expected_dead_letters(logs.log[BOOKINGS]))


@job(consumers.land_confirmations_stream, twice=True)
def test_ingests_every_delivered_confirmation(logs, result):
    delivered = [c for c in logs.log[CONFIRMATIONS] for _ in range(c.deliveries)]
    expected = [
        (*c.position, c.ms, c.key, *c.fields.values()) for c in delivered if c.valid
    ]
    assert_rows(result, expected)
    assert_rows(result.again, expected)
    assert_rows(result.table("dead_letters"), expected_dead_letters(delivered))


@job(consumers.upsert_payment_status_stream)
def test_upserts_status_from_latest_confirmation(logs, result):
    keyed = [c for c in logs.valid(CONFIRMATIONS) if c.key is not None]
    latest = {c.key: c for c in sorted(keyed, key=lambda c: c.order)}.values()
    expected = [
        (c.key, c.status, c.caller, c.fields["eventTime"], c.ms, *c.position)
        for c in latest
    ]
    assert_rows(result, expected)
    assert len(result.table("dead_letters")) == len(logs.log[CONFIRMATIONS]) - len(
        keyed
    )


@job(loop.round_trip_stream)
def test_round_trip_finishes_with_every_request_acknowledged(logs, result):
    requests = group_by(logs.requests, lambda req: req.booking)
    expected = [
        (b, len(group), len(group), group[-1].caller, False)
        for b, group in requests.items()
    ]
    assert_rows([(*row[:3], *row[5:]) for row in result], expected)
    assert all(row.confirmed >= 1 for row in result)
    assert all(row.confirmed + row.orphans == row.acknowledged for row in result)


@job(retries.dedupe_requests_stream)
def test_deduplicates_requests_resent_within_one_hour(logs, result):
    last_sent_ms, expected, duplicates = {}, [], []
    for req in logs.requests:
        dedup_key = (req.booking, req.caller)
        is_duplicate = (
            req.caller
            and dedup_key in last_sent_ms
            and req.ms - last_sent_ms[dedup_key] <= HOUR
        )
        (duplicates if is_duplicate else expected).append(
            (*req.position, req.ms, *dedup_key)
        )
        last_sent_ms[dedup_key] = req.ms
    assert_rows(result, expected)
    assert_rows(
        result.table("duplicates", *POSITION_COLUMNS),
        [entry[:2] for entry in duplicates],
    )


@job(retries.retry_bursts_stream)
def test_reports_bursts_of_three_or_more_requests(logs, result):
    bursts = []
    for requests in group_by(logs.requests, lambda req: req.booking).values():
        for prev_req, req in zip([None, *requests], requests):
            if prev_req is None or req.ms - prev_req.ms > 5 * MINUTE:
                bursts.append([])
            bursts[-1].append(req)
    expected = [
        (
            burst[0].booking,
            burst[0].ms,
            burst[-1].ms,
            len(burst),
            len({req.caller for req in burst} - {None}),
        )
        for burst in bursts
        if len(burst) >= 3
    ]
    assert_rows(result, expected)


@job(monitors.throughput_windows_stream)
def test_hourly_windows_include_late_records(logs, result):
    expected = []
    for key, group in group_by(logs.inputs, lambda r: (r.topic, hour_of(r.ms))).items():
        sizes = [len(r.value or b"") for r in group]
        error_counts = (
            sum(not r.valid for r in group),
            sum(r.key is None for r in group),
        )
        expected.append((*key, len(group), *error_counts, sum(sizes), max(sizes)))
    assert_rows(result, expected)


@job(monitors.failure_alerts_stream)
def test_alerts_on_every_sliding_window_with_high_failure_rate(logs, result):
    slide_ms = 15 * MINUTE
    totals = Counter()
    failures = Counter()
    for resp in logs.run.request_of:
        window_starts = [(resp.ms // slide_ms - i) * slide_ms for i in range(4)]
        totals.update(window_starts)
        failures.update(window_starts if resp.status == "FAIL" else ())
    expected = [
        (start, start + HOUR, totals[start], failed, failed / totals[start])
        for start, failed in failures.items()
        if failed >= 2 and 10 * failed >= 3 * totals[start]
    ]
    assert_rows(result, expected)


@job(monitors.trace_join_stream)
def test_joins_on_trace_id_within_five_minutes(logs, result):
    responses_by_trace = group_by(logs.responses, lambda resp: resp.trace)
    expected = []
    for req in (req for req in logs.requests if req.trace is not None):
        matches = [
            (*req.position, *resp.position, req.trace, resp.status, resp.ms - req.ms)
            for resp in responses_by_trace[req.trace]
            if 0 <= resp.ms - req.ms <= 5 * MINUTE
        ]
        expected += matches or [(*req.position, -1, -1, req.trace, None, None)]
    assert_rows(result, expected)


@job(archive.audit_consumed_stream)
def test_archive_contains_every_delivery_before_reported_offsets(logs, result):
    expected = [
        (*partition, group[-1].offset + 1, sum(r.deliveries for r in group))
        for partition, group in group_by(logs.inputs, lambda r: r.place[:2]).items()
    ]
    assert_rows(result, expected)
    deliveries = [r.raw for r in logs.inputs for _ in range(r.deliveries)]
    assert_rows(result.table("audit_consumed"), deliveries)
    assert not (result.output / "state" / "replay").exists()
