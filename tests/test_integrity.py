from collections import Counter
from itertools import takewhile

from bookend.plans import integrity
from tests.support.build import BOOKINGS, CHANGELOG, CONFIRMATIONS
from tests.support.model import FIELDS, JsonObject, group_by, format_payment_uid
from tests.support.results import assert_rows, job

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    JsonObject: "object",
    list: "array",
    type(None): "null",
}


def classify_finding(confirmed_status, extra_statuses):
    if [confirmed_status, *extra_statuses].count("SUCCESS") >= 2:
        return "double_booked"
    if "SUCCESS" in extra_statuses:
        return "hidden_success"
    return (
        "contradicted"
        if confirmed_status == "SUCCESS" and "FAIL" in extra_statuses
        else "harmless"
    )


@job(integrity.double_bookings)
def test_extra_responses_are_attributed_to_preceding_match(logs, result):
    expected = []
    for req, resp in logs.run.pairs:
        history = logs.histories[req.booking]
        later_records = history[history.index(resp) + 1 :]
        extra_statuses = [
            extra.status for extra in takewhile(lambda r: r.is_response, later_records)
        ]
        if extra_statuses:
            counts = (
                len(extra_statuses),
                extra_statuses.count("SUCCESS"),
                extra_statuses.count("FAIL"),
            )
            match = (*resp.position, req.booking, req.caller, resp.status)
            expected.append(
                (*match, *counts, classify_finding(resp.status, extra_statuses))
            )
    assert_rows(result, expected)


@job(integrity.key_body_mismatches)
def test_key_body_mismatches_flag_known_ids(logs, result):
    known_ids = logs.requested
    matched = logs.run.request_of
    expected = [
        (
            *r.position,
            r.key,
            r.body_id,
            r.key in known_ids,
            r.body_id in known_ids,
            r in matched,
        )
        for r in logs.responses
        if r.key != r.body_id
    ]
    assert_rows(result, expected)


@job(integrity.crossed_confirmations)
def test_crossed_confirmations_identify_intended_request(logs, result):
    by_trace, expected = {}, []
    for record in logs.events:
        req = logs.run.request_of.get(record)
        if not record.is_response:
            by_trace[record.trace] = (record.booking, record.caller)
        elif (
            req and None not in (req.trace, record.trace) and req.trace != record.trace
        ):
            intended = by_trace.get(record.trace, (None, None))
            expected.append((*record.position, record.booking, req.caller, *intended))
    assert_rows(result, expected)


@job(integrity.split_keys)
def test_split_keys_report_dominant_partition_and_misplaced_records(logs, result):
    expected = []
    for booking, responses in group_by(logs.responses, lambda r: r.booking).items():
        counts = Counter(r.partition for r in responses)
        if booking is not None and len(counts) > 1:
            dominant = min(
                counts, key=lambda partition: (-counts[partition], partition)
            )
            misplaced_ts = [r.ms for r in responses if r.partition != dominant]
            expected.append(
                (
                    booking,
                    len(counts),
                    len(responses),
                    dominant,
                    len(misplaced_ts),
                    min(misplaced_ts),
                )
            )
    assert_rows(result, expected)


@job(integrity.schema_drift)
def test_schema_drift_lists_each_top_level_field_and_type(logs, result):
    objects = [r for r in logs.inputs if r.members is not None]
    topic_counts = Counter(r.topic for r in objects)
    fields = [
        (r.topic, n, JSON_TYPES[type(v)], r.ms)
        for r in objects
        for n, v in r.members.items()
    ]
    expected = []
    for (topic, name, json_type), group in group_by(
        fields, lambda field: field[:3]
    ).items():
        timestamps = [field[3] for field in group]
        stats = (
            len(group),
            len(group) / topic_counts[topic],
            min(timestamps),
            max(timestamps),
        )
        expected.append((topic, name, json_type, *stats, name in FIELDS[topic]))
    assert_rows(result, expected)


@job(integrity.reconcile_published_outputs)
def test_sent_bookings_are_reconciled_with_confirmations_and_state_store(logs, result):
    sent = Counter(r.body_id for r in logs.valid(BOOKINGS) if r.body_id is not None)
    confirmed = Counter(
        f"{format_payment_uid(r.key)}-b" for r in logs.valid(CONFIRMATIONS)
    )
    latest_changes = {(r.key, r.partition): r for r in logs.log[CHANGELOG]}.values()
    stored = {r.key for r in latest_changes if r.value is not None}

    def reconcile(booking):
        difference = sent[booking] - confirmed[booking] - (booking in stored)
        status = (
            "unaccounted" if difference > 0 else "excess" if difference else "balanced"
        )
        return (
            booking,
            sent[booking],
            confirmed[booking],
            booking in stored,
            difference,
            status,
        )

    assert_rows(result, map(reconcile, {*sent, *confirmed, *stored}))
