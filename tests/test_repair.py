import re

from bookend.plans import repair
from bookend.sources.outputs import Outputs
from tests.support.build import HOUR, SECOND
from tests.support.model import (
    STRICT_JSON,
    ServiceRun,
    booking_request,
    compact_json,
    parse_fields,
)
from tests.support.results import assert_rows, job, collect_rows


def repair_fields(record):
    body = record.members
    if body is None:
        try:
            (body,) = STRICT_JSON.decode(record.value.decode())
        except (AttributeError, TypeError, ValueError):
            return None
    if not isinstance(body, dict):
        return None
    event_time = body.get("eventTime")
    status = body.get("status")
    if isinstance(event_time, str) and re.fullmatch("[0-9]{1,18}", event_time):
        body = body | {"eventTime": int(event_time)}
    if isinstance(status, str):
        body = body | {"status": status.strip(" ").encode().upper().decode()}
    return parse_fields(record.topic, body)


@job(repair.redrive_dead_letters, twice=True)
def test_redrives_repairable_dead_letters_and_quarantines_the_rest(logs, result):
    repaired = {r: fields for r in logs.invalid if (fields := repair_fields(r))}
    assert_rows(
        result, [(*r.place, r.ms, r.key, compact_json(**repaired[r])) for r in repaired]
    )
    assert_rows(result.again, result)
    quarantined = [(*r.raw, r.reason) for r in logs.invalid if r not in repaired]
    assert_rows(result.table("quarantine"), quarantined)


@job(repair.rematch_early_responses)
def test_matches_early_orphan_to_next_unanswered_request(logs, result):
    outcome = logs.run.outcome
    expected = [
        (
            *resp.position,
            *req.position,
            req.booking,
            req.caller,
            resp.status,
            req.ms - resp.ms,
        )
        for history in logs.histories.values()
        for resp, req in zip(history, history[1:])
        if outcome(resp) == "orphan" and outcome(req) in ("superseded", "pending")
        if req.ms - resp.ms <= 10 * SECOND
    ]
    assert_rows(result, expected)


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_matching_rule(response, booking_id):
    key = response.key
    if booking_id == response.body_id:
        return "body"
    if key is None:
        return None
    if booking_id.strip(" ").encode().lower() == key.strip(" ").encode().lower():
        return "folded"
    if booking_id == f"{key}-b":
        return "suffix"
    return "typo" if one_edit_apart(booking_id, key) else None


@job(repair.suggest_orphan_matches)
def test_suggestions_match_brute_force_comparison(logs, result):
    unanswered = [
        req for req in reversed(logs.requests) if req not in logs.run.answer_to
    ]
    expected = []
    for resp in (resp for resp in logs.responses if resp.booking not in logs.requested):
        candidates = [
            (find_matching_rule(resp, req.booking), req)
            for req in unanswered
            if 0 <= resp.ms - req.ms <= HOUR
        ]
        rules = ("body", "folded", "suffix", "typo")
        ranked = [
            (rule, req)
            for target in rules
            for rule, req in candidates
            if rule == target
        ]
        expected += [
            (*resp.position, rule, *req.position, req.booking)
            for rule, req in ranked[:1]
        ]
    assert_rows(result, expected)


@job(repair.resend_stale_requests, twice=True)
def test_stale_requests_are_resent_once(logs, result):
    def count_attempts(req):
        response_flags = [
            record.is_response for record in reversed(logs.histories[req.booking])
        ]
        return (response_flags + [True]).index(True)

    stale = [req for req in logs.run.store.values() if logs.now - req.ms > HOUR]
    values = {req: compact_json(**booking_request(req)) for req in stale}
    expected = [
        (req.booking, req.caller, logs.now - req.ms, count_attempts(req), values[req])
        for req in stale
    ]
    assert_rows(result, expected)
    resent = [(req.booking.encode(), values[req].encode()) for req in stale]
    assert_rows(result.table("resend", "record_key", "record_value"), resent)


@job(repair.restate_late_arrivals, twice=True)
def test_restated_table_matches_full_replay(spark, logs, result):
    on_time_run = ServiceRun(r for r in logs.events if r not in logs.late)
    old_outcomes = {
        r: "absent" if r in logs.late else on_time_run.outcome(r) for r in logs.events
    }
    changes = [
        (*r.place, r.booking, old_outcomes[r], logs.run.outcome(r)) for r in logs.events
    ]
    assert_rows(result, [change for change in changes if change[-2] != change[-1]])
    assert_rows(result.again, result)
    outcomes_df = repair.get_outcome_table(Outputs(spark, result.output)).read()
    assert_rows(
        collect_rows(outcomes_df),
        [(*r.place, r.booking, logs.run.outcome(r)) for r in logs.events],
    )
