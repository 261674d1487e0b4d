from collections import Counter
from itertools import pairwise

from bookend.plans import lifecycle
from tests.support.model import group_by, mean
from tests.support.results import assert_rows, job


@job(lifecycle.payment_lifecycle)
def test_each_requested_payment_has_one_summary(logs, result):
    def build_summary(booking):
        history = logs.histories[booking]
        requests = [record for record in history if not record.is_response]
        matched_responses = [
            record for record in history if record in logs.run.request_of
        ]
        start_ms = requests[0].ms
        final_response = logs.run.answer_to.get(requests[-1])
        return (
            booking,
            len(requests),
            len({req.caller for req in requests} - {None}),
            len(matched_responses),
            sum(resp.status == "FAIL" for resp in matched_responses),
            len(history) - len(requests) - len(matched_responses),
            start_ms,
            next(
                (
                    resp.ms - start_ms
                    for resp in matched_responses
                    if resp.status == "SUCCESS"
                ),
                None,
            ),
            (final_response.status or "NONE") if final_response else "PENDING",
        )

    assert_rows(result, map(build_summary, logs.requested))


@job(lifecycle.booking_state_history)
def test_state_history_versions_are_contiguous(logs, result):
    expected = []
    for booking, history in logs.histories.items():
        versions = [
            record for record in history if logs.run.outcome(record) != "orphan"
        ]
        for version, (record, successor) in enumerate(
            pairwise([*versions, None]), start=1
        ):
            state = (record.status or "NONE") if record.is_response else "PENDING"
            correlation_id = logs.run.request_of.get(record, record).caller
            expected.append(
                (
                    booking,
                    version,
                    state,
                    correlation_id,
                    record.ms,
                    successor and successor.ms,
                )
            )
    assert_rows(result, expected)


@job(lifecycle.retry_effectiveness)
def test_attempt_number_resets_after_success(logs, result):
    attempts = []
    for requests in group_by(logs.requests, lambda req: req.booking).values():
        attempt_no, prev_outcome = 1, "first"
        for prev_req, req in pairwise([None, *requests]):
            resp = logs.run.answer_to.get(req)
            succeeded = bool(resp) and resp.status == "SUCCESS"
            attempts.append(
                (
                    attempt_no,
                    prev_outcome,
                    succeeded,
                    req.ms - prev_req.ms if attempt_no > 1 else None,
                )
            )
            attempt_no = 1 if succeeded else attempt_no + 1
            prev_outcome = "first" if succeeded else "failed" if resp else "unanswered"

    expected = []
    for key, group in group_by(attempts, lambda attempt: attempt[:2]).items():
        successes = sum(attempt[2] for attempt in group)
        mean_backoff = mean(attempt[3] for attempt in group if attempt[3] is not None)
        expected.append(
            (*key, len(group), successes, successes / len(group), mean_backoff)
        )
    assert_rows(result, expected)


@job(lifecycle.flow_transitions)
def test_transitions_link_consecutive_steps(logs, result):
    def get_step(record, default):
        if record is None:
            return default
        return (record.status or "NONE") if record.is_response else "REQUEST"

    transitions = [
        (
            get_step(a, "START"),
            get_step(b, "END"),
            booking,
            b.ms - a.ms if a and b else None,
        )
        for booking, history in logs.histories.items()
        for a, b in pairwise([None, *history, None])
    ]
    outgoing = Counter(t[0] for t in transitions)
    expected = []
    for key, group in group_by(transitions, lambda t: t[:2]).items():
        mean_gap = mean(t[3] for t in group if t[3] is not None)
        expected.append(
            (
                *key,
                len(group),
                len({t[2] for t in group}),
                len(group) / outgoing[key[0]],
                mean_gap,
            )
        )
    assert_rows(result, expected)
