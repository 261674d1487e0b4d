from bookend.plans import matching
from bookend.sources.logs import LOG_COLUMNS
from tests.support.build import log_table, request, response
from tests.support.results import assert_rows, job, collect_rows


@job(matching.correlate)
def test_responses_are_matched_to_pending_request(logs, result):
    expected = [
        (
            *resp.position,
            *req.position,
            req.booking,
            req.payment,
            req.caller,
            resp.status,
        )
        + (req.ms, resp.ms, resp.ms - req.ms)
        for req, resp in logs.run.pairs
    ]
    assert_rows(result, expected)


@job(matching.pending_requests)
def test_pending_requests_match_final_store_state(logs, result):
    pending = logs.run.store.values()
    assert_rows(
        result,
        [(req.booking, *req.position, *req.fields.values(), req.ms) for req in pending],
    )


@job(matching.orphan_responses)
def test_orphan_responses_are_classified_and_stored_raw(logs, result):
    def classify_orphan(orphan):
        if orphan.booking is None:
            return "null_key"
        first_request = next(
            (r for r in logs.histories[orphan.booking] if not r.is_response), None
        )
        if first_request is None:
            return "unknown"
        return "early" if orphan.order < first_request.order else "repeated"

    orphans = [r for r in logs.responses if r not in logs.run.request_of]
    assert_rows(
        result,
        [(*r.position, r.ms, r.booking, r.status, classify_orphan(r)) for r in orphans],
    )
    assert_rows(
        result.table("orphan_responses", *LOG_COLUMNS), [r.raw for r in orphans]
    )


@job(matching.superseded_requests)
def test_superseded_requests_flag_whether_caller_was_answered(logs, result):
    answered = {
        (req.booking, req.caller)
        for req in logs.run.answer_to
        if req.caller is not None
    }
    expected = [
        (
            *req.position,
            req.booking,
            req.caller,
            replacement.caller,
            replacement.ms - req.ms,
        )
        + ((req.booking, req.caller) in answered,)
        for req, replacement in logs.run.replaced_by.items()
    ]
    assert_rows(result, expected)


def test_job_accepts_dataframes_instead_of_folder(spark):
    requests = log_table([request(0, 0, "p", "kept"), request(1, 1, "p", "left out")])
    data = {
        "posting_requests": spark.createDataFrame(requests).filter("record_offset = 0"),
        "booking_responses": spark.createDataFrame(log_table([response(0, 2, "p-b")])),
    }
    assert collect_rows(matching.correlate(spark, data), "correlation_id") == [
        ("kept",)
    ]


@job(matching.reconcile_live_with_replay)
def test_reports_requests_whose_live_and_replay_responses_differ(logs, result):
    def classify_diff(live, replay):
        if live and replay:
            return "other_response" if live.status == replay.status else "other_status"
        return "live_only" if live else "replay_only"

    def get_fields(resp):
        return (*resp.position, resp.status) if resp else (None,) * 3

    expected = [
        (
            *req.position,
            req.booking,
            req.caller,
            classify_diff(live, replay),
            *get_fields(live),
            *get_fields(replay),
        )
        for req in logs.requests
        for live, replay in [
            (logs.live_run.answer_to.get(req), logs.run.answer_to.get(req))
        ]
        if live is not replay
    ]
    assert_rows(result, expected)
