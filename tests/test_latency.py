from collections import Counter
from math import prod

from bookend.plans import latency
from tests.support.build import DAY, HOUR, MINUTE, SECOND
from tests.support.model import ms_to_date, group_by, mean
from tests.support.results import assert_rows, job


@job(latency.latency_percentiles)
def test_percentiles_use_exact_nearest_rank(logs, result):
    expected = []
    groups = group_by(
        logs.run.pairs, lambda pair: (ms_to_date(pair[1].ms), pair[1].status or "NONE")
    )
    for key, pairs in groups.items():
        latencies = sorted(resp.ms - req.ms for req, resp in pairs)
        percentiles = [
            latencies[-(-percent * len(latencies) // 100) - 1]
            for percent in (50, 95, 99)
        ]
        expected.append(
            (*key, len(latencies), *percentiles, latencies[-1], mean(latencies))
        )
    assert_rows(result, expected)


@job(latency.deadline_attainment)
def test_attainment_is_reported_at_every_grain(logs, result):
    entries = []
    for req in logs.requests:
        resp = logs.run.answer_to.get(req)
        day = str(ms_to_date(req.ms))
        outcome = (
            "unanswered"
            if not resp
            else "slow" if resp.ms - req.ms > 10_000 else "on_time"
        )
        entries += [
            ("day_producer", day, req.producer, outcome),
            ("day", day, "ALL", outcome),
            ("producer", "ALL", req.producer, outcome),
            ("total", "ALL", "ALL", outcome),
        ]
    expected = []
    for key, group in group_by(entries, lambda entry: entry[:3]).items():
        outcomes = Counter(entry[3] for entry in group)
        counts = (outcomes["on_time"], outcomes["slow"], outcomes["unanswered"])
        expected.append((*key, len(group), *counts, outcomes["on_time"] / len(group)))
    assert_rows(result, expected)


@job(latency.answer_time_curve)
def test_response_time_curve_matches_kaplan_meier_estimate(logs, result):
    end_events = logs.run.answer_to | logs.run.replaced_by
    expected = []
    for producer, requests in group_by(logs.requests, lambda req: req.producer).items():
        durations = {
            req: (end_events[req].ms if req in end_events else logs.now) - req.ms
            for req in requests
        }
        response_counts = Counter(
            durations[req] for req in requests if req in logs.run.answer_to
        )
        factors = {
            t: 1 - n / sum(d >= t for d in durations.values())
            for t, n in response_counts.items()
        }
        for horizon in (100, SECOND, 10 * SECOND, MINUTE, 5 * MINUTE, HOUR, DAY):
            answered = sum(n for t, n in response_counts.items() if t <= horizon)
            at_risk = sum(duration > horizon for duration in durations.values())
            survival_prob = prod(
                (factors[t] for t in response_counts if t <= horizon), start=1.0
            )
            expected.append((producer, horizon, answered, at_risk, survival_prob))
    assert_rows(result, expected)
