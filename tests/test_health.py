from collections import Counter
from statistics import median, median_low

from bookend.plans import health
from tests.support.build import DAY, HOUR, MINUTE, SECOND
from tests.support.model import group_by, hour_of, compute_lateness, mean
from tests.support.results import assert_rows, job


@job(health.partition_hot_keys)
def test_reports_top_three_hot_keys_per_partition(logs, result):
    partitions = group_by(logs.inputs, lambda r: r.place[:2])
    expected = []
    for (topic, partition), records in partitions.items():
        size, counts = len(records), Counter(
            r.key for r in records if r.key is not None
        )
        load = size / mean(
            len(group) for key, group in partitions.items() if key[0] == topic
        )
        for rank, key in enumerate(
            sorted(counts, key=lambda key: (-counts[key], key))[:3], start=1
        ):
            expected.append(
                (
                    topic,
                    partition,
                    rank,
                    key,
                    counts[key],
                    size,
                    counts[key] / size,
                    load,
                )
            )
    assert_rows(result, expected)


@job(health.lateness_profile)
def test_lateness_is_measured_within_partitions(logs, result):
    expected = []
    for topic, records in group_by(logs.inputs, lambda r: r.topic).items():
        lateness = compute_lateness(records).values()
        for allowed_ms in (0, SECOND, 10 * SECOND, MINUTE, 10 * MINUTE, HOUR, DAY):
            late = sum(ms > allowed_ms for ms in lateness)
            expected.append(
                (
                    topic,
                    allowed_ms,
                    len(records),
                    late,
                    late / len(records),
                    max(lateness),
                )
            )
    assert_rows(result, expected)


@job(health.producer_clock_skew)
def test_clock_skew_stats_exclude_missing_and_implausible_timestamps(logs, result):
    expected = []
    for producer, requests in group_by(logs.requests, lambda req: req.producer).items():
        skews = [
            req.ms - event_ms
            for req in requests
            if (event_ms := req.fields["eventTime"]) is not None
        ]
        plausible = [skew for skew in skews if abs(skew) <= DAY]
        counts = (
            len(requests),
            len(requests) - len(skews),
            len(skews) - len(plausible),
        )
        stats = (
            (min(plausible), median_low(plausible), max(plausible))
            if plausible
            else (None, None, None)
        )
        expected.append((producer, *counts, *stats))
    assert_rows(result, expected)


@job(health.traffic_anomalies)
def test_traffic_is_scored_against_hour_of_day_median(logs, result):
    expected = []
    for topic, records in group_by(logs.inputs, lambda r: r.topic).items():
        counts = Counter(hour_of(r.ms) for r in records)
        all_hours = range(min(counts), max(counts) + 1, HOUR)
        for hours in group_by(all_hours, lambda hour: hour % DAY).values():
            baseline = float(median(counts[hour] for hour in hours))
            median_abs_dev = median(abs(counts[hour] - baseline) for hour in hours)
            for hour in hours:
                score = (counts[hour] - baseline) / max(median_abs_dev, 1)
                anomaly = "spike" if score >= 5 else "drop" if score <= -5 else "normal"
                expected.append(
                    (
                        topic,
                        hour,
                        counts[hour],
                        baseline,
                        median_abs_dev,
                        score,
                        anomaly,
                    )
                )
    assert_rows(result, expected)


@job(health.failure_incidents)
def test_consecutive_high_failure_hours_form_one_incident(logs, result):
    incidents = []
    for hour, responses in group_by(logs.responses, lambda r: hour_of(r.ms)).items():
        failures = sum(r.status == "FAIL" for r in responses)
        if failures >= 2 and 10 * failures >= 3 * len(responses):
            if not incidents or hour_of(incidents[-1][-1].ms) != hour - HOUR:
                incidents.append([])
            incidents[-1] += responses

    last_success = {r.booking: r.ms for r in logs.responses if r.status == "SUCCESS"}
    expected = []
    for responses in incidents:
        failures = [r for r in responses if r.status == "FAIL"]
        last_failure = {r.booking: r.ms for r in failures if r.booking is not None}
        unrecovered = sum(
            last_success.get(booking, ms) <= ms for booking, ms in last_failure.items()
        )
        period = (hour_of(responses[0].ms), hour_of(responses[-1].ms) + HOUR)
        expected.append(
            (*period, len(responses), len(failures), len(last_failure), unrecovered)
        )
    assert_rows(result, expected)
