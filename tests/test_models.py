from bisect import bisect_left, bisect_right
from collections import Counter
from math import isfinite, log1p
from statistics import median

import pytest

from bookend.plans import models
from tests.support.build import DAY, HOUR, request, response, write_data
from tests.support.model import group_by, hour_of, mean
from tests.support.results import assert_rows, job, collect_rows

SAMPLES = "sf0.001,sf0.01"


def get_cutoff_ms(logs, days_back):
    return (max((req.ms for req in logs.requests), default=0) // DAY - days_back) * DAY


def held_out(logs):
    """Return the training pairs matched before the cutoff and the holdout requests keyed by position."""
    cutoff = get_cutoff_ms(logs, 2)
    train_pairs = [(req, resp) for req, resp in logs.run.pairs if resp.ms < cutoff]
    return train_pairs, {req.position: req for req in logs.requests if req.ms >= cutoff}


def fit_producer_baseline(pairs, agg_fn):
    """Return a predictor of each producer's aggregate, using the overall aggregate for unseen producers."""
    by_producer = {
        name: agg_fn(group)
        for name, group in group_by(pairs, lambda p: p[0].producer).items()
    }
    overall = agg_fn(pairs)
    return lambda req: by_producer.get(req.producer, overall)


def area_under_roc(scores_and_labels):
    negatives = sorted(score for score, failed in scores_and_labels if failed is False)
    positives = (score for score, failed in scores_and_labels if failed)
    ranks = (
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return mean(ranks) / 2 / len(negatives)


@job(models.predict_booking_failure)
def test_predicts_failure_probability_for_each_holdout_request(logs, result):
    def get_label(req):
        resp = logs.run.answer_to.get(req)
        return resp and {"FAIL": True, "SUCCESS": False}.get(resp.status)

    expected = [(*req.position, get_label(req)) for req in held_out(logs)[1].values()]
    assert_rows([(*row[:2], row.failed) for row in result], expected)
    assert all(0 <= row.fail_probability <= 1 for row in result)


@job(models.predict_booking_failure, data="sf0.01")
def test_failure_model_beats_producer_failure_rate_baseline(logs, result):
    train_pairs, holdout = held_out(logs)
    train_pairs = [(req, resp) for req, resp in train_pairs if resp.status]
    baseline = fit_producer_baseline(
        train_pairs, lambda pairs: mean(resp.status == "FAIL" for _, resp in pairs)
    )
    baseline_auc = area_under_roc(
        [(baseline(holdout[row[:2]]), row.failed) for row in result]
    )
    assert area_under_roc([row[2:] for row in result]) > baseline_auc


@job(models.predict_response_latency)
def test_predicts_latency_for_each_holdout_request(logs, result):
    latencies = {req: resp.ms - req.ms for req, resp in logs.run.pairs}
    expected = [
        (*req.position, latencies.get(req)) for req in held_out(logs)[1].values()
    ]
    assert_rows([(*row[:2], row.actual_ms) for row in result], expected)
    assert all(isfinite(row.predicted_ms) and row.predicted_ms >= 0 for row in result)


@job(models.predict_response_latency, data=SAMPLES)
def test_latency_model_beats_producer_median_baseline(logs, result):
    train_pairs, holdout = held_out(logs)
    baseline = fit_producer_baseline(
        train_pairs, lambda pairs: median(resp.ms - req.ms for req, resp in pairs)
    )
    labelled_rows = [row for row in result if row.actual_ms is not None]

    def compute_log_mae(predict):
        return mean(
            abs(log1p(predict(row)) - log1p(row.actual_ms)) for row in labelled_rows
        )

    assert compute_log_mae(lambda row: row.predicted_ms) < compute_log_mae(
        lambda row: baseline(holdout[row[:2]])
    )


@job(models.forecast_request_volume)
def test_forecast_covers_48_hours_per_known_producer(logs, result):
    cutoff = get_cutoff_ms(logs, 1)
    counts = Counter((req.producer, hour_of(req.ms)) for req in logs.requests)
    expected = [
        (producer, hour, counts[producer, hour])
        for producer in {req.producer for req in logs.requests if req.ms < cutoff}
        for hour in range(cutoff, cutoff + 2 * DAY, HOUR)
    ]
    assert_rows([(*row[:2], row.actual) for row in result], expected)
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in result)


@job(models.forecast_request_volume, data=f"{SAMPLES},sf0.1")
def test_forecast_is_no_worse_than_hour_of_day_mean_baseline(logs, result):
    cutoff = get_cutoff_ms(logs, 1)
    days = cutoff // DAY - logs.requests[0].ms // DAY
    train_counts = Counter(
        (req.producer, hour_of(req.ms) % DAY)
        for req in logs.requests
        if req.ms < cutoff
    )
    baseline_mse = mean(
        (train_counts[r.producer, r.hour_start % DAY] / days - r.actual) ** 2
        for r in result
    )
    assert mean((row.forecast - row.actual) ** 2 for row in result) <= baseline_mse


@pytest.mark.parametrize(
    "model",
    [
        models.predict_booking_failure,
        models.predict_response_latency,
        models.forecast_request_volume,
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, tmp_path, model):
    def build_pair(offset, ms, status, latency_ms):
        req = request(
            offset, ms, f"p{offset}", "c", headers=[("producer", "ab"[offset % 2])]
        )
        return [req, response(offset, ms + latency_ms, f"p{offset}-b", status)]

    def run_model(status, latency_ms, holdout_ms):
        rows = [
            r
            for n in range(20)
            for r in build_pair(n, n * HOUR, "FAIL" if n % 4 else None, n)
        ]
        rows += [
            r
            for n in range(20, 30)
            for r in build_pair(n, holdout_ms, status, latency_ms)
        ]
        rows += build_pair(30, 0, "SUCCESS", 1) + build_pair(
            31, 0, status, 5 * DAY + latency_ms
        )
        return [
            row[:3]
            for row in collect_rows(model(spark, write_data(tmp_path / status, rows)))
        ]

    assert_rows(
        run_model("SUCCESS", 1, 5 * DAY), run_model("FAIL", HOUR, 5 * DAY + HOUR)
    )


def test_models_fit_thousands_of_low_volume_producers(spark, tmp_path):
    rows = []
    for offset in range(15_000):
        producer = offset % 3000
        ms = offset // 12_000 * 5 * DAY + offset
        latency_ms = 10 ** (1 + producer % 4) * (100 + offset % 7) // 100
        rows.append(
            request(
                offset, ms, f"p{offset}", "c", headers=[("producer", str(producer))]
            )
        )
        rows.append(
            response(
                offset,
                ms + latency_ms,
                f"p{offset}-b",
                ("FAIL", "SUCCESS")[producer % 2],
            )
        )
    data = write_data(tmp_path, rows)
    scores = collect_rows(
        models.predict_booking_failure(spark, data), "fail_probability", "failed"
    )
    latencies = collect_rows(
        models.predict_response_latency(spark, data), "predicted_ms", "actual_ms"
    )
    assert area_under_roc(scores) == 1
    assert (
        mean(abs(log1p(predicted) - log1p(actual)) for predicted, actual in latencies)
        < 0.03
    )


@pytest.mark.parametrize(("days", "bound"), [(14, 1.15), (21, 0.01)])
def test_forecast_does_not_clip_weekly_peak(spark, tmp_path, days, bound):
    timestamps = [
        day * DAY + 9 * HOUR
        for day in range(days)
        for _ in range(603 if day % 7 == 5 else 3)
    ]
    data = write_data(
        tmp_path, [request(n, ms, "p", "c") for n, ms in enumerate(timestamps)]
    )
    daily_mean = sum(ms < (days - 2) * DAY for ms in timestamps) / (days - 2)
    result = collect_rows(models.forecast_request_volume(spark, data))
    squared_error = sum((row.forecast - row.actual) ** 2 for row in result)
    assert squared_error <= bound * ((603 - daily_mean) ** 2 + (3 - daily_mean) ** 2)
