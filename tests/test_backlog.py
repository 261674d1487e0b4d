from collections import Counter

import pytest

from bookend.plans import backlog
from tests.support.build import DAY, HOUR
from tests.support.model import ServiceRun, ms_to_date, group_by, hour_of
from tests.support.results import assert_rows, job


@job(backlog.pending_aging)
def test_pending_requests_are_bucketed_by_age(logs, result):
    pending = [
        (req.producer, req.ms, req.fields["payload"]) for req in logs.run.store.values()
    ]
    if logs.events:
        snapshot_only = (
            entry for entry in logs.snapshot if entry.booking_id not in logs.histories
        )
        pending += [
            ("unknown", entry.stored_at, entry.payload) for entry in snapshot_only
        ]

    def get_age_bucket(ms):
        limits = {"under_1h": HOUR, "under_1d": DAY, "under_7d": 7 * DAY}
        return next(
            (name for name, limit in limits.items() if logs.now - ms < limit), "older"
        )

    expected = []
    for key, entries in group_by(
        pending, lambda entry: (entry[0], get_age_bucket(entry[1]))
    ).items():
        payload_bytes = sum(len((payload or "").encode()) for _, _, payload in entries)
        expected.append(
            (
                *key,
                len(entries),
                payload_bytes,
                max(logs.now - ms for _, ms, _ in entries),
            )
        )
    assert_rows(result, expected)


@job(backlog.backlog_peaks)
def test_hourly_backlog_matches_state_store_size(logs, result):
    pending_ids, size_by_timestamp = set(), {}
    for record in logs.events:
        (pending_ids.discard if record.is_response else pending_ids.add)(record.booking)
        size_by_timestamp[record.ms] = len(pending_ids)

    timestamps_by_hour = group_by(size_by_timestamp, hour_of)
    backlog_size, expected = 0, []
    for hour in range(
        min(timestamps_by_hour, default=1), max(timestamps_by_hour, default=0) + 1, HOUR
    ):
        sizes = {hour: backlog_size} | {
            ms: size_by_timestamp[ms] for ms in timestamps_by_hour[hour]
        }
        interval_ends = [*list(sizes)[1:], hour + HOUR]
        time_weighted_sum = sum(
            sizes[start] * (end - start) for start, end in zip(sizes, interval_ends)
        )
        backlog_size = sizes[max(sizes)]
        peak_at = max(sizes, key=sizes.get)
        expected.append(
            (hour, sizes[peak_at], peak_at, backlog_size, time_weighted_sum / HOUR)
        )
    assert_rows(result, expected)


@job(backlog.daily_control_totals)
def test_daily_totals_match_day_by_day_replay(logs, result):
    days = [record.ms // DAY for record in logs.inputs]
    store, expected = {}, []
    for day in range(min(days, default=1), max(days, default=0) + 1):
        records = [record for record in logs.events if record.ms // DAY == day]
        run = ServiceRun(records, store)
        type_counts = Counter(r.is_response for r in records)
        num_confirmed = len(run.pairs)
        num_orphans = type_counts[True] - num_confirmed
        daily_counts = (
            type_counts[False],
            type_counts[True],
            num_confirmed,
            len(run.replaced_by),
            num_orphans,
        )
        num_dead_letters = sum(record.ms // DAY == day for record in logs.invalid)
        expected.append(
            (
                ms_to_date(day * DAY),
                len(store),
                *daily_counts,
                num_dead_letters,
                len(run.store),
            )
        )
        store = run.store
    assert_rows(result, expected)


def test_balance_check_raises_on_unbalanced_totals(spark):
    totals_df = spark.sql(
        """SELECT DATE '2024-01-01' AS record_day, 0 AS opening_pending, 2 AS requests,
           1 AS responses, 1 AS confirmed, 0 AS superseded, 0 AS orphans, 0 AS closing_pending"""
    )
    with pytest.raises(Exception, match="2024-01-01 do not balance"):
        backlog.with_balance_check(totals_df).count()
