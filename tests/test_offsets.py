from collections import Counter
from itertools import pairwise

from bookend.plans import offsets
from tests.support.build import BOOKINGS, CONFIRMATIONS
from tests.support.model import ms_to_date, group_by, mean
from tests.support.results import assert_rows, job


def partitions(records):
    return group_by(records, lambda record: record.place[:2])


def groups(logs):
    return {commit.consumer_group for commit in logs.commits}


@job(offsets.offset_gaps)
def test_detects_offset_gaps_between_consecutive_records(logs, result):
    records = logs.inputs + logs.log[BOOKINGS] + logs.log[CONFIRMATIONS]
    expected = [
        (*partition, a.offset + 1, b.offset - 1, b.offset - a.offset - 1, a.ms, b.ms)
        for partition, partition_records in partitions(records).items()
        for a, b in pairwise(partition_records)
        if b.offset - a.offset > 1
    ]
    assert_rows(result, expected)


@job(offsets.consumer_lag)
def test_consumer_lag_counts_records_from_latest_committed_offset(logs, result):
    expected = []
    for group in groups(logs):
        for partition, records in partitions(logs.inputs).items():
            committed_offset = logs.positions.get((group, *partition))
            unconsumed = [
                r
                for r in records
                if committed_offset is None or r.offset >= committed_offset
            ]
            lag_bytes = sum(len(r.value or b"") for r in unconsumed)
            oldest_ms = min((r.ms for r in unconsumed), default=None)
            expected.append(
                (
                    group,
                    *partition,
                    committed_offset,
                    len(unconsumed),
                    lag_bytes,
                    oldest_ms,
                )
            )
    assert_rows(result, expected)


@job(offsets.commit_delay)
def test_commit_delay_uses_earliest_commit_past_record_offset(logs, result):
    commits = group_by(logs.commits, lambda commit: commit[:3])

    def get_commit_delay(group, r):
        covering_commits = (
            c for c in commits[group, r.topic, r.partition] if c.next_offset > r.offset
        )
        return min(
            (commit.committed_at - r.ms for commit in covering_commits), default=None
        )

    expected = []
    for group in groups(logs):
        for key, records in group_by(
            logs.inputs, lambda r: (r.topic, ms_to_date(r.ms))
        ).items():
            delays = [
                ms for r in records if (ms := get_commit_delay(group, r)) is not None
            ]
            stats = (len(records), len(delays), mean(delays), max(delays, default=None))
            expected.append((group, *key, *stats))
    assert_rows(result, expected)


@job(offsets.commit_rewinds)
def test_commit_rewinds_count_replayed_records(logs, result):
    by_partition = partitions(logs.inputs)
    expected = []
    for commit_key, commits in group_by(
        logs.commits, lambda commit: commit[:3]
    ).items():
        commit_pairs = pairwise(
            sorted((c.committed_at, c.next_offset) for c in commits)
        )
        for (_, from_offset), (committed_at, to_offset) in commit_pairs:
            if to_offset < from_offset:
                replayed = sum(
                    to_offset <= r.offset < from_offset
                    for r in by_partition[commit_key[1:]]
                )
                expected.append(
                    (*commit_key, committed_at, from_offset, to_offset, replayed)
                )
    assert_rows(result, expected)


@job(offsets.send_failures_and_losses)
def test_failures_and_losses_are_counted_per_day(logs, result):
    persisted = {r.place for r in logs.log[BOOKINGS] + logs.log[CONFIRMATIONS]}
    expected = []
    for key, acks in group_by(
        logs.acks, lambda ack: (ack.topic, ms_to_date(ack.acked_at))
    ).items():
        errors = Counter(ack.error_name for ack in acks if ack.error_name is not None)
        top_error = min(errors, key=lambda name: (-errors[name], name), default=None)
        acked = {
            ack[1:4] for ack in acks if ack.error_name is None and None not in ack[1:4]
        }
        failed = errors.total()
        expected.append(
            (
                *key,
                len(acks),
                failed,
                failed / len(acks),
                top_error,
                len(acked - persisted),
            )
        )
    assert_rows(result, expected)
