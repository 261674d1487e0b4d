import re

from bookend.operators.codec import get_rejected_records
from bookend.operators.traffic import decode_requests
from bookend.plans import triage
from tests.support.build import REQUESTS, log_table, log_row
from tests.support.model import group_by, text
from tests.support.results import assert_rows, job, collect_rows

# Synthetic malformed payloads, grouped by expected error signature.
VALUES_BY_SIGNATURE = {
    "no value": [None],
    "blank": [b"", b" \n"],
    "object cut off": [b'{"eventTime":17', b' {"paymentUID":"abc'],
    "object in single quotes": [b"{'a':1}", b"{ 'paymentUID':'p'}"],
    "whole object, not UTF-8": [b'{"note":"pr\xfcfen"}'],
    "array of objects": [b"[{}]", b'[{"a":1},{"a":2}]'],
    "lone JSON value": [b"17", b'"ok"', b"null"],
    "markup": [b"<fault code='5'/>"],
    "delimited fields": [b"ping;4;", b"ping;409;"],
    "plain text": [b"closed after 3 ms", b"closed after 4000 ms"],
    "binary data, not UTF-8": [b"\x00\xff\x10"],
    "bad string in eventTime": [b'{"eventTime":"today"}', b'{"eventTime":"12"}'],
    "bad number in eventTime": [b'{"eventTime":1.5}'],
}


def test_values_with_same_root_cause_share_error_signature(spark):
    cases = [
        (value, signature)
        for signature, values in VALUES_BY_SIGNATURE.items()
        for value in values
    ]
    log = log_table(
        log_row(REQUESTS, offset, 0, None, case[0]) for offset, case in enumerate(cases)
    )
    signatures_df = triage.with_error_signature(
        get_rejected_records(decode_requests(spark.createDataFrame(log)))
    )
    assert_rows(collect_rows(signatures_df, "record_value", "look"), cases)


@job(triage.cluster_dead_letters)
def test_assigns_all_dead_letters_to_bounded_number_of_clusters(logs, result):
    members = result.table(
        "dead_letter_looks", "topic", "partition_no", "record_offset", "look"
    )
    assert_rows(
        [member[:3] for member in members], [record.place for record in logs.invalid]
    )
    clusters = group_by(members, lambda member: member.look)
    assert_rows(
        [(c.look, c.records) for c in result],
        [(k, len(v)) for k, v in clusters.items()],
    )
    assert len(clusters) <= 25

    values_by_position = {record.place: text(record.value) for record in logs.invalid}
    for cluster in result:
        position = (
            cluster.example_topic,
            cluster.example_partition,
            cluster.example_offset,
        )
        assert (*position, cluster.look) in clusters[cluster.look]
        sanitized_value = values_by_position[position] and re.sub(
            r"[\x00-\x1f\x7f]", "?", values_by_position[position]
        )
        assert cluster.example_value == sanitized_value
