"""Tests for decoding and encoding, using single-edit mutations of well-formed records.

All values are synthetic, and most are deliberately malformed.
"""

import json

import pytest

from bookend.operators.codec import decode, encode, valid
from bookend.topics import (
    BOOKING_REQUESTS,
    BOOKING_RESPONSES,
    CONFIRMATIONS,
    POSTING_REQUESTS,
)
from tests.support.build import log_table, log_row
from tests.support.model import Record, compact_json
from tests.support.results import assert_rows, to_named_tuples, collect_rows

MUTATION_BYTES = [
    b"",
    b'"',
    b"\\",
    b",",
    b":",
    b"}",
    b"{",
    b" ",
    b"0",
    b"-",
    b"\n",
    b"\x7f",
    b"\xc3",
]
MUTATION_BYTES += ["é".encode(), b"\\u0001", b"9" * 8]


def valid_values(topic):
    """Yield valid record values whose string fields resemble JSON syntax or field names."""
    field_names = [field.name for field in topic.fields]
    for text in ("a", None, "", ":", "null,", "}", *field_names):
        typed_fields = {
            "eventTime": 1_700_000_000_000,
            "status": "FAIL" if text else None,
        }
        body = {name: typed_fields.get(name, text) for name in field_names}
        yield json.dumps(body, separators=(",", ":")).encode()


def generate_mutations(value):
    for index in range(len(value) + 1):
        for mutation in MUTATION_BYTES:
            yield value[:index] + mutation + value[index:]
            yield value[:index] + mutation + value[index + 1 :]


@pytest.mark.parametrize(
    "topic",
    [POSTING_REQUESTS, BOOKING_RESPONSES, BOOKING_REQUESTS, CONFIRMATIONS],
    ids=lambda topic: topic.table,
)
def test_decode_and_encode_match_strict_parser(spark, topic):
    seeds = list(valid_values(topic))
    values = sorted(
        {*seeds, *generate_mutations(seeds[0]), *generate_mutations(seeds[1])}
    )
    log = log_table(
        log_row(topic.name, offset, 0, None, value)
        for offset, value in enumerate(values)
    )
    records = [Record(raw, deliveries=1) for raw in to_named_tuples(log)]

    decoded_df = decode(spark.createDataFrame(log).repartition(2), topic)
    expected_reasons = [(r.value, None if r.valid else r.reason) for r in records]
    assert_rows(collect_rows(decoded_df, "record_value", "reason"), expected_reasons)

    encoded_df = encode(valid(decoded_df).selectExpr("*", "'' AS out_key"), topic)
    expected = [(r.offset, compact_json(**r.fields)) for r in records if r.valid]
    assert_rows(
        collect_rows(encoded_df, "record_offset", "string(record_value)"), expected
    )


def collect_decoded_requests(spark, values, *columns):
    log = log_table(
        log_row(POSTING_REQUESTS.name, n, 0, None, value)
        for n, value in enumerate(values)
    )
    decoded_df = decode(spark.createDataFrame(log), POSTING_REQUESTS)
    return collect_rows(decoded_df.orderBy("record_offset"), *columns)


def test_non_string_values_in_string_field_are_preserved_verbatim(spark):
    literals = [
        "1.50",
        "12345678.9",
        "12345678901234567890.123",
        "1e400",
        "-0",
        "7" * 1100,
        "true",
    ]
    literals += [f'{{ "a\\u0041}}" : [{literal} ,{{}}]\n}}' for literal in literals]
    literals += ["[" * 5000 + "]" * 5000]
    values = [f'{{"paymentUID" : {literal} ,"eventTime":3}} ]' for literal in literals]
    expected = [(literal, 3, None) for literal in literals]
    assert (
        collect_decoded_requests(spark, values, "payment_uid", "event_time", "reason")
        == expected
    )


def test_ignored_fields_have_no_size_limit(spark):
    ignored_fields = ['"x":' + '{"y":' * 1100 + "1" + "}" * 1100, '"x":' + "9" * 1100]
    ignored_fields += [f'"{"n" * 60_000}":1']
    values = [f'{{{field},"payload":"p"}}' for field in ignored_fields]
    assert (
        collect_decoded_requests(spark, values, "payload", "reason")
        == [("p", None)] * 3
    )


def test_validation_of_mutated_nested_values_matches_strict_parser(spark):
    nested = (
        b'{"payload":{"a":[1.5e1,{},"\\""],"b":[]},"eventTime":5,"paymentUID":[null]}'
    )
    values = sorted(
        {
            *generate_mutations(nested),
            *(nested[:n] + b"]" + nested[n:] for n in range(70)),
        }
    )
    log = log_table(
        log_row(POSTING_REQUESTS.name, 0, 0, None, value) for value in values
    )
    records = [Record(raw, deliveries=1) for raw in to_named_tuples(log)]
    expected = [
        (None, r.fields["payload"]) if r.valid else (r.reason, None) for r in records
    ]
    payload_expr = "if(reason IS NULL, payload, NULL)"
    assert collect_decoded_requests(spark, values, "reason", payload_expr) == expected
