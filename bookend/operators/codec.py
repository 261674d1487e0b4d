"""Conversion between raw log records and typed rows, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from bookend.functions.bodies import (
    CORRUPT_RECORD_COLUMN,
    is_blank,
    is_integer_or_absent,
    is_json_object,
    is_canonical_json,
    to_parsable_json,
    parse_object,
    extract_canonical_field,
    to_service_json,
)
from bookend.functions.records import TYPE_HEADER, drop_header
from bookend.functions.sql import sql_list, named_columns, quoted
from bookend.sources.logs import LOG_COLUMNS
from bookend.topics import Topic


def decode(records: DataFrame, topic: Topic, value: str = "record_value") -> DataFrame:
    """Add the topic's fields as typed columns, and a ``reason`` that is null for valid records.

    The reason is ``empty`` for a null or blank value, ``malformed`` unless the value is valid UTF-8
    that starts with a strict JSON object, and ``bad_field`` for a non-integer time or a disallowed
    status. Missing fields are null, unknown fields are ignored, and duplicate keys take the last
    value. Non-string values in text fields are preserved verbatim. ``value`` is the column
    expression that holds the JSON bytes.
    """
    text = f"string({value})"
    parse_expr = parse_object(
        "_json", {field.name: field.type for field in topic.fields}
    )
    # Failed parses are slow, so skip text that cannot contain a JSON object.
    needs_parser = f"NOT _plain AND contains({text}, '}}') AND is_valid_utf8({text})"
    field_exprs = (
        f"if(_plain, {extract_canonical_field(text, field)}, _body.`{field.name}`) AS {field.column}"
        for field in topic.fields
    )
    validated = records.selectExpr(
        "*",
        f"{is_canonical_json(text, topic)} AS _plain",
        f"if({needs_parser}, {to_parsable_json(text, topic)}, NULL) AS _json",
        f"{parse_expr} AS _body",
        f"if(_plain, NULL, {_rejection_reason(text, topic)}) AS _reason",
    )
    # Spark inlines a regular column's expression into every filter on it. A generator blocks
    # predicate pushdown, so each value is validated only once.
    return validated.selectExpr(
        "* EXCEPT (_plain, _json, _body, _reason)",
        *field_exprs,
        "explode(array(_reason)) AS reason",
    )


def _rejection_reason(text: str, topic: Topic) -> str:
    """Build the SQL for why ``_body`` is invalid. Only failed typed parses are rechecked."""
    parse_failed = f"_body.{CORRUPT_RECORD_COLUMN} IS NOT NULL"
    invalid_value_checks = [
        f"_body.`{field.name}` NOT IN ({sql_list(*map(quoted, field.allowed))})"
        for field in topic.fields
        if field.allowed
    ]
    invalid_type_checks = [
        f"({parse_failed} AND NOT {is_integer_or_absent('_json', field.name)})"
        for field in topic.fields
        if field.type == "bigint"
    ]
    # Text fields accept any JSON value, so only a numeric field can make a well-formed object fail.
    is_well_formed = is_json_object("_json") if invalid_type_checks else "false"
    return f"""CASE WHEN _body IS NULL THEN if({is_blank(text)}, 'empty', 'malformed')
                    WHEN {parse_failed} AND NOT {is_well_formed} THEN 'malformed'
                    WHEN {" OR ".join(["false", *invalid_value_checks, *invalid_type_checks])} THEN 'bad_field' END"""


def valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return decoded.filter("reason IS NULL")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the unmodified raw records that failed validation, with their rejection reason."""
    return decoded.filter("reason IS NOT NULL").select(*LOG_COLUMNS, "reason")


def encode(messages: DataFrame, topic: Topic, *columns: str) -> DataFrame:
    """Serialize messages as log records for ``topic``, keyed by ``out_key``, keeping ``columns``.

    A file sink assigns no offsets, so each record inherits the partition, offset and timestamp of
    its source record. It also inherits the headers, except for the producer's class name.
    """
    return messages.select(
        *named_columns(
            record_offset="record_offset",
            partition_no="partition_no",
            topic=quoted(topic.name),
            record_ts="record_ts",
            record_key="binary(out_key)",
            record_value=f"binary({to_service_json(topic)})",
            headers=drop_header(TYPE_HEADER),
        ),
        *columns,
    )
