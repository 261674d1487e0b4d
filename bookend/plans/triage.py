"""Dead-letter triage by error signatures derived from the raw record values."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.bodies import get_member_types
from bookend.functions.records import PRODUCER, VALUE_BYTES, decode_utf8
from bookend.functions.sql import sql_list, named_columns, quoted
from bookend.operators.codec import get_rejected_records
from bookend.plans.inputs import read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import RECORD_ID_COLUMNS, DataSource
from bookend.sources.outputs import Outputs
from bookend.topics import BOOKING_RESPONSES, EVENT_TIME, STATUS

# Patterns that classify the format of a malformed value; the first match takes precedence.
_FORMAT_PATTERNS = (
    ("binary data", r"^\s*[\x00-\x08\x0e-\x1f\x{fffd}]"),
    ("byte order mark", r"^\x{feff}"),
    ("object in single quotes", r"^\s*\{\s*'"),
    ("whole object", r"(?s)^\s*\{.*\}\s*\z"),
    ("object cut off", r"^\s*\{"),
    ("array of objects", r"^\s*\[\s*\{"),
    ("other array", r"^\s*\["),
    ("markup", r"^\s*<"),
    ("lone JSON value", r'^\s*("[^"]*"|-?[0-9][0-9.eE+-]*|true|false|null)\s*\z'),
    ("delimited fields", r"^[^\s;,|]*[;,|]"),
)


def with_error_signature(dead_letters_df: DataFrame) -> DataFrame:
    """Add ``look``, an error signature that excludes ids, amounts and timestamps.

    The signature gives the format of a malformed value and whether it is UTF-8, or the JSON type
    of an invalid field. There are only a few dozen distinct signatures, regardless of data volume.
    """
    text_expr = decode_utf8("record_value")
    format_cases = " ".join(
        f"WHEN {text_expr} RLIKE {quoted(pattern)} THEN '{label}'"
        for label, pattern in _FORMAT_PATTERNS
    )
    encoding_suffix = "if(is_valid_utf8(string(record_value)), '', ', not UTF-8')"
    field_name = (
        f"if(topic = '{BOOKING_RESPONSES.name}', '{STATUS.name}', '{EVENT_TIME.name}')"
    )
    field_type = f"try_element_at(filter({get_member_types(text_expr)}, m -> m.name = {field_name}), -1).type"
    signature_expr = f"""CASE WHEN record_value IS NULL THEN 'no value'
                    WHEN reason = 'empty' THEN 'blank'
                    WHEN reason = 'bad_field' THEN concat('bad ', {field_type}, ' in ', {field_name})
                    ELSE concat(CASE {format_cases} ELSE 'plain text' END, {encoding_suffix}) END"""
    return dead_letters_df.selectExpr("*", f"{signature_expr} AS look")


def cluster_dead_letters(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Group undecodable records by error signature, with one example per group.

    Operators can then examine a few causes instead of every record. Each dead letter is stored
    with its signature, so the records in a group can be queried.
    """
    dead_letters_df = with_error_signature(
        get_rejected_records(read_traffic(spark, data)).distinct()
    )
    stored_df = Outputs(spark, output_dir).replace("dead_letter_looks", dead_letters_df)
    example_expr = (
        f"struct({VALUE_BYTES} AS bytes, {sql_list(*RECORD_ID_COLUMNS)}, record_value)"
    )
    printable_value_expr = (
        rf"regexp_replace({decode_utf8('shortest.record_value')}, '\\p{{Cntrl}}', '?')"
    )
    return (
        stored_df.groupBy("look", "reason")
        .agg(
            *named_columns(
                records="count(*)",
                producers=f"count(DISTINCT {PRODUCER})",
                mean_bytes=f"avg({VALUE_BYTES})",
                first_seen="min(record_ts)",
                last_seen="max(record_ts)",
                shortest=f"min({example_expr})",
            )
        )
        .selectExpr(
            "row_number() OVER (ORDER BY records DESC, look) AS cluster_no",
            "* EXCEPT (shortest)",
            "records / sum(records) OVER () AS record_share",
            "shortest.topic AS example_topic",
            "shortest.partition_no AS example_partition",
            "shortest.record_offset AS example_offset",
            f"{printable_value_expr} AS example_value",
        )
    )
