"""Data integrity checks for correlation assumptions and published outputs."""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.bodies import (
    is_canonical_json,
    get_member_types,
    get_canonical_member_types,
)
from bookend.functions.records import KEY_TEXT, TRACE
from bookend.functions.sql import sql_list, named_columns, quoted, union_by_name
from bookend.operators.codec import valid
from bookend.operators.correlate import (
    MATCHED,
    ORPHAN,
    REPLAY_ORDERING,
    with_latest_request,
    with_previous,
)
from bookend.operators.lookup import lookup, salted_lookup
from bookend.operators.messages import to_booking_id
from bookend.operators.positions import count_records
from bookend.operators.sequence import (
    cumulative_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from bookend.operators.traffic import REPLAY_ORDER, events
from bookend.plans.inputs import read_decoded, read_events, read_responses
from bookend.sources.logs import (
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_log,
)
from bookend.sources.scratch import keep
from bookend.topics import (
    BOOKING_REQUESTS,
    CONFIRMATIONS,
    INPUT_TOPICS,
    STORE_CHANGELOG,
    Topic,
)


def double_bookings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find confirmations followed by extra responses for the booking before any new request.

    The finding is ``double_booked`` for two or more successes, ``hidden_success`` for a success
    never reported to the caller, ``contradicted`` for a failure after a confirmed success, and
    otherwise ``harmless``.
    """
    consecutive_responses = with_adjacent_rows(
        read_events(spark, data, "correlation_id", "status"),
        REPLAY_ORDERING,
        previous=("is_response", "correlation_id"),
        following=("is_response",),
        among="is_response AND booking_id IS NOT NULL",
        where=f"prev.is_response OR ({MATCHED} AND next.is_response)",
    )
    confirmation_expr = f"if({MATCHED}, struct({sql_list(*REPLAY_ORDER)}, prev.correlation_id, status), NULL)"
    with_confirmation = with_window_aggregates(
        keep(consecutive_responses),
        REPLAY_ORDERING,
        confirmed=cumulative_agg("max", confirmation_expr),
    )
    return (
        with_confirmation.filter(f"{ORPHAN} AND confirmed IS NOT NULL")
        .groupBy(
            "confirmed.partition_no",
            "confirmed.record_offset",
            "booking_id",
            "confirmed.correlation_id",
            *named_columns(confirmed_status="confirmed.status"),
        )
        .agg(
            *named_columns(
                extra_responses="count(*)",
                extra_successes="count_if(status = 'SUCCESS')",
                extra_failures="count_if(status = 'FAIL')",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN extra_successes + int(confirmed_status <=> 'SUCCESS') >= 2
                        THEN 'double_booked'
                    WHEN extra_successes > 0 THEN 'hidden_success'
                    WHEN confirmed_status = 'SUCCESS' AND extra_failures > 0 THEN 'contradicted'
                    ELSE 'harmless' END AS finding""",
        )
    )


def key_body_mismatches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find responses whose key and body have different booking ids.

    Correlation uses the key, so such a response may have confirmed the wrong payment.
    """
    is_mismatch = "is_response AND NOT booking_id <=> booking_request_id"
    booking_events = read_events(spark, data, "booking_request_id")
    sequenced = keep(
        with_previous(booking_events, among=f"NOT is_response OR ({is_mismatch})")
    )
    requested_ids = sequenced.filter("NOT is_response").selectExpr(
        "booking_id AS id", "true AS is_known"
    )
    mismatches = sequenced.filter("is_response").selectExpr(
        *POSITION_COLUMNS,
        "booking_id AS key_text",
        "booking_request_id AS body_id",
        f"{MATCHED} AS caused_confirmation",
    )
    exploded_ids = mismatches.selectExpr("*", "explode(array(key_text, body_id)) AS id")
    return (
        salted_lookup(exploded_ids, requested_ids.distinct(), ["id"])
        .groupBy(*POSITION_COLUMNS, "key_text", "body_id")
        .agg(
            *named_columns(
                key_known="any(is_known AND id = key_text) IS TRUE",
                body_known="any(is_known AND id = body_id) IS TRUE",
                caused_confirmation="any(caused_confirmation)",
            )
        )
    )


def crossed_confirmations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find confirmations whose response was matched to the wrong request.

    A response echoes its request's trace header. If the matched request has a different trace, the
    intended request is the latest earlier one with the response's trace, across all bookings.
    """
    sequenced = with_previous(
        read_events(spark, data, "correlation_id", f"{TRACE} AS trace"),
        "correlation_id",
        "trace",
        among="trace IS NOT NULL",
        where=f"NOT is_response OR ({MATCHED} AND trace <> prev.trace)",
    )
    sequenced = keep(sequenced)
    mismatched_traces = sequenced.filter("is_response").select("trace").distinct()
    affected_events = lookup(sequenced, mismatched_traces, ["trace"], "semi")
    return with_latest_request(
        affected_events, "trace", "booking_id", "correlation_id"
    ).selectExpr(
        *POSITION_COLUMNS,
        "booking_id",
        "prev.correlation_id AS confirmed_correlation_id",
        "request.booking_id AS intended_booking_id",
        "request.correlation_id AS intended_correlation_id",
    )


def split_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find bookings whose responses arrived in more than one partition.

    A consumer with partition-local state would miss responses outside ``home_partition``, the
    partition with the most responses for the booking. Ties go to the lowest partition number.
    """
    rank_window = "PARTITION BY booking_id ORDER BY responses DESC, partition_no"
    return (
        events(read_responses(spark, data))
        .filter("booking_id IS NOT NULL")
        .groupBy("booking_id", "partition_no")
        .agg(*named_columns(responses="count(*)", first_ts="min(record_ts)"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) > 1 AS is_stray")
        .groupBy("booking_id")
        .agg(
            *named_columns(
                partition_count="int(count(*))",
                responses="sum(responses)",
                home_partition="min(partition_no) FILTER (WHERE NOT is_stray)",
                stray_responses="sum(responses) FILTER (WHERE is_stray)",
                first_stray_ts="min(first_ts) FILTER (WHERE is_stray)",
            )
        )
        .filter("partition_count > 1")
    )


def _with_json_members(log: DataFrame, topic: Topic) -> DataFrame:
    """Extract top-level JSON field names and types into ``members`` (null for non-objects)."""
    json_text = "string(record_value)"
    members_expr = f"""CASE WHEN {is_canonical_json(json_text, topic)} THEN {get_canonical_member_types(json_text, topic)}
                       WHEN is_valid_utf8({json_text}) THEN {get_member_types(json_text)}
                  END AS members"""
    return log.selectExpr(*RECORD_ID_COLUMNS, "record_ts", members_expr)


def schema_drift(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report the top-level fields and JSON types observed in each input topic.

    Decoding ignores unknown and misspelled fields, so they only show up here. Every record that
    contains a JSON object is counted, even if its timestamp or status is invalid.
    """
    records = (
        _with_json_members(read_log(spark, data, topic), topic)
        for topic in INPUT_TOPICS
    )
    # Pre-aggregate by observed schema so members are exploded only once per schema.
    schema_counts = count_records(
        union_by_name(*records),
        ("topic", "members"),
        first_seen=("min", "record_ts"),
        last_seen=("max", "record_ts"),
    )
    schema_counts = keep(schema_counts).filter("members IS NOT NULL")
    topic_totals = schema_counts.groupBy("topic").agg(
        *named_columns(taken="sum(records)")
    )
    field_aggs = named_columns(
        records="sum(records)", first_seen="min(first_seen)", last_seen="max(last_seen)"
    )
    field_stats = (
        schema_counts.selectExpr(
            "*", "posexplode(reverse(members)) AS (from_end, member)"
        )
        .filter("from_end + 1 = array_position(reverse(members.name), member.name)")
        .groupBy(
            "topic", *named_columns(field_name="member.name", json_type="member.type")
        )
        .agg(*field_aggs)
    )
    is_in_schema = " OR ".join(
        f"(topic = {quoted(topic.name)} AND field_name = {quoted(field.name)})"
        for topic in INPUT_TOPICS
        for field in topic.fields
    )
    return lookup(field_stats, topic_totals, ["topic"]).selectExpr(
        "topic",
        "field_name",
        "json_type",
        "records",
        "records / taken AS record_share",
        "first_seen",
        "last_seen",
        f"{is_in_schema} AS in_schema",
    )


def reconcile_published_outputs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile a running service's sent requests with its confirmations and store changelog.

    A booking is ``unaccounted`` if more requests were sent than are confirmed or still stored
    (e.g. after a superseded request), and ``excess`` if fewer were sent.
    """
    bookings = valid(read_decoded(spark, data, BOOKING_REQUESTS))
    sent = bookings.selectExpr(
        *POSITION_COLUMNS, "booking_request_id AS booking_id", "'sent' AS seen_as"
    )
    confirmed = valid(read_decoded(spark, data, CONFIRMATIONS)).selectExpr(
        *POSITION_COLUMNS,
        f"{to_booking_id(KEY_TEXT)} AS booking_id",
        "'confirmed' AS seen_as",
    )
    stored = (
        read_log(spark, data, STORE_CHANGELOG)
        .groupBy(*named_columns(booking_id=KEY_TEXT), "partition_no")
        .agg(
            *named_columns(is_stored="max_by(record_value IS NOT NULL, record_offset)")
        )
        .filter("is_stored")
        .selectExpr("booking_id", "'stored' AS seen_as")
    )
    return (
        union_by_name(
            sent.filter("booking_id IS NOT NULL").distinct(),
            confirmed.distinct(),
            stored,
        )
        .groupBy("booking_id")
        .agg(
            *named_columns(
                sent="count_if(seen_as = 'sent')",
                confirmed="count_if(seen_as = 'confirmed')",
                is_stored="any(seen_as = 'stored')",
            )
        )
        .selectExpr("*", "sent - confirmed - int(is_stored) AS difference")
        .selectExpr(
            "*",
            """CASE WHEN difference = 0 THEN 'balanced'
                    WHEN difference > 0 THEN 'unaccounted'
                    ELSE 'excess' END AS verdict""",
        )
    )
