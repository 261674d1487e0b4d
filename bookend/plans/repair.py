"""Repair jobs for dead letters, late records, corrupted keys and lost responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.bodies import (
    is_integer_or_absent,
    to_parsable_json,
    to_service_json,
)
from bookend.functions.clock import HOUR_MS, SECOND_MS
from bookend.functions.members import WHITESPACE_PATTERN, extract_trailing_text
from bookend.functions.records import KEY_TEXT, ascii_upper
from bookend.functions.sql import assign, sql_list, named_columns, quoted, union_by_name
from bookend.operators import messages
from bookend.operators.codec import decode, encode, get_rejected_records, valid
from bookend.operators.correlate import (
    CONFIRMED,
    ORPHAN,
    REPLAY_ORDERING,
    SINCE_PREVIOUS_MS,
    UNTIL_NEXT_MS,
    with_outcomes,
)
from bookend.operators.lookup import lookup, salted_lookup
from bookend.operators.positions import ALLOWED_DISORDER_MS, with_lateness
from bookend.operators.resemblance import find_candidate_requests
from bookend.operators.sequence import with_adjacent_rows
from bookend.operators.traffic import REPLAY_ORDER
from bookend.plans.inputs import (
    get_latest_valid_ms,
    read_events,
    read_requests,
    read_traffic,
)
from bookend.sources.folders import Location
from bookend.sources.logs import (
    LOG_COLUMNS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
)
from bookend.sources.outputs import Outputs
from bookend.sources.scratch import keep
from bookend.sources.tables import KeyedTable
from bookend.topics import BOOKING_REQUESTS, INPUT_TOPICS, Field, Topic

RESEND = "resend"
QUARANTINE = "quarantine"
OUTCOMES_SCHEMA = "topic string, partition_no int, record_offset bigint, booking_id string, outcome string"


def repair_dead_letters(dead_letters: DataFrame, topic: Topic) -> DataFrame:
    """Return the topic's unambiguously repairable dead letters as records with corrected values.

    Three errors are fixed: an object wrapped in a single-element array, a quoted timestamp of up
    to 18 digits, and an enum value in the wrong case or padded with spaces.
    """
    value_text = "string(record_value)"
    array_body = (
        f"regexp_extract({value_text}, {quoted(rf'(?s)^{WHITESPACE_PATTERN}\[(.*)')})"
    )
    is_singleton_array = f"{extract_trailing_text(array_body)} RLIKE {quoted(rf'^{WHITESPACE_PATTERN}\]{WHITESPACE_PATTERN}\z')}"
    topic_records = dead_letters.filter(
        f"topic = {quoted(topic.name)} AND is_valid_utf8({value_text})"
    ).selectExpr(
        *LOG_COLUMNS,
        f"if({is_singleton_array}, {array_body}, {value_text}) AS single",
        f"{to_parsable_json('single', topic)} AS unwrapped",
    )
    string_fields = tuple(Field(field.name, field.column) for field in topic.fields)
    df = valid(
        decode(topic_records, replace(topic, fields=string_fields), value="unwrapped")
    )

    for field in topic.fields:
        column = field.column
        if field.type == "bigint":
            is_digits = rf"{column} RLIKE '^[0-9]{{1,18}}\\z'"
            df = df.filter(
                f"{is_digits} OR {is_integer_or_absent('unwrapped', field.name)}"
            )
            df = assign(df, **{column: f"try_cast({column} AS bigint)"})
        elif field.allowed:
            df = assign(df, **{column: ascii_upper(f"trim({column})")})
            allowed_values = sql_list(*map(quoted, field.allowed))
            df = df.filter(f"{column} IS NULL OR {column} IN ({allowed_values})")
    return assign(df, record_value=f"binary({to_service_json(topic)})").select(
        *LOG_COLUMNS
    )


def redrive_dead_letters(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Repair dead letters that have an unambiguous fix, queue them for resending, and return them.

    Repaired records keep their source positions. All other dead letters are quarantined.
    """
    dead_letters = keep(get_rejected_records(read_traffic(spark, data)).distinct())
    outputs = Outputs(spark, output_dir)
    outputs.add_records(
        {
            RESEND: union_by_name(
                *(repair_dead_letters(dead_letters, topic) for topic in INPUT_TOPICS)
            )
        }
    )
    resend_records = outputs.read(RESEND)
    unrepaired = dead_letters.join(
        resend_records, list(RECORD_ID_COLUMNS), "anti"
    ).select(*dead_letters.columns)
    outputs.add_records({QUARANTINE: unrepaired})
    return resend_records.selectExpr(
        *RECORD_ID_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS key_text",
        "string(record_value) AS repaired_value",
    )


def rematch_early_responses(
    spark: SparkSession, data: DataSource, tolerance_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Recover matches that were missed because clock skew put the response before its request.

    An orphan is matched to the next record if that is an otherwise unanswered request at most
    ``tolerance_ms`` later. Existing matches never change.
    """
    is_early_response = (
        f"{ORPHAN} AND NOT next.is_response AND {UNTIL_NEXT_MS} <= {tolerance_ms}"
    )
    is_unanswered_request = f"""NOT is_response AND NOT {CONFIRMED}
                     AND prev.is_response AND {SINCE_PREVIOUS_MS} <= {tolerance_ms}"""
    candidates = with_adjacent_rows(
        read_events(spark, data, "correlation_id", "status"),
        REPLAY_ORDERING,
        previous=("is_response", "record_ts"),
        following=REPLAY_ORDER,
        where=f"({is_early_response}) OR ({is_unanswered_request})",
    )
    request_position = named_columns(
        request_partition="if(is_response, next.partition_no, partition_no)",
        request_offset="if(is_response, next.record_offset, record_offset)",
    )
    response_struct = (
        f"struct({sql_list(*POSITION_COLUMNS)}, status, {UNTIL_NEXT_MS} AS early_ms)"
    )
    pairs = candidates.groupBy(*request_position, "booking_id").agg(
        *named_columns(
            halves="count(*)",
            correlation_id="max(correlation_id)",
            response=f"max({response_struct}) FILTER (WHERE is_response)",
        )
    )
    return pairs.filter("halves = 2").selectExpr(
        "response.partition_no AS response_partition",
        "response.record_offset AS response_offset",
        "request_partition",
        "request_offset",
        "booking_id",
        "correlation_id",
        "response.status",
        "response.early_ms",
    )


def suggest_orphan_matches(
    spark: SparkSession, data: DataSource, look_back_ms: int = HOUR_MS
) -> DataFrame:
    """Suggest the most likely matching request for responses with a missing or corrupted key.

    Candidates are the unanswered requests of the preceding ``look_back_ms``; see
    ``find_candidate_requests`` for how they are identified and ranked.
    """
    events = read_events(spark, data, "booking_request_id")
    unmatched = keep(
        with_outcomes(events).filter("outcome <> 'matched'").drop("prev", "next")
    )
    requested_ids = unmatched.filter("NOT is_response").select("booking_id").distinct()
    orphans = salted_lookup(
        unmatched.filter("is_response"), requested_ids, ["booking_id"], "anti"
    )
    unanswered_requests = unmatched.filter("outcome IN ('superseded', 'pending')")
    return find_candidate_requests(keep(orphans), unanswered_requests, look_back_ms)


def resend_stale_requests(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    patience_ms: int = HOUR_MS,
) -> DataFrame:
    """Resend and return the booking requests for payments pending longer than ``patience_ms``.

    Age is measured relative to the latest valid record. A pending request is resent only once,
    even across repeated runs.
    """
    as_of_ms = get_latest_valid_ms(spark, data, *INPUT_TOPICS)
    latest_timestamps = named_columns(
        asked_at="max(record_ts) FILTER (WHERE NOT is_response)",
        answered_at="max(record_ts) FILTER (WHERE is_response)",
    )
    stale_ids = (
        valid(read_traffic(spark, data))
        .groupBy("booking_id")
        .agg(*latest_timestamps)
        .filter(f"asked_at < timestamp_millis({as_of_ms} - {patience_ms})")
        .filter("answered_at IS NULL OR answered_at < asked_at")
    )
    request_struct = f"struct({sql_list(*REPLAY_ORDER)}, payment_uid, correlation_id, headers) AS request"
    requests = valid(read_requests(spark, data)).selectExpr(
        "booking_id", request_struct
    )
    stale_requests = keep(
        lookup(requests, stale_ids, ["booking_id"], "inner")
        .filter("answered_at IS NULL OR answered_at < request.record_ts")
        .distinct()
        .groupBy("booking_id")
        .agg(*named_columns(unanswered_attempts="count(*)", request="max(request)"))
    )
    booking_requests = messages.build_booking_requests(
        stale_requests.select("*", "request.*")
    )
    Outputs(spark, output_dir).add_records(
        {RESEND: encode(booking_requests, BOOKING_REQUESTS)}
    )
    return booking_requests.selectExpr(
        "booking_id",
        "correlation_id",
        f"{as_of_ms} - unix_millis(record_ts) AS waited_ms",
        "unanswered_attempts",
        f"{to_service_json(BOOKING_REQUESTS)} AS out_value",
    )


def get_outcome_table(outputs: Outputs) -> KeyedTable:
    """Return the outcome table (one row per valid record) that ``restate_late_arrivals`` maintains."""
    return KeyedTable(outputs.folder / "outcomes", OUTCOMES_SCHEMA, RECORD_ID_COLUMNS)


def restate_late_arrivals(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    allowed_ms: int = ALLOWED_DISORDER_MS,
) -> DataFrame:
    """Store the outcomes of on-time records, restate them for late ones, and return the changes.

    A record is late if its partition had already seen a timestamp more than ``allowed_ms`` after
    its own. Only bookings with a record that is late or missing from the table are replayed, and
    only changed rows are upserted, so the job can be rerun as the logs grow.
    """
    events = keep(with_lateness(keep(read_events(spark, data, "topic"))))
    is_late = f"lateness_ms > {allowed_ms}"
    outcome_columns = (*RECORD_ID_COLUMNS, "booking_id", "outcome")
    table = get_outcome_table(Outputs(spark, output_dir))
    table.start_from(
        with_outcomes(events.filter(f"NOT {is_late}")).select(*outcome_columns)
    )

    stored_outcomes = table.read().selectExpr(
        *RECORD_ID_COLUMNS, "outcome AS stored_outcome"
    )
    joined = keep(events.join(stored_outcomes, list(RECORD_ID_COLUMNS), "left"))
    triggers_replay = f"({is_late} OR stored_outcome IS NULL)"
    affected_ids = joined.filter(triggers_replay).select("booking_id").distinct()
    related_events = lookup(
        joined.filter(f"NOT {triggers_replay}"), affected_ids, ["booking_id"], "semi"
    )
    affected_events = union_by_name(related_events, joined.filter(triggers_replay))
    replayed = keep(with_outcomes(affected_events).drop("prev", "next"))
    corrections = replayed.filter("NOT outcome <=> stored_outcome").select(
        *outcome_columns
    )
    if not corrections.isEmpty():
        table.merge(table.next_batch(), corrections)

    restated = replayed.withColumnRenamed("outcome", "new_outcome")
    late_events = restated.filter(is_late).selectExpr("*", "'absent' AS outcome")
    outcome_comparison = union_by_name(
        with_outcomes(restated.filter(f"NOT {is_late}")), late_events
    )
    return outcome_comparison.filter("outcome <> new_outcome").selectExpr(
        *RECORD_ID_COLUMNS, "booking_id", "outcome AS old_outcome", "new_outcome"
    )
