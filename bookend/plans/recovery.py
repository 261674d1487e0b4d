"""Maintain the pending request store and recover it after a shutdown."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.bodies import to_service_json
from bookend.functions.clock import utc_hour
from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import sql_list, named_columns, quoted, union_by_name
from bookend.operators.codec import decode, get_rejected_records, valid
from bookend.operators.correlate import (
    IS_STATE_ENTRY,
    MATCHED,
    ORPHAN,
    REPLAY_ORDERING,
    get_latest_events,
    get_pending_requests,
    prepend_pending_state,
    with_previous,
)
from bookend.operators.lookup import lookup, materialize_with_size
from bookend.operators.periods import compute_time_boundaries
from bookend.operators.positions import get_latest_commits
from bookend.operators.sequence import (
    get_last_row_per_key,
    cumulative_agg,
    with_window_aggregates,
)
from bookend.operators.service import (
    CALLER_COLUMNS,
    build_confirmation_records,
    build_booking_request_records,
    get_orphan_records,
    select_raw_if,
    prune_service_columns,
)
from bookend.operators.traffic import REPLAY_ORDER
from bookend.plans.inputs import read_events, read_traffic
from bookend.sources.folders import Location
from bookend.sources.logs import (
    HEADERS_TYPE,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    DataSource,
    read_commits,
    read_log,
    read_snapshot,
    table_name,
)
from bookend.sources.outputs import DEAD_LETTERS, ORPHANS, Outputs
from bookend.sources.pending import PendingStore
from bookend.sources.scratch import keep
from bookend.sources.tables import KeyedTable, TableSet
from bookend.topics import (
    BOOKING_REQUESTS,
    CONFIRMATIONS,
    INPUT_TOPICS,
    POSTING_REQUESTS,
    STORE_CHANGELOG,
)

SERVICE_GROUP = "correlator"

# A changelog entry is an 8-byte big-endian stored-at timestamp followed by the request.
_ENTRY = f"""concat(unhex(lpad(hex(unix_millis(record_ts)), 16, '0')),
                    binary({to_service_json(STORE_CHANGELOG)}))"""
_ENTRY_STORED_AT = "bigint(conv(hex(substring(record_value, 1, 8)), 16, -10))"
_ENTRY_BODY = "substring(record_value, 9)"
_APPLIED_SCHEMA = (
    "booking_id string, record_ts timestamp, is_response boolean, partition_no int, "
    "record_offset bigint"
)


def publish_store_changelog(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Write the state store changelog derived from the traffic, and return it.

    Each request upserts an entry and each match deletes one. Records are partitioned by booking id,
    and offsets follow replay order. ``restore_pending_store`` can read the output folder as its
    data folder. Later runs append entries for newer traffic, and raise ``ValueError`` if the
    traffic would alter entries that are already published.
    """
    events = read_events(spark, data, f"if(is_response, NULL, {_ENTRY}) AS entry")
    partition_expr = f"int(pmod(xxhash64(booking_id), {partitions})) AS target"
    changes = keep(
        with_previous(events, where=f"NOT {ORPHAN}").selectExpr("*", partition_expr)
    )
    records = with_window_aggregates(
        changes, REPLAY_ORDERING.per("target"), number=cumulative_agg("sum", "1")
    ).select(
        named_columns(
            record_offset="number - 1",
            partition_no="target",
            topic=quoted(STORE_CHANGELOG.name),
            record_ts="record_ts",
            record_key="binary(booking_id)",
            record_value="entry",
            headers=f"cast(NULL AS {HEADERS_TYPE})",
        )
    )
    table = Outputs(spark, output_dir).table(table_name(STORE_CHANGELOG.table))
    if table.batches():
        records = keep(records)
        if not table.read().exceptAll(records).isEmpty():
            raise ValueError(f"the traffic does not continue the log in {table.folder}")
    table.add_missing(records, POSITION_COLUMNS)
    return table.read().selectExpr(
        *POSITION_COLUMNS,
        "record_ts",
        f"{KEY_TEXT} AS booking_id",
        f"{_ENTRY_STORED_AT} AS stored_at",
        f"string({_ENTRY_BODY}) AS request_json",
    )


def restore_pending_store(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Rebuild a snapshot of the pending requests from the state store changelog.

    A null value is a tombstone. Each key is resolved by highest offset within a partition, then by
    latest timestamp across partitions. Malformed entries are dead-lettered and not applied.
    """
    decoded = decode(
        read_log(spark, data, STORE_CHANGELOG), STORE_CHANGELOG, _ENTRY_BODY
    )
    stored_at_expr = f"{_ENTRY_STORED_AT} AS stored_at"
    is_invalid = "reason IS NOT NULL"
    change_columns = (
        "booking_id",
        *POSITION_COLUMNS,
        "record_ts",
        *STORE_CHANGELOG.columns,
        "stored_at",
    )
    decoded = decoded.selectExpr("*", f"{KEY_TEXT} AS booking_id", stored_at_expr)
    decoded = keep(
        decoded.selectExpr(
            *change_columns, "reason", *select_raw_if(is_invalid, "topic")
        )
    )
    changes = decoded.filter("record_value IS NULL").select(*change_columns)
    latest_per_partition = get_last_row_per_key(
        changes, ("booking_id", "partition_no"), ("record_offset",)
    )
    latest_per_key = get_last_row_per_key(
        latest_per_partition, ("booking_id",), ("record_ts", "partition_no")
    )
    entries = latest_per_key.filter("stored_at IS NOT NULL")

    outputs = Outputs(spark, output_dir)
    malformed = get_rejected_records(decoded).filter("record_value IS NOT NULL")
    outputs.add_records({DEAD_LETTERS: malformed.distinct()})
    snapshot = entries.select("booking_id", *STORE_CHANGELOG.columns, "stored_at")
    return outputs.replace("pending_snapshot", snapshot)


def resume_from_commits(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    group: str = SERVICE_GROUP,
) -> DataFrame:
    """Resume from the committed offsets, and return the outcome of each newly processed record.

    Records before the group's committed offsets only rebuild the pending state. The rest are
    published atomically with the updated offsets, from which the next run resumes.
    """
    runs = TableSet(Outputs(spark, output_dir).folder / "runs")
    if runs.batches():
        positions = runs.newest("positions")
    else:
        commits = read_commits(spark, data).filter(f"consumer_group = {quoted(group)}")
        positions = get_latest_commits(commits).select(
            *PARTITION_COLUMNS, "next_offset"
        )
    positions = materialize_with_size(positions)

    records = lookup(read_traffic(spark, data), positions, PARTITION_COLUMNS)
    is_committed = "(record_offset < next_offset) IS TRUE"
    new_records = keep(
        prune_service_columns(records.filter(f"NOT ({is_committed})")).distinct()
    )
    if runs.batches() and new_records.isEmpty():
        return runs.newest("outcomes").filter("false")

    state_columns = ("booking_id", *REPLAY_ORDER, *CALLER_COLUMNS)
    pending_state = get_pending_requests(
        valid(records).filter(is_committed).select(*state_columns)
    ).select("booking_id", *CALLER_COLUMNS)
    events_with_state = prepend_pending_state(valid(new_records), pending_state)
    linked = keep(
        with_previous(events_with_state, *CALLER_COLUMNS, among=f"NOT {IS_STATE_ENTRY}")
    )
    next_offsets = new_records.selectExpr(
        *PARTITION_COLUMNS, "record_offset + 1 AS next_offset"
    )
    offsets_by_partition = union_by_name(positions.rows, next_offsets).groupBy(
        *PARTITION_COLUMNS
    )
    runs.append(
        {
            BOOKING_REQUESTS.name: build_booking_request_records(new_records),
            CONFIRMATIONS.name: build_confirmation_records(linked),
            ORPHANS: get_orphan_records(linked),
            DEAD_LETTERS: get_rejected_records(new_records),
            "positions": offsets_by_partition.agg(
                *named_columns(next_offset="max(next_offset)")
            ),
            "outcomes": linked.selectExpr(
                *RECORD_ID_COLUMNS,
                "booking_id",
                f"if(is_response, if({MATCHED}, 'matched', 'orphan'), 'forwarded') AS outcome",
                f"if({MATCHED}, prev.correlation_id, correlation_id) AS correlation_id",
            ),
        }
    )
    return runs.newest("outcomes")


def merge_load(
    store: PendingStore, watermark_table: KeyedTable, decoded: DataFrame
) -> None:
    """Merge a batch of decoded traffic into the store, skipping stale or already applied records.

    ``watermark_table`` holds the replay position of the last record applied for each booking id.
    """
    records = valid(decoded).select(
        "booking_id", *REPLAY_ORDER, *POSTING_REQUESTS.columns
    )
    latest_events = keep(get_latest_events(records))
    replay_position = f"struct({sql_list(*REPLAY_ORDER)})"
    watermarks = watermark_table.read(keys=latest_events).selectExpr(
        "booking_id", f"{replay_position} AS reached"
    )
    changes = keep(
        latest_events.join(watermarks, "booking_id", "left").filter(
            f"({replay_position} <= reached) IS NOT TRUE"
        )
    )
    if changes.isEmpty():
        return
    answered_requests = store.read(keys=changes.filter("is_response"))
    store.apply(
        store.next_batch(),
        requests=changes.filter("NOT is_response"),
        removed=answered_requests,
    )
    watermark_table.merge(
        watermark_table.next_batch(), changes.select("booking_id", *REPLAY_ORDER)
    )


def merge_pending_table(
    spark: SparkSession,
    data: DataSource,
    output_dir: Location | None = None,
    loads: int = 3,
) -> DataFrame:
    """Incrementally update the snapshot of pending requests, and return the table.

    The logs are split by time into ``loads`` batches. Each merge reads only its own records and the
    stored table, and is atomic and idempotent. Later runs may add any records, including late ones,
    and produce the same result as a single run over all of them.
    """
    folder = Outputs(spark, output_dir).folder
    store = PendingStore(folder / "pending")
    watermark_table = KeyedTable(folder / "applied", _APPLIED_SCHEMA, ["booking_id"])
    store.start_from_snapshot(read_snapshot(spark, data))
    decoded = read_traffic(spark, data)
    boundaries = compute_time_boundaries(read_log(spark, data, *INPUT_TOPICS), loads)
    for start, end in pairwise([None, *boundaries, None]):
        start_filter = (
            "true" if start is None else f"record_ts > timestamp_millis({start})"
        )
        end_filter = "true" if end is None else f"record_ts <= timestamp_millis({end})"
        merge_load(
            store, watermark_table, decoded.filter(f"{start_filter} AND {end_filter}")
        )
    return store.read()


def export_pending_changes(
    spark: SparkSession, data: DataSource, output_dir: Location | None = None
) -> DataFrame:
    """Publish each hour's net inserts, updates and deletes of pending requests, by booking id.

    A standby can reconstruct the pending requests by applying the changes in ``hour_start`` order.
    """
    records = valid(read_traffic(spark, data)).filter("booking_id IS NOT NULL")
    hour_start_expr = f"{utc_hour('record_ts')} AS hour_start"
    records = records.selectExpr(
        "booking_id", hour_start_expr, *REPLAY_ORDER, "correlation_id"
    )
    window_spec = "PARTITION BY booking_id ORDER BY hour_start"
    changes = (
        get_last_row_per_key(records, ("booking_id", "hour_start"), REPLAY_ORDER)
        .selectExpr(
            "*", f"NOT lag(is_response, 1, true) OVER ({window_spec}) AS was_pending"
        )
        .filter("was_pending OR NOT is_response")
        .selectExpr(
            "hour_start",
            "booking_id",
            "if(is_response, 'delete', if(was_pending, 'update', 'insert')) AS change_kind",
            "correlation_id",
            "if(is_response, NULL, unix_millis(record_ts)) AS stored_at",
        )
    )
    return Outputs(spark, output_dir).replace("pending_changes", changes)
