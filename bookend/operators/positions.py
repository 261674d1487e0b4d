"""Operators based on record offsets within a topic partition."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from bookend.functions.clock import MINUTE_MS, millis_between
from bookend.functions.sql import named_columns, union_by_name
from bookend.operators.lookup import SizedTable, lookup
from bookend.operators.sequence import (
    Ordering,
    preceding_agg,
    get_last_row_per_key,
    cumulative_agg,
    with_window_aggregates,
)
from bookend.sources.logs import PARTITION_COLUMNS, RECORD_ID_COLUMNS

OFFSETS_PER_SLICE = 65_536
OFFSET_ORDERING = Ordering(
    PARTITION_COLUMNS, ("record_offset",), f"record_offset div {OFFSETS_PER_SLICE}"
)
ALLOWED_DISORDER_MS = 10 * MINUTE_MS

# Offsets are dense, so sets of them are stored as bitmaps with 64 consecutive offsets per word.
OFFSET_WORD = "shiftright(record_offset, 6)"
OFFSET_BIT = "shiftleft(1L, int(record_offset & 63))"
BITMAP_KEY = (*PARTITION_COLUMNS, "word")
BITMAP_SCHEMA = "topic string, partition_no int, word bigint, bits bigint"


def build_offset_bitmaps(records: DataFrame) -> DataFrame:
    """Encode the offsets of ``records`` as one ``bits`` bitmap per partition and ``word``."""
    indexed = records.filter("record_offset IS NOT NULL").selectExpr(
        "*", f"{OFFSET_WORD} AS word"
    )
    return indexed.groupBy(*BITMAP_KEY).agg(
        *named_columns(bits=f"bit_or({OFFSET_BIT})")
    )


def build_bitmaps_with_duplicates(df: DataFrame) -> DataFrame:
    """Like ``build_offset_bitmaps``, but add a ``repeated`` mask of possibly duplicated offsets.

    If no offset in a word occurs more than twice, the duplicates are those with an even count.
    Otherwise every offset present in the word is flagged. Null offsets produce a null word.
    """
    indexed = df.selectExpr(
        *PARTITION_COLUMNS, f"{OFFSET_WORD} AS word", f"{OFFSET_BIT} AS bit"
    )
    present_mask = "bit_or(bit)"
    even_mask = "bit_or(bit) & ~bit_xor(bit)"
    duplicate_mask = f"if(count(*) = bit_count({present_mask}) + bit_count({even_mask}), {even_mask}, {present_mask})"
    return indexed.groupBy(*BITMAP_KEY).agg(
        *named_columns(bits=present_mask, repeated=duplicate_mask)
    )


def split_duplicates(df: DataFrame, bitmaps: SizedTable) -> tuple[DataFrame, DataFrame]:
    """Use the ``repeated`` mask to split ``df`` into rows with a known unique offset and the rest."""
    joined = lookup(df.selectExpr("*", f"{OFFSET_WORD} AS word"), bitmaps, BITMAP_KEY)
    has_position = " AND ".join(f"{column} IS NOT NULL" for column in RECORD_ID_COLUMNS)
    is_unique = f"({has_position} AND ifnull(repeated, 0) & {OFFSET_BIT} = 0)"
    unique = joined.filter(is_unique)
    possible_duplicates = joined.filter(f"NOT {is_unique}")
    return unique.select(*df.columns), possible_duplicates.select(*df.columns)


def exclude_offsets(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the ``records`` whose offset is not set in any of ``bitmaps``."""
    merged_bitmaps = bitmaps.groupBy(*BITMAP_KEY).agg(
        *named_columns(bits="bit_or(bits)")
    )
    joined = lookup(
        records.selectExpr("*", f"{OFFSET_WORD} AS word"), merged_bitmaps, BITMAP_KEY
    )
    return joined.filter(f"bits IS NULL OR bits & {OFFSET_BIT} = 0").select(
        *records.columns
    )


def count_records(
    df: DataFrame, key: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Return the exact count of distinct ``records`` per key.

    Rows are pre-aggregated into offset bitmaps before the shuffle. ``aggregates`` defines extra
    output columns, each as (``min`` or ``max``, expression).
    """
    bitmap_key = dict.fromkeys((*key, *PARTITION_COLUMNS, "_word"))
    bitmaps = df.selectExpr("*", f"{OFFSET_WORD} AS _word").groupBy(*bitmap_key)
    bitmaps = bitmaps.agg(
        *named_columns(_bits=f"bit_or({OFFSET_BIT})"),
        *named_columns(
            **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()}
        ),
    )
    return bitmaps.groupBy(*key).agg(
        *named_columns(records="sum(bit_count(_bits))"),
        *named_columns(
            **{name: f"{func}({name})" for name, (func, _) in aggregates.items()}
        ),
    )


def with_lateness(records: DataFrame) -> DataFrame:
    """Add ``lateness_ms``: how far a record's timestamp lags the maximum at any lower offset."""
    with_max_ts = with_window_aggregates(
        records, OFFSET_ORDERING, _newest=preceding_agg("max", "record_ts")
    )
    lateness = f"greatest({millis_between('record_ts', '_newest')}, 0) AS lateness_ms"
    return with_max_ts.selectExpr("* EXCEPT (_newest)", lateness)


def with_arrival_times(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``arrived_at``: the latest arrival time at or below each record's offset, if any.

    The running maximum forward-fills missing broker timestamps and smooths backward clock jumps.
    """
    arrival_times = arrivals.selectExpr(
        *RECORD_ID_COLUMNS, "arrived_at AS _noted"
    ).distinct()
    combined = union_by_name(
        arrival_times, records.selectExpr("*", "true AS _is_record")
    )
    arrivals_first = replace(
        OFFSET_ORDERING, order=(*OFFSET_ORDERING.order, "_is_record")
    )
    filled = with_window_aggregates(
        combined, arrivals_first, arrived_at=cumulative_agg("max", "_noted")
    )
    return filled.filter("_is_record").drop("_is_record", "_noted")


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewound the offset."""
    return get_last_row_per_key(
        commits, ("consumer_group", *PARTITION_COLUMNS), ("committed_at", "next_offset")
    )
