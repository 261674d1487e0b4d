"""Fuzzy matching of responses with corrupted keys to their requests.

Blocking avoids pairwise id comparisons. Each side generates blocking keys (the ``clue`` column)
that a request and a response share exactly when they satisfy a match rule. For the ``typo`` rule,
a key encodes an id with one character deleted, plus the position of that character. Keys are
128-bit hashes, and the cost per id is linear in its length.
"""

from pyspark.sql import DataFrame

from bookend.functions.clock import millis_between, period_number
from bookend.functions.records import ascii_lower
from bookend.functions.sql import sql_list, named_columns, quoted, union_by_name
from bookend.operators.correlate import with_latest_request
from bookend.operators.lookup import lookup
from bookend.operators.messages import BOOKING_ID_SUFFIX
from bookend.operators.sequence import get_last_row_per_key
from bookend.operators.traffic import REPLAY_ORDER
from bookend.sources.logs import POSITION_COLUMNS
from bookend.sources.scratch import keep

MATCH_RULES = ("body", "folded", "suffix", "typo")

_NORMALIZED_ID = ascii_lower("trim(booking_id)")
_NO_DELETION = "-1"


def _blocking_key(hash_expr: str, rule: str) -> str:
    return f"struct({hash_expr} AS clue, {quoted(rule)} AS match_rule)"


def _explode_blocking_keys(
    df: DataFrame, request_keys: list[str], response_keys: list[str]
) -> DataFrame:
    """Explode each request or response into one row per non-null blocking key."""
    keys_expr = f"inline(if(is_response, array({sql_list(*response_keys)}), array({sql_list(*request_keys)})))"
    return df.selectExpr(*REPLAY_ORDER, keys_expr).filter("clue IS NOT NULL")


def _exact_blocking_keys(df: DataFrame) -> DataFrame:
    def build_key(id_expr: str, rule: str, namespace: str = "whole") -> str:
        return _blocking_key(f"md5(concat('{namespace}', {id_expr}))", rule)

    normalized_key = build_key(_NORMALIZED_ID, "folded", "folded")
    suffixed_id = f"booking_id || {quoted(BOOKING_ID_SUFFIX)}"
    response_keys = [
        build_key("booking_request_id", "body"),
        normalized_key,
        build_key(suffixed_id, "suffix"),
    ]
    return _explode_blocking_keys(
        df, [build_key("booking_id", "body"), normalized_key], response_keys
    )


def _typo_blocking_keys(df: DataFrame) -> DataFrame:
    """Generate blocking keys that match ids within one insertion, deletion or substitution.

    An id's hash is the XOR of its (character, position) hashes. A deletion shifts later characters
    left, so cumulative XORs give the hashes of all single-character deletions at once. The position
    after the last character deletes nothing and gives the hash of the full id.
    """
    window_prefix = f"PARTITION BY {sql_list(*REPLAY_ORDER)} ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    full_hashes, deletion_hashes = [], []
    for seed in range(2):
        char_hash, shifted_hash = (
            f"if(c = '', 0, xxhash64({seed}, c, at - {shift}))" for shift in range(2)
        )
        suffix_hash = f"bit_xor({shifted_hash}) {full_window} ^ bit_xor({shifted_hash}) {running_window}"
        full_hashes.append(f"bit_xor({char_hash}) {full_window}")
        deletion_hashes.append(
            f"bit_xor({char_hash}) {running_window} ^ {char_hash} ^ {suffix_hash}"
        )

    characters = "posexplode(regexp_extract_all(booking_id, '(?s).?', 0)) AS (at, c)"
    exploded = df.repartition(*REPLAY_ORDER).selectExpr(*REPLAY_ORDER, characters)
    hashes = named_columns(
        whole=f"array({sql_list(*full_hashes)})",
        shortened=f"array({sql_list(*deletion_hashes)})",
    )

    def build_key(hash_column: str, deletion_pos: str) -> str:
        return _blocking_key(
            f"concat_ws(' ', {deletion_pos}, hex({hash_column}[0]), hex({hash_column}[1]))",
            "typo",
        )

    request_keys = [build_key("shortened", f"if(c = '', {_NO_DELETION}, at)")]
    response_keys = [
        build_key("shortened", _NO_DELETION),
        build_key("shortened", "at"),
        build_key("whole", "at"),
    ]
    return _explode_blocking_keys(
        exploded.select("*", *hashes), request_keys, response_keys
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in both a request and a response."""
    key_flags = df.groupBy(key).agg(
        *named_columns(on_both="min(is_response) < max(is_response)")
    )
    return lookup(df, key_flags.filter("on_both").select(key), [key], "semi")


def _find_typo_candidates(df: DataFrame, look_back_ms: int) -> DataFrame:
    """Keep requests and responses that are close in time and share half of their id.

    A single edit leaves one half of the longer id intact, so other ids need no typo blocking keys.
    """
    half_hashes = sql_list(
        *(
            f"xxhash64('{side}', {side}(booking_id, int((length(booking_id) + {length_delta}) div 2)),"
            f" length(booking_id) + {length_delta})"
            for side in ("left", "right")
            for length_delta in (0, 1)
        )
    )
    period = period_number("record_ts", max(look_back_ms, 1))
    periods = f"explode(sequence({period} - int(is_response), {period})) AS period"
    exploded = df.selectExpr("*", periods).selectExpr(
        "*", f"explode(array({half_hashes})) AS half"
    )
    blocking_keys = exploded.selectExpr(
        *REPLAY_ORDER, "xxhash64(half, period) AS meeting"
    )
    candidates = _filter_shared_keys(blocking_keys, "meeting").select(*REPLAY_ORDER)
    return df.filter("booking_id IS NOT NULL").join(
        candidates, list(REPLAY_ORDER), "semi"
    )


def find_candidate_requests(
    responses: DataFrame, requests: DataFrame, look_back_ms: int
) -> DataFrame:
    """Find the best matching request for each response within the preceding ``look_back_ms``.

    In priority order, a request matches if its booking id equals the id in the response body
    (``body``), equals the response key after trimming and lowercasing both (``folded``), equals the
    key with its suffix restored (``suffix``), or is one edit away from the key (``typo``). Ties
    within a rule go to the latest request.
    """
    combined = union_by_name(requests, responses)
    blocking_keys = keep(
        union_by_name(
            _exact_blocking_keys(combined),
            _typo_blocking_keys(_find_typo_candidates(combined, look_back_ms)),
        )
    )
    candidates = with_latest_request(
        keep(_filter_shared_keys(blocking_keys, "clue")), "clue"
    ).filter(f"{millis_between('request.record_ts', 'record_ts')} <= {look_back_ms}")
    rule_priority = (
        f"-array_position(array({sql_list(*map(quoted, MATCH_RULES))}), match_rule)"
    )
    candidates = candidates.select(*POSITION_COLUMNS, "match_rule", "request")
    best_matches = get_last_row_per_key(
        candidates, POSITION_COLUMNS, (rule_priority, "request")
    ).selectExpr(
        "partition_no AS response_partition",
        "record_offset AS response_offset",
        "match_rule",
        "request.partition_no AS request_partition",
        "request.record_offset AS request_offset",
    )
    join_keys = ["request_partition", "request_offset"]
    booking_ids = requests.select(*POSITION_COLUMNS, "booking_id").toDF(
        *join_keys, "booking_id"
    )
    return best_matches.join(booking_ids, join_keys).select(
        *best_matches.columns, "booking_id"
    )
