"""Ordered window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task. These operators split each key into
consecutive slices of its sort order, such as minutes or offset ranges. Slices are processed
independently, and only one or two rows per slice are combined across slices. Results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookend.functions.sql import (
    KEY_HASH,
    assign,
    sql_list,
    named_columns,
    union_by_name,
    with_key_hash,
)
from bookend.sources.scratch import fits_one_task

# A boundary at every fourth sampled row limits each slice to roughly 0.1% of all rows.
_SAMPLE_ROWS = 4096
_BOUNDARY_STRIDE = 4
_MIN_SENTINEL = -(2**50)


@dataclass(frozen=True)
class Ordering:
    """A window specification: rows partitioned by ``key`` and sorted by the ``order`` expressions.

    ``slice`` is an integer expression that is non-decreasing in that order. It works best when a
    large key has about as many slices as rows per slice. Set ``has_bursts`` if slice size is
    unbounded; oversized slices are then split further at sampled boundaries.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    slice: str
    has_bursts: bool = False

    def per(self, *key: str) -> "Ordering":
        """Return a copy of this ordering partitioned by ``key``."""
        return replace(self, key=key)


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {sql_list(*partition_by)} ORDER BY {sql_list(*order_by)} {frame})"


def _with_slice_id(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the ``_slice`` column. Sampled boundaries affect only load balancing, not results."""
    sliced = rows.selectExpr("*", f"{ordering.slice} AS _slice")
    if not ordering.has_bursts or fits_one_task(rows):
        return sliced
    slice_hash = f"xxhash64(_slice, {sql_list(*ordering.key)})"
    sort_key = f"struct({sql_list(*ordering.order)})"
    sample = sliced.select(named_columns(_crowded=slice_hash, _place=sort_key)).orderBy(
        F.xxhash64("_place")
    )
    boundaries_expr = f"filter(sort_array(collect_list(_place)), (place, n) -> (n + 1) % {_BOUNDARY_STRIDE} = 0)"
    boundaries = (
        sample.limit(_SAMPLE_ROWS)
        .groupBy("_crowded")
        .agg(*named_columns(_cuts=boundaries_expr))
    )
    joined = sliced.join(
        F.broadcast(boundaries), F.expr(f"_crowded = {slice_hash}"), "left"
    )
    step_sizes = sql_list(
        *(_SAMPLE_ROWS >> shift for shift in range(_SAMPLE_ROWS.bit_length()))
    )
    binary_search_step = (
        f"(n, step) -> if(get(_cuts, n + step - 1) < {sort_key}, n + step, n)"
    )
    subslice_index = f"aggregate(if(size(_cuts) > 0, array({step_sizes}), array()), 0, {binary_search_step})"
    # The generator blocks predicate pushdown on the key, so the rows and sample reuse one shuffle.
    with_barrier = joined.selectExpr(
        f"* EXCEPT ({sql_list(*ordering.key)})",
        f"inline(array(struct({sql_list(*ordering.key)})))",
    )
    refined_slice = (
        f"ifnull(_slice, {_MIN_SENTINEL}) * {_SAMPLE_ROWS} + {subslice_index} AS _slice"
    )
    return with_barrier.selectExpr(*rows.columns, refined_slice)


def find_hot_keys(rows: DataFrame, ordering: Ordering) -> list[int]:
    """Return the hashes of keys that hold roughly 0.1% or more of all rows, based on a sample.

    Returns an empty list if all rows fit in a single task.
    """
    if fits_one_task(rows):
        return []
    sample_order = f"xxhash64({sql_list(*ordering.order)}) AS _draw"
    sample = (
        with_key_hash(rows, *ordering.key)
        .selectExpr(KEY_HASH, sample_order)
        .orderBy("_draw")
    )
    key_counts = sample.limit(_SAMPLE_ROWS).groupBy(KEY_HASH).count()
    return sorted(
        key_hash
        for key_hash, _ in key_counts.filter(f"count >= {_BOUNDARY_STRIDE}").collect()
    )


def with_adjacent_rows(
    rows: DataFrame,
    ordering: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    among: str = "true",
    where: str = "true",
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``prev`` (lag) and ``next`` (lead) structs with the given columns of the adjacent rows.

    A struct is null if there is no adjacent row, and omitted if no columns are requested. The sort
    order must have no ties. Output is filtered by ``among``, a predicate on the row's own columns,
    and ``where``, which may reference the structs; filtered rows still count as neighbours. Passing
    predicates here drops most unwanted rows before the second shuffle.

    If ``busy`` lists key hashes from ``find_hot_keys``, only those keys are sliced, at the cost of
    rescanning ``rows``; the rest take one shuffle and one sort. The choice doesn't affect results.
    """
    slice_window = _over_clause(("_slice", *ordering.key), ordering.order)
    cross_slice_window = _over_clause((*ordering.key, "_lane"), ordering.order)
    struct_specs = {"prev": ("lag", previous), "next": ("lead", following)}
    structs = {
        name: f"{func}(struct({sql_list(*columns)}))"
        for name, (func, columns) in struct_specs.items()
        if columns
    }

    if busy is not None:
        key_window = _over_clause((KEY_HASH, *ordering.key), ordering.order)
        adjacent_exprs = {
            name: f"{struct} {key_window}" for name, struct in structs.items()
        }
        hashed = with_key_hash(rows, *ordering.key)
        is_hot_key = f"{KEY_HASH} IN ({sql_list(*busy)})" if busy else "false"
        non_skewed = assign(
            hashed.filter(f"NOT ({is_hot_key})"), **adjacent_exprs
        ).drop(KEY_HASH)
        non_skewed = non_skewed.filter(f"({among}) AND ({where})")
        if not busy:
            return non_skewed
        skewed = hashed.filter(is_hot_key).drop(KEY_HASH)
        return union_by_name(
            non_skewed,
            with_adjacent_rows(skewed, ordering, previous, following, among, where),
        )

    sliced = _with_slice_id(rows, ordering).selectExpr(
        "*",
        f"lag(true) {slice_window} IS NULL AS _first",
        f"lead(true) {slice_window} IS NULL AS _last",
        *(f"{struct} {slice_window} AS {name}" for name, struct in structs.items()),
    )

    # Slice boundary rows share one window partition per key (null _lane) to resolve neighbours
    # across slices. Interior rows are already resolved and stay partitioned by slice.
    boundary_flags = [
        flag
        for name, flag in (("prev", "_last"), ("next", "_first"))
        if name in structs
    ]
    is_needed = " OR ".join(
        [*boundary_flags, f"(({among}) AND (_first OR _last OR ({where})))"]
    )
    prefiltered = sliced.filter(is_needed).selectExpr(
        "* EXCEPT (_slice, _first, _last)", "if(_first OR _last, NULL, _slice) AS _lane"
    )
    resolved_exprs = {
        name: f"coalesce({name}, {struct} {cross_slice_window})"
        for name, struct in structs.items()
    }
    return (
        assign(prefiltered, **resolved_exprs)
        .filter(f"({among}) AND ({where})")
        .drop("_lane")
    )


_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """The ``sum``, ``min`` or ``max`` of an expression over a window frame."""

    function: str
    value: str
    frame: str


def cumulative_agg(function: str, value: str) -> WindowAggregate:
    """Define an aggregate over the rows up to and including the current row."""
    return WindowAggregate(function, value, _CUMULATIVE_FRAME)


def preceding_agg(function: str, value: str) -> WindowAggregate:
    """Define an aggregate over the rows before the current row."""
    return WindowAggregate(function, value, _PRECEDING_FRAME)


def partition_agg(function: str, value: str) -> WindowAggregate:
    """Define an aggregate over all rows with the same key."""
    return WindowAggregate(function, value, _UNBOUNDED_FRAME)


def with_window_aggregates(
    rows: DataFrame, ordering: Ordering, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column for each of ``aggregates``.

    Each slice is pre-aggregated before the shuffle, then prefixed with a carry-in row holding the
    other slices' contribution. ``rows`` is scanned twice, so it should be cheap to read.
    """
    slice_key = ("_slice", *ordering.key)
    sliced = _with_slice_id(rows, ordering)
    partial_exprs = {}
    carry_exprs = {}
    input_exprs = {}
    final_exprs = {}
    for name, agg in aggregates.items():
        is_unbounded = agg.frame == _UNBOUNDED_FRAME
        merge_expr = f"{agg.function}({name})"
        carry_frame = _UNBOUNDED_FRAME if is_unbounded else _PRECEDING_FRAME
        slice_frame = _CUMULATIVE_FRAME if is_unbounded else agg.frame
        partial_exprs[name] = f"{agg.function}({agg.value})"
        carry_exprs[name] = (
            f"{merge_expr} {_over_clause(ordering.key, ['_slice'], carry_frame)}"
        )
        input_exprs[name] = "NULL" if is_unbounded else agg.value
        final_exprs[name] = (
            f"{merge_expr} {_over_clause(slice_key, ('_is_row', *ordering.order), slice_frame)}"
        )

    carry_rows = sliced.groupBy(*slice_key).agg(*named_columns(**partial_exprs))
    carry_rows = carry_rows.select(
        *slice_key, *named_columns(_is_row="false", **carry_exprs)
    )
    carry_rows = carry_rows.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    )
    combined = union_by_name(
        sliced.select("*", *named_columns(_is_row="true", **input_exprs)), carry_rows
    )
    return assign(combined, **final_exprs).filter("_is_row").drop("_slice", "_is_row")


def get_last_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    value_columns = sql_list(*(column for column in rows.columns if column not in key))
    last_row_agg = named_columns(
        _last=f"max_by(struct({value_columns}), struct({sql_list(*order_by)}))"
    )
    return rows.groupBy(*key).agg(*last_row_agg).select(*key, "_last.*")
