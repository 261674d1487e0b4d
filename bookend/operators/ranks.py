"""Exact order statistics computed without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bookend.functions.sql import named_columns
from bookend.operators.sequence import (
    Ordering,
    partition_agg,
    cumulative_agg,
    with_window_aggregates,
)

VALUES_PER_SLICE = 32_768


def order_by_value(key: Sequence[str], value: str) -> Ordering:
    """Return the ordering for a histogram with one row per key and integer ``value``."""
    return Ordering(tuple(key), (value,), f"({value}) div {VALUES_PER_SLICE}")


def percentiles(
    df: DataFrame, key: Sequence[str], value: str, **percents: float
) -> DataFrame:
    """Summarize an integer column per key as ``size``, ``least``, ``greatest`` and ``mean``.

    Each entry in ``percents`` adds a nearest-rank percentile column, without interpolation. Values
    are first aggregated into a histogram, which is then ranked in slices.
    """
    histogram = df.groupBy(*key, value).agg(*named_columns(_rows="count(*)"))
    ranked = with_window_aggregates(
        histogram,
        order_by_value(key, value),
        _rank=cumulative_agg("sum", "_rows"),
        _size=partition_agg("sum", "_rows"),
    )
    percentile_exprs = {
        name: f"min({value}) FILTER (WHERE _rank * 100 >= _size * {percent})"
        for name, percent in percents.items()
    }
    return ranked.groupBy(*key).agg(
        *named_columns(
            size="sum(_rows)",
            least=f"min({value})",
            greatest=f"max({value})",
            mean=f"sum(double({value}) * _rows) / sum(_rows)",
            **percentile_exprs,
        )
    )
