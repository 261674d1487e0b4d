"""Time series gap filling and time range boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bookend.functions.sql import sql_list

_PERIODS_PER_CHUNK = 4096


def fill_periods(series: DataFrame, period: str, key: Sequence[str] = ()) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first and last period.

    ``series`` has one row per key and hour or day, so its size depends on the time range rather
    than traffic volume. Gaps are filled in chunks so an outlier timestamp can't build a huge array.
    """
    partition_clause = f"PARTITION BY {sql_list(*key)}" if key else ""
    gap_end = f"coalesce(lead({period}) OVER ({partition_clause} ORDER BY {period}) - 1, {period})"
    chunk_end = f"least(_start + {_PERIODS_PER_CHUNK - 1}, _gap_end)"
    measures = [column for column in series.columns if column not in (*key, period)]
    return (
        series.selectExpr("*", f"{gap_end} AS _gap_end")
        .selectExpr(
            "*",
            f"explode(sequence({period}, _gap_end, {_PERIODS_PER_CHUNK})) AS _start",
        )
        .selectExpr("*", f"explode(sequence(_start, {chunk_end})) AS _filled")
        .selectExpr(
            *key,
            *(
                f"if(_filled = {period}, {measure}, 0) AS {measure}"
                for measure in measures
            ),
            f"_filled AS {period}",
        )
    )


def compute_time_boundaries(records: DataFrame, num_ranges: int) -> list[int]:
    """Return ascending epoch-millisecond boundaries for ranges with similar record counts."""
    if num_ranges < 2:
        return []
    fractions = f"array({sql_list(*(i / num_ranges for i in range(1, num_ranges)))})"
    quantiles = (
        f"percentile_approx(unix_millis(record_ts), {fractions}, {100 * num_ranges})"
    )
    (boundaries,) = records.selectExpr(quantiles).first()
    return boundaries or []


def latest_timestamp_ms(*candidates: DataFrame) -> str:
    """Return a SQL literal for the latest ``record_ts`` in epoch milliseconds, or null if none.

    Uses the first non-empty DataFrame in ``candidates`` without reading the rest.
    """
    for records in candidates:
        (latest_ms,) = records.selectExpr("max(unix_millis(record_ts))").first()
        if latest_ms is not None:
            return f"bigint({latest_ms})"
    return "bigint(NULL)"
