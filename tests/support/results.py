"""Results as plain Python values, and comparing them."""

from collections import namedtuple
from dataclasses import dataclass
from math import isclose
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def to_named_tuples(table: pa.Table) -> list[tuple]:
    """Named tuples, with timestamps as epoch milliseconds."""
    row = namedtuple("Row", table.column_names, rename=True)
    columns = (
        (
            column.cast(pa.timestamp("ms")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return [row(*values) for values in zip(*(column.to_pylist() for column in columns))]


def collect_rows(frame, *columns: str) -> list[tuple]:
    """The rows of a DataFrame, or of the given expressions over it."""
    return to_named_tuples((frame.selectExpr(*columns) if columns else frame).toArrow())


def read_parquet_rows(folder: Path, *columns: str) -> list[tuple]:
    """What any Parquet reader finds under ``folder``."""
    if not folder.exists():
        return []
    return to_named_tuples(
        pq.read_table(folder, columns=list(columns) or None, partitioning=None)
    )


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual, expected) -> None:
    """Assert that both hold the same rows as often, in any order and up to rounding errors."""

    def order(row):
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


@dataclass
class Result:
    """What a job returned, and where it wrote. ``again`` is what a second run there returned."""

    rows: list[tuple]
    again: list[tuple] | None
    output: Path

    def __iter__(self):
        return iter(self.rows)

    def table(self, name: str, *columns: str) -> list[tuple]:
        return read_parquet_rows(self.output / name, *columns)


def job(function=None, **options):
    """Mark a test as checking a job. Options: ``data`` to fix the folder, ``twice`` to rerun."""
    return pytest.mark.job.with_args(function, **options)
