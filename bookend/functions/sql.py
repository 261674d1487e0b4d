"""Small helpers for composing SQL expressions and DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(*items: object) -> str:
    """Join ``items`` into a comma-separated SQL list."""
    return ", ".join(str(item) for item in items)


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def assign(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns in ``rows`` using SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_key_hash(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Add a ``KEY_HASH`` column to put before ``key_columns`` wherever Spark sorts by them.

    Sorting is fast only when the first eight bytes decide the order, and IDs often share a prefix.
    """
    return rows.selectExpr("*", f"xxhash64({sql_list(*key_columns)}) AS {KEY_HASH}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
