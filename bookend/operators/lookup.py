"""Skew-tolerant joins of a large DataFrame to a lookup table with unique join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from bookend.sources.scratch import keep

BROADCAST_BYTES_CONF = "spark.bookend.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 4096


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and estimated uncompressed size."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(threshold)

    def renamed(self, *columns: str) -> "SizedTable":
        return replace(self, rows=self.rows.toDF(*columns))


def _estimate_field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + 8 * coalesce(octet_length(to_json(`{field.name}`)), 0)"


def materialize_with_size(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = keep
) -> SizedTable:
    """Materialize ``df`` with ``store``, then count its rows and estimate its size."""
    materialized = store(df)
    row_bytes = " + ".join(
        ["8L", *map(_estimate_field_bytes, materialized.schema.fields)]
    )
    count, size_bytes = materialized.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    return SizedTable(materialized, count, size_bytes)


def lookup(
    df: DataFrame, table: DataFrame | SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that is usually small.

    The table is broadcast if its estimated size is within ``spark.bookend.broadcastBytes``;
    otherwise the join is salted. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    table = table if isinstance(table, SizedTable) else materialize_with_size(table)
    if table.fits_broadcast:
        return df.join(F.broadcast(table.rows), list(on), how)
    return salted_lookup(df, table.rows, on, how)


def salted_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join distinct rows to a lookup table of any size, salting to spread hot keys across tasks.

    A lookup row is replicated only for the salts its key uses, so rare keys add no overhead. The
    salt is a hash of the row's contents, so it is deterministic across task retries. ``df`` is
    scanned twice, so it should be cheap to read.
    """
    salted = df.selectExpr("*", f"pmod(xxhash64(*), {NUM_SALTS}) AS _salt")
    replicated = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
