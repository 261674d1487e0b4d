"""A compact, sharded summary of an id set for approximate membership with no false negatives.

Each id is stored as a three-byte hash fingerprint in one of many small shards. A false positive
requires a non-member's fingerprint to occur in its shard, about once in 100,000 lookups. The
summary is a table, so it is built and probed in parallel and never has to fit in one process.
"""

from pyspark.sql import DataFrame

from bookend.functions.sql import named_columns
from bookend.operators.lookup import lookup, materialize_with_size

IDS_PER_SHARD = 64
_FINGERPRINT_HEX = "lpad(hex(_hash & 16777215), 6, '0')"


def _shard_expr(num_shards: int) -> str:
    return f"pmod(shiftright(_hash, 24), {num_shards}) AS shard"


def build_fingerprint_summary(df: DataFrame, column: str) -> DataFrame:
    """Build a summary of the non-null values of ``column``, using just over 3 bytes per value."""
    non_null = df.filter(f"{column} IS NOT NULL")
    hashes = materialize_with_size(
        non_null.selectExpr(f"xxhash64({column}) AS _hash").distinct()
    )
    num_shards = hashes.count // IDS_PER_SHARD + 1
    packed = f"unhex(concat_ws('', sort_array(collect_list({_FINGERPRINT_HEX}))))"
    grouped = hashes.rows.selectExpr("_hash", _shard_expr(num_shards)).groupBy("shard")
    return grouped.agg(
        *named_columns(fingerprints=packed, shards=f"bigint({num_shards})")
    )


def anti_join_summary(df: DataFrame, column: str, summary: DataFrame) -> DataFrame:
    """Filter distinct rows to those whose ``column`` is null or definitely not in ``summary``."""
    first_shard = summary.select("shards").first()
    if first_shard is None:
        return df
    hashed = df.selectExpr(
        "*", f"xxhash64({column}) AS _hash", _shard_expr(first_shard.shards)
    )
    probed = lookup(hashed, summary.drop("shards"), ["shard"])
    might_contain = (
        f"{column} IS NOT NULL AND contains(fingerprints, unhex({_FINGERPRINT_HEX}))"
    )
    return probed.filter(f"({might_contain}) IS NOT TRUE").select(*df.columns)
