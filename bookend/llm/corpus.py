"""Helpers for reading, identifying and enriching documents.

Operators that compare documents key each by its **identity**: its ``doc_id`` followed by a hash of
its text. The document with the smaller identity is considered *earlier*, and null IDs sort last.
Rows with the same identity are treated as one document and all receive the same result.
"""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.sources.logs import DataSource, read_tables
from bookend.sources.scratch import fits_one_task, keep

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDENTITY_COLUMNS = ["id", "version"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: DataSource, table: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from a data folder or a mapping of named DataFrames.

    A single small documents file is repartitioned so that one task does not do all the work.
    """
    df = read_tables(spark, source, SCHEMAS[table], table)
    if table == "documents" and len(df.inputFiles()) == 1 and fits_one_task(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def held_out() -> Column:
    """Check whether a document is in the one-third holdout set. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def identity_columns() -> list[Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS`` for a documents table."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def enrich_documents(
    documents_df: DataFrame,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
    on: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join ``documents_df`` to ``lookup_df`` and add the fields of ``build_result(match)``.

    ``lookup_df`` must have at most one row per join key: the columns named in ``on``, or the
    document identity by default. ``match`` is the matching row as a struct, or null if there is
    none. If ``lookup_df`` comes from ``checkpoint_and_cleanup``, adaptive query execution can split
    the skewed partitions caused by heavily duplicated documents.
    """
    temp_col = _temp_column_name()
    join_keys = on or dict(zip(IDENTITY_COLUMNS, identity_columns(), strict=True))
    temp_keys = {temp_col + key: value for key, value in join_keys.items()}
    keyed_df = lookup_df.select(*join_keys, F.struct("*")).toDF(*temp_keys, temp_col)
    joined_df = documents_df.withColumns(temp_keys).join(
        keyed_df, list(temp_keys), "left"
    )
    return with_struct_fields(joined_df, build_result(F.col(temp_col))).drop(
        temp_col, *temp_keys
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a per-key ``summary_df``.

    Adaptive query execution splits a skewed key across tasks, but only if both sides are shuffled
    for the join itself. Also joining on a hash of the key stops Spark from reusing the summary's
    partitioning, which would send all rows for that key to one task.
    """
    hash_col = _temp_column_name()
    left_df, right_df = (
        side.withColumn(hash_col, F.hash(join_key)) for side in (df, summary_df)
    )
    return left_df.join(right_df, [hash_col, join_key], how).drop(hash_col)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is read at planning time, so use select("*") to force a new plan.
        return keep(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _temp_column_name() -> str:
    return f"_{uuid4().int}"
