"""Readers with explicit schemas for captured topic logs and related tables.

A data folder stores each table as ``<name>.parquet``, either one file or a folder of files. To read
catalog tables or a specific time range, pass a mapping from table names to DataFrames instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookend.functions.sql import quoted, union_by_name
from bookend.sources.folders import Folder, Location
from bookend.topics import Topic

DataSource = Location | Mapping[str, DataFrame]

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"
_LOG_COLUMN_TYPES = {
    "record_offset": "bigint",
    "partition_no": "int",
    "topic": "string",
    "record_ts": "timestamp",
    "record_key": "binary",
    "record_value": "binary",
    "headers": HEADERS_TYPE,
}
LOG_COLUMNS = tuple(_LOG_COLUMN_TYPES)
LOG_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _LOG_COLUMN_TYPES.items()
)

# Rows with the same topic, partition and offset are exact duplicates of one record.
POSITION_COLUMNS = ("partition_no", "record_offset")
PARTITION_COLUMNS = ("topic", "partition_no")
RECORD_ID_COLUMNS = ("topic", *POSITION_COLUMNS)

SNAPSHOT_SCHEMA = (
    "booking_id string, event_time bigint, payment_uid string, correlation_id string, "
    "payload string, stored_at bigint"
)
COMMITS_SCHEMA = (
    "consumer_group string, topic string, partition_no int, next_offset bigint, "
    "committed_at timestamp"
)
ARRIVALS = "record_arrivals"
ARRIVALS_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, arrived_at timestamp"
)
ACKS_SCHEMA = (
    "acked_at timestamp, topic string, partition_no int, record_offset bigint, "
    "record_ts timestamp, error_name string"
)


def table_name(table: str) -> str:
    """Return the file or folder name of ``table`` within a data folder."""
    return f"{table}.parquet"


def read_tables(
    spark: SparkSession, data: DataSource, schema: str, *tables: str
) -> DataFrame:
    """Read and union the named ``tables`` using ``schema``."""
    if isinstance(data, Mapping):
        struct_type = StructType.fromDDL(schema)
        return union_by_name(*(data[table].to(struct_type) for table in tables))
    paths = (f"{data}/{table_name(table)}" for table in tables)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_log(spark: SparkSession, data: DataSource, *topics: Topic) -> DataFrame:
    """Read all captured rows of the given topics, including duplicates."""
    return read_tables(spark, data, LOG_SCHEMA, *(topic.table for topic in topics))


def stream_log(spark: SparkSession, folder: Location, **options: str) -> DataFrame:
    """Stream log rows from ``folder``, passing ``options`` to the file source."""
    reader = spark.readStream.schema(LOG_SCHEMA).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(Folder(spark, folder).create().path)


def create_rate_limited_feed(
    spark: SparkSession,
    folder: Location,
    topics: Sequence[Topic],
    max_bytes_per_trigger: int,
) -> Callable[[Topic], DataFrame]:
    """Return a function that maps a topic to a rate-limited stream from its subfolder.

    All ``topics`` share one source, which reads files in write order at about
    ``max_bytes_per_trigger`` per micro-batch. Separate limits would let responses be read before
    their requests.
    """
    for topic in topics:
        (Folder(spark, folder) / topic.name).create()
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes_per_trigger}
    path_glob = f"{folder}/{{{','.join(topic.name for topic in topics)}}}"
    records_df = (
        spark.readStream.schema(LOG_SCHEMA).options(**options).parquet(path_glob)
    )
    return lambda topic: records_df.filter(f"topic = {quoted(topic.name)}")


def read_snapshot(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the snapshot of requests pending at the start of the logs, one per booking id."""
    return read_tables(spark, data, SNAPSHOT_SCHEMA, "pending_snapshot")


def read_commits(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read consumer group offset commits, including duplicates."""
    return read_tables(spark, data, COMMITS_SCHEMA, "offset_commits")


def read_acks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read broker acknowledgements for sent records, including duplicates."""
    return read_tables(spark, data, ACKS_SCHEMA, "send_acks")


def read_arrivals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read broker log-append times for input topic records, including duplicates."""
    return read_tables(spark, data, ARRIVALS_SCHEMA, ARRIVALS)
