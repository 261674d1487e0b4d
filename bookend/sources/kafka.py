"""Kafka sources and sinks for the streaming jobs.

Reading and writing require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bookend.functions.sql import named_columns, quoted
from bookend.sources.folders import Location
from bookend.sources.logs import HEADERS_TYPE
from bookend.topics import Topic

SOURCE_HEADER = "source-position"
_KAFKA_HEADERS_TYPE = "array<struct<key: string, value: binary>>"


def from_kafka_layout(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source schema to the log schema."""
    return kafka_df.select(
        named_columns(
            record_offset="`offset`",
            partition_no="`partition`",
            topic="topic",
            record_ts="`timestamp`",
            record_key="key",
            record_value="value",
            headers=f"cast(headers AS {HEADERS_TYPE})",
        )
    )


def to_kafka_layout(records_df: DataFrame) -> DataFrame:
    """Convert log records to Spark's Kafka sink schema.

    The sink provides at-least-once delivery, so each record gets a header with its source
    partition and offset, which consumers can use to deduplicate.
    """
    position_expr = "binary(concat(partition_no, ':', record_offset))"
    source_header_expr = (
        f"named_struct('key', '{SOURCE_HEADER}', 'value', {position_expr})"
    )
    headers_expr = f"array_append(coalesce(cast(headers AS {_KAFKA_HEADERS_TYPE}), array()), {source_header_expr})"
    return records_df.select(
        "topic",
        *named_columns(key="record_key", value="record_value", headers=headers_expr),
    )


def create_kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[Topic], **options: str
) -> Callable[[Topic], DataFrame]:
    """Return a function that maps a topic to a stream of its committed records in the log schema.

    All ``topics`` share one subscription, so ``maxOffsetsPerTrigger`` is split proportionally
    across them. ``options`` are passed to the Kafka source.
    """
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": ",".join(topic.name for topic in topics),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    kafka_df = (
        spark.readStream.format("kafka").options(**default_options | options).load()
    )
    return lambda topic: from_kafka_layout(kafka_df).filter(
        f"topic = {quoted(topic.name)}"
    )


def create_topic_writer(
    records_df: DataFrame,
    bootstrap_servers: str,
    checkpoint_dir: Location,
    **options: str,
) -> DataStreamWriter:
    """Create a stream writer that routes each log record to the topic in its ``topic`` column."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "checkpointLocation": str(checkpoint_dir),
    }
    return (
        to_kafka_layout(records_df)
        .writeStream.format("kafka")
        .options(**default_options | options)
    )
