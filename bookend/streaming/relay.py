"""The topic-to-topic correlation service, run as two stages connected by a re-keyed topic."""

from dataclasses import dataclass
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bookend.functions.records import KEY_TEXT, TRACE
from bookend.functions.sql import quoted, union_by_name
from bookend.operators.codec import get_rejected_records
from bookend.operators.service import (
    REKEYED_SCHEMA,
    TARGET_PARTITIONS,
    build_rekeyed_records,
)
from bookend.operators.traffic import decode_requests
from bookend.sources.folders import Folder, Location
from bookend.sources.kafka import to_kafka_layout
from bookend.sources.logs import LOG_COLUMNS, POSITION_COLUMNS, stream_log
from bookend.sources.outputs import DEAD_LETTERS
from bookend.sources.tables import AppendTable
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import Feed, MicroBatchJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay
from bookend.streaming.service import CorrelationService
from bookend.topics import (
    BOOKING_RESPONSES,
    INPUT_TOPICS,
    OUTPUT_TOPICS,
    POSTING_REQUESTS,
    REKEYED_REQUESTS,
    Topic,
)


@dataclass
class Rekeyer(MicroBatchJob):
    """Appends valid posting requests to the re-keyed topic, preserving order per booking.

    Responses are passed through unchanged in the same batch, so a downstream stage that reads
    both outputs never sees a response before a request that arrived earlier.
    """

    TOPICS = INPUT_TOPICS

    partitions: int = TARGET_PARTITIONS

    def rows(self) -> DataFrame:
        return union_by_name(
            decode_requests(self.log(POSTING_REQUESTS)), self.log(BOOKING_RESPONSES)
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        requests, responses = (
            rows.filter(f"topic = {quoted(t.name)}") for t in INPUT_TOPICS
        )
        batch.append(
            {
                REKEYED_REQUESTS.name: build_rekeyed_records(requests, self.partitions),
                BOOKING_RESPONSES.name: responses.select(*LOG_COLUMNS),
                DEAD_LETTERS: get_rejected_records(requests),
            }
        )


class _RekeyedCorrelationService(CorrelationService):
    """Correlates the output of a ``Rekeyer``, which is already deduplicated."""

    DROPS_REPEATS = False

    def log(self, topic: Topic) -> DataFrame:
        source_topic = REKEYED_REQUESTS if topic is POSTING_REQUESTS else topic
        return stream_log(self.spark, f"{self.source}/{source_topic.name}")


@dataclass
class Sender(MicroBatchJob):
    """Writes both output topics to Kafka ``servers`` (at least once) or to files (exactly once)."""

    TOPICS = OUTPUT_TOPICS
    DROPS_REPEATS = False

    servers: str | None = None

    def rows(self) -> DataFrame:
        records = union_by_name(*map(self.log, self.TOPICS))
        return to_kafka_layout(records) if self.servers else records

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.servers:
            return writer.format("kafka").option(
                "kafka.bootstrap.servers", self.servers
            )
        return super().sink(writer)

    def process(self, rows: DataFrame, batch: Batch) -> None:
        batch.append(
            {t.name: rows.filter(f"topic = {quoted(t.name)}") for t in self.TOPICS}
        )


class TopicService:
    """Re-keys and correlates the input topics, then publishes to the output topics.

    Stages run sequentially, so each sees only complete upstream batches. They write to the
    subdirectories ``rekeyed``, ``service`` and, if no Kafka ``servers`` are given, ``sent``.
    Additional ``options`` are passed to ``CorrelationService``.
    """

    TOPICS = INPUT_TOPICS
    CLOSES_AT_END = False

    def __init__(
        self,
        spark: SparkSession,
        source: Location | Feed,
        output_dir: Location,
        state_dir: Location,
        servers: str | None = None,
        partitions: int = TARGET_PARTITIONS,
        **options,
    ):
        def get_stage_dirs(stage: str) -> tuple[Folder, Folder]:
            return Folder(spark, output_dir) / stage, Folder(spark, state_dir) / stage

        self.rekeyer = Rekeyer(spark, source, *get_stage_dirs("rekeyed"), partitions)
        self.service = _RekeyedCorrelationService(
            spark, self.rekeyer.output_dir, *get_stage_dirs("service"), **options
        )
        self.sender = Sender(
            spark, self.service.output_dir, *get_stage_dirs("sent"), servers
        )

    def catch_up(self, final: bool = False) -> int:
        """Process all available input through every stage and return the number of input rows."""
        num_input_rows = self.rekeyer.catch_up(final)
        self.service.catch_up(final)
        self.sender.catch_up(final)
        return num_input_rows

    def keep_running(self, interval: str) -> None:
        """Process available input every ``interval`` (e.g. ``30 seconds``) until interrupted."""
        (trigger_interval,) = self.rekeyer.spark.sql(
            f"SELECT INTERVAL {quoted(interval)}"
        ).first()
        while True:
            next_run_at = monotonic() + trigger_interval.total_seconds()
            self.catch_up()
            sleep(max(next_run_at - monotonic(), 0))


def topic_to_topic_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Run the service in two stages, and return every record of the re-keyed and output topics."""
    job = Replay(spark, data_dir, output_dir, state_dir, deliveries).through(
        TopicService
    )
    rekeyed_table = AppendTable(
        job.rekeyer.outputs.folder / REKEYED_REQUESTS.name, REKEYED_SCHEMA
    )
    output_dfs = (job.sender.outputs.read(topic.name) for topic in OUTPUT_TOPICS)
    return union_by_name(rekeyed_table.read(), *output_dfs).selectExpr(
        "topic AS out_topic",
        *POSITION_COLUMNS,
        f"{KEY_TEXT} AS out_key",
        "string(record_value) AS out_value",
        f"{TRACE} AS trace",
        "target_partition",
    )
