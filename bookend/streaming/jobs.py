"""Base classes for streaming jobs: sources, checkpoints, startup and end-of-input handling."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from bookend.functions.sql import union_by_name
from bookend.sources.folders import Folder, Location
from bookend.sources.logs import stream_log
from bookend.sources.outputs import Outputs
from bookend.sources.scratch import is_local_session
from bookend.sources.tables import AppendTable, VersionedTable
from bookend.streaming.batches import Batch, SeenPositions
from bookend.topics import Topic

# Returns a streaming DataFrame of a topic's raw records from any source, e.g. files or a broker.
Feed = Callable[[Topic], DataFrame]

MAX_TIMESTAMP = "TIMESTAMP '9000-01-01 00:00:00Z'"

# On a POSIX file system a plain rename is atomic, and far cheaper than the default file manager.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# Micro-batch caches are short-lived and mostly hold unique IDs, which compress poorly.
_BATCH_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_PROGRESS_RETENTION_SETTINGS = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}

_log = logging.getLogger(__name__)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass
class StreamJob(ABC):
    """A restartable streaming query.

    ``source`` is a ``Feed`` or a directory with one subdirectory of log files per topic, such as
    another job's output. The output and state directories must be kept or replaced together.
    """

    TOPICS: ClassVar[tuple[Topic, ...]]
    # Whether the end of input finalizes the results, so that no further input is allowed.
    CLOSES_AT_END: ClassVar[bool] = False

    spark: SparkSession
    source: Location | Feed
    output_dir: Location
    state_dir: Location

    def __post_init__(self) -> None:
        self.outputs = Outputs(self.spark, self.output_dir)
        self.state = Folder(self.spark, self.state_dir)
        self._checkpoint = self.state / "checkpoint"
        self._end_of_input = self.state / "end_of_input"

    @abstractmethod
    def rows(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure ``writer`` with the job's sink."""

    def settings(self) -> dict[str, str]:
        """Return the query's default Spark settings. Session settings take precedence."""
        settings = dict(_LOCAL_CHECKPOINT_SETTINGS) if self.state.is_local else {}
        if is_local_session(self.spark):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return settings

    def log(self, topic: Topic) -> DataFrame:
        """Return a streaming DataFrame of the topic's raw records."""
        if callable(self.source):
            return self.source(topic)
        return stream_log(self.spark, f"{self.source}/{topic.name}")

    def with_end_marker(self, records: DataFrame) -> DataFrame:
        """Append an otherwise null sentinel row at ``MAX_TIMESTAMP`` when the input ends."""
        return union_by_name(
            records, stream_log(self.spark, self._end_of_input).select("record_ts")
        )

    @cached_property
    def plan(self) -> DataFrame:
        """The DataFrame returned by ``rows``, built once and reused across restarts."""
        return self.rows()

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.plan.writeStream.option(
            "checkpointLocation", self._checkpoint.path
        )
        with _apply_default_settings(self.spark, self.settings()):
            return self.sink(writer.trigger(**trigger) if trigger else writer).start()

    def keep_running(self, interval: str) -> None:
        """Run the query until terminated, triggering every ``interval`` (e.g. ``30 seconds``)."""
        self.start(processingTime=interval).awaitTermination()

    def catch_up(self, final: bool = False) -> int:
        """Process all available input, stop, and return the number of input rows.

        ``final`` signals the end of input, which finalizes any results waiting for more data.
        """
        if final:
            marker_writer = self.spark.sql(f"SELECT {MAX_TIMESTAMP} AS record_ts").write
            (self._end_of_input / "marker").publish(
                lambda folder: marker_writer.parquet(folder.path)
            )
        with _apply_default_settings(
            self.spark, self.settings() | _PROGRESS_RETENTION_SETTINGS
        ):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        progress = query.recentProgress
        num_dropped = sum(
            op.numRowsDroppedByWatermark for p in progress for op in p.stateOperators
        )
        if num_dropped:
            _log.warning(
                "%s dropped %d rows that came too late",
                type(self).__name__,
                num_dropped,
            )
        return sum(p.numInputRows for p in progress)


class MicroBatchJob(StreamJob):
    """A job that processes micro-batches with ``foreachBatch`` and may write to several tables.

    A failed batch is retried with the same rows and batch ID. Tables are read as they were before
    that batch and writes are idempotent per batch ID, which gives exactly-once semantics.
    """

    # Whether redelivered records are deduplicated, within and across batches, before ``process``.
    DROPS_REPEATS = True

    def __post_init__(self) -> None:
        super().__post_init__()
        self._seen = SeenPositions(self.state / "seen")
        self._carried: dict[str, VersionedTable] = {}
        self._appended: dict[str, AppendTable] = {}

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> None:
        """Register the micro-batch's writes on ``batch``. ``rows`` is cheap to read repeatedly."""

    def carried(self, name: str, schema: StructType | str) -> VersionedTable:
        """Return a versioned state table that each batch overwrites for the next one."""
        return self._carried.setdefault(name, VersionedTable(self.state / name, schema))

    def appended(self, name: str, schema: StructType | str) -> AppendTable:
        """Return a state table that each batch appends to."""
        return self._appended.setdefault(name, AppendTable(self.state / name, schema))

    def start(self, **trigger) -> StreamingQuery:
        # A new checkpoint restarts batch IDs at 0, so its batches would look already committed.
        if not self._checkpoint.exists():
            for name in self.outputs.folder.names():
                table_dir = self.outputs.folder / name
                if (
                    not f"{self.state}/".startswith(f"{table_dir}/")
                    and table_dir.size_bytes()
                ):
                    raise ValueError(
                        f"{table_dir} was not written with the state in {self.state}"
                    )
        return super().start(**trigger)

    def settings(self) -> dict[str, str]:
        return super().settings() | _BATCH_CACHE_SETTINGS

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._run_batch)

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        with Batch(batch_id, self.outputs) as batch:
            if self.DROPS_REPEATS:
                rows = self._seen.first_deliveries(rows, batch)
            else:
                rows = batch.cached(rows)
            self.process(rows, batch)
