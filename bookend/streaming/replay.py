"""Replay stored logs through streaming jobs, for backfills or testing against real traffic.

Rows are split, unchanged, into a few chunks called deliveries. Jobs are started and stopped for
each delivery, so any state they need across deliveries has to be persisted and restored.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.sql import sql_list, named_columns
from bookend.operators.lookup import lookup
from bookend.operators.periods import compute_time_boundaries
from bookend.operators.positions import (
    BITMAP_SCHEMA,
    build_offset_bitmaps,
    exclude_offsets,
)
from bookend.sources.folders import Folder, Location
from bookend.sources.logs import (
    LOG_SCHEMA,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    read_log,
)
from bookend.sources.outputs import Outputs
from bookend.sources.scratch import SCRATCH_WRITE_OPTIONS
from bookend.sources.tables import AppendTable
from bookend.topics import Topic

NUM_DELIVERIES = 3

# Adds a zero-based ``delivery`` index to each row of a log, given the number of deliveries.
DeliverySplitter = Callable[[DataFrame, int], DataFrame]
Job = TypeVar("Job")


def _delivery_index_expr(boundaries: str, value: str) -> str:
    return f"size(filter({boundaries}, cut -> cut < {value})) AS delivery"


def in_replay_order(log: DataFrame, deliveries: int) -> DataFrame:
    """Split by event time, so each delivery is strictly older than the next across all topics."""
    boundaries = f"array({sql_list(*compute_time_boundaries(log, deliveries))})"
    return log.selectExpr(
        "*", _delivery_index_expr(boundaries, "unix_millis(record_ts)")
    )


def in_offset_order(
    log: DataFrame, deliveries: int, times: DataFrame | None = None
) -> DataFrame:
    """Split each partition in offset order, just before its first record past each time boundary.

    Boundaries use the ``record_ts`` of each position in ``times``, which defaults to ``log``.
    """
    times = log if times is None else times
    end_offset_exprs = (
        f"min(record_offset) FILTER (WHERE unix_millis(record_ts) > {boundary_ms}) - 1"
        for boundary_ms in compute_time_boundaries(times, deliveries)
    )
    boundaries = times.groupBy(*PARTITION_COLUMNS).agg(
        *named_columns(cuts=f"array({sql_list(*end_offset_exprs)})")
    )
    with_boundaries = lookup(log, boundaries, PARTITION_COLUMNS)
    return with_boundaries.selectExpr(
        *log.columns, _delivery_index_expr("cuts", "record_offset")
    )


def in_even_shares(log: DataFrame, deliveries: int) -> DataFrame:
    """Split each partition into equal offset ranges, preserving offset order."""
    offset_ranges = log.groupBy(*PARTITION_COLUMNS).agg(
        *named_columns(low="min(record_offset)", high="max(record_offset)")
    )
    delivery_expr = (
        f"(record_offset - low) div ((high - low) div {deliveries} + 1) AS delivery"
    )
    return lookup(log, offset_ranges, PARTITION_COLUMNS).selectExpr(
        *log.columns, delivery_expr
    )


def in_any_order(log: DataFrame, deliveries: int) -> DataFrame:
    """Assign records to deliveries by hash, ignoring time and offset order."""
    return log.selectExpr(
        "*", f"pmod(hash({sql_list(*POSITION_COLUMNS)}), {deliveries}) AS delivery"
    )


def split_by_arrival_order(arrivals: DataFrame) -> DeliverySplitter:
    """Return a splitter that preserves offset order and splits on broker arrival times."""
    return partial(
        in_offset_order, times=arrivals.withColumnRenamed("arrived_at", "record_ts")
    )


class Replay:
    """Replays the logs in a data directory in the given number of ``deliveries``.

    A new instance with the same directories resumes where the previous one stopped, then picks up
    newly appended records. The state directory defaults to ``state`` inside the output directory.
    To feed several jobs, call ``deliver`` inside a ``with`` block.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Location,
        output_dir: Location | None = None,
        state_dir: Location | None = None,
        deliveries: int = NUM_DELIVERIES,
    ):
        self.spark = spark
        self.data = Folder(spark, data_dir)
        self.output = Outputs(spark, output_dir).folder
        self.state = Folder(spark, state_dir) if state_dir else self.output / "state"
        self.deliveries = deliveries
        self._queue = self.state / "replay"
        self._queued = AppendTable(self.state / "replayed", BITMAP_SCHEMA)
        self._finished = self.state / "replay_finished"
        self.inbox = self._queue / "inbox"

    def __enter__(self) -> "Replay":
        self._queue.publish(Folder.create)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        """On success, remove the staged copy of the logs if this replay created it."""
        if exc_value is None:
            self._queue.withdraw()

    def _enqueue(
        self, topics: Sequence[Topic], splitter: DeliverySplitter, closes: bool
    ) -> None:
        """Stage records not enqueued by an earlier replay as a new load, split into deliveries."""
        log, load_id = (
            read_log(self.spark, self.data, *topics),
            self._queued.next_batch(),
        )
        if load_id:
            log = exclude_offsets(log, self._queued.read())
            if log.isEmpty():
                return
            if closes and self._finished.exists():
                raise ValueError(
                    f"the logs have grown, but the input of {self.state} has ended"
                )

        def write_deliveries(folder: Folder) -> None:
            rows = splitter(log, self.deliveries).selectExpr("*", "topic AS log")
            rows.write.options(**SCRATCH_WRITE_OPTIONS).partitionBy(
                "delivery", "log"
            ).parquet(folder.path)
            if not _list_pending_deliveries(folder):
                # Write one batch even for empty logs, so that the jobs create their tables.
                log.write.parquet(f"{folder}/delivery=0/log={topics[0].name}")

        load_dir = self._queue / f"load-{load_id}"
        if load_dir.exists():
            log = self.spark.read.schema(LOG_SCHEMA).parquet(load_dir.path)
        self._queued.write(
            build_offset_bitmaps(log),
            load_id,
            partial(load_dir.publish, write_deliveries),
        )

    def deliver(
        self,
        topics: Sequence[Topic],
        splitter: DeliverySplitter = in_replay_order,
        closes: bool = False,
    ) -> Iterator[bool]:
        """Move each delivery into the inbox in order, and yield whether it was the last.

        Set ``closes`` if the last delivery permanently ends the jobs' input. Replaying records
        appended after that raises ``ValueError``.
        """
        self._enqueue(topics, splitter, closes)
        load_dirs = (
            self._queue / f"load-{load_id}" for load_id in self._queued.batches()
        )
        pending_dirs = [
            delivery_dir
            for load_dir in load_dirs
            for delivery_dir in _list_pending_deliveries(load_dir)
        ]
        for index, delivery_dir in enumerate(pending_dirs):
            if index:
                yield False
            for topic in topics:
                if (topic_dir := delivery_dir / f"log={topic.name}").exists():
                    topic_dir.move_to(
                        (self.inbox / topic.name).create() / f"delivery-{uuid4().hex}"
                    )
        self._finished.create()
        yield True

    def through(
        self,
        job_type: type[Job],
        splitter: DeliverySplitter = in_replay_order,
        **options,
    ) -> Job:
        """Create a job with ``options``, run all deliveries through it and return the job."""
        job = job_type(self.spark, self.inbox, self.output, self.state, **options)
        with self:
            for is_last in self.deliver(
                job_type.TOPICS, splitter, job_type.CLOSES_AT_END
            ):
                job.catch_up(final=is_last)
        return job


def _list_pending_deliveries(load_dir: Folder) -> list[Folder]:
    """Return a load's non-empty delivery directories, sorted by delivery index."""
    indexes = (
        name.partition("=")[2]
        for name in load_dir.names()
        if name.startswith("delivery=")
    )
    delivery_dirs = (
        load_dir / f"delivery={index}" for index in sorted(indexes, key=int)
    )
    return [delivery_dir for delivery_dir in delivery_dirs if delivery_dir.names()]
