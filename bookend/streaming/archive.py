"""Streaming archival of raw records from the input topics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.sql import named_columns, union_by_name
from bookend.sources.folders import Location
from bookend.sources.logs import PARTITION_COLUMNS
from bookend.sources.outputs import CONSUMED
from bookend.sources.tables import VersionedTable
from bookend.streaming.batches import Batch
from bookend.streaming.jobs import MicroBatchJob
from bookend.streaming.replay import NUM_DELIVERIES, Replay, in_offset_order
from bookend.topics import INPUT_TOPICS


class Archiver(MicroBatchJob):
    """Appends every delivered row to an audit table and tracks the next offset of each partition.

    An offset is published only after the rows preceding it, so it is always safe to commit.
    """

    TOPICS = INPUT_TOPICS
    DROPS_REPEATS = False

    @cached_property
    def positions(self) -> VersionedTable:
        schema = "topic string, partition_no int, next_offset bigint, deliveries bigint"
        return VersionedTable(self.outputs.folder / "positions", schema)

    def rows(self) -> DataFrame:
        return union_by_name(*map(self.log, INPUT_TOPICS))

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.outputs.write({CONSUMED: rows}, batch.number)
        offsets = rows.selectExpr(
            *PARTITION_COLUMNS, "record_offset + 1 AS next_offset", "1L AS deliveries"
        )
        aggregations = named_columns(
            next_offset="max(next_offset)", deliveries="sum(deliveries)"
        )
        by_partition = union_by_name(
            self.positions.read(before=batch.number), offsets
        ).groupBy(*PARTITION_COLUMNS)
        batch.defer(
            self.positions.advance, by_partition.agg(*aggregations), batch.number
        )


def audit_consumed_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream both input topics into an audit table and return each partition's progress."""
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    job = replay.through(Archiver, in_offset_order)
    return job.positions.read()
