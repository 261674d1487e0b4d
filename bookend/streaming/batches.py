"""Deferred writes, caching and record deduplication for micro-batches."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from bookend.functions.sql import named_columns, union_by_name
from bookend.operators.lookup import materialize_with_size
from bookend.operators.positions import (
    BITMAP_KEY,
    BITMAP_SCHEMA,
    build_offset_bitmaps,
    split_duplicates,
    exclude_offsets,
    build_bitmaps_with_duplicates,
)
from bookend.sources.folders import Folder
from bookend.sources.logs import PARTITION_COLUMNS
from bookend.sources.outputs import Outputs
from bookend.sources.parallel import run_in_parallel
from bookend.sources.scratch import fits_one_task
from bookend.sources.tables import KeyedTable


class Batch:
    """Context manager that collects a micro-batch's writes and runs them in parallel on success."""

    def __init__(self, number: int, outputs: Outputs):
        self.number = number
        self._outputs = outputs
        self._writes: list[Callable[[], object]] = []
        self._caches = ExitStack()

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._caches:
            if exc_value is None:
                run_in_parallel(self._outputs.spark, *self._writes)

    def cached(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch ends. Lost partitions are recomputed."""
        self._caches.callback(rows.unpersist)
        return rows.persist()

    def defer(self, write_fn: Callable[..., object], *args: object) -> None:
        """Queue a write to run when the batch ends."""
        self._writes.append(partial(write_fn, *args))

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Defer an append to each of the named output tables."""
        self.defer(self._outputs.write, tables, self.number)


def _deduplicate_batch(rows: DataFrame, batch: Batch) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated ``rows``, backed by the cache, and their offset bitmaps.

    For large batches, the bitmaps identify potential duplicates so that only those are shuffled.
    """
    if fits_one_task(rows):
        deduplicated = batch.cached(rows.distinct())
        return deduplicated, build_offset_bitmaps(deduplicated)
    rows = batch.cached(rows)
    bitmaps_with_duplicates = batch.cached(build_bitmaps_with_duplicates(rows))
    bitmaps = bitmaps_with_duplicates.filter("word IS NOT NULL").drop("repeated")
    duplicates = materialize_with_size(
        bitmaps_with_duplicates.filter("NOT repeated <=> 0").drop("bits"),
        store=batch.cached,
    )
    if not duplicates.count:
        return rows, bitmaps
    if not duplicates.fits_broadcast:
        return batch.cached(rows.distinct()), bitmaps
    unique_rows, potential_duplicates = split_duplicates(rows, duplicates)
    return (
        union_by_name(unique_rows, batch.cached(potential_duplicates.distinct())),
        bitmaps,
    )


class SeenPositions(KeyedTable):
    """Tracks the offsets a stream has delivered in bitmaps, using one bit per offset.

    Deduplication is exact regardless of arrival order or delay. ``dropDuplicates`` would need
    either a state row for every record ever seen, or a watermark that drops late records.
    """

    def __init__(self, folder: Folder):
        # A batch's offsets are close together, so co-locate neighboring bitmap words.
        super().__init__(
            folder,
            BITMAP_SCHEMA,
            BITMAP_KEY,
            locality=(*PARTITION_COLUMNS, "word div 65536"),
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Merge the versions of each bitmap word with a bitwise OR, as bits are never cleared."""
        aggregations = named_columns(
            bits="bit_or(bits)", _batch="max(_batch)", _live="any(_live)"
        )
        return versions.groupBy(*self.key).agg(*aggregations)

    def first_deliveries(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Deduplicate ``rows`` within and across batches, marking them seen when the batch ends."""
        records, bitmaps = _deduplicate_batch(rows, batch)
        batch.defer(self.merge, batch.number, bitmaps)

        seen_bitmaps = self.versions(before=batch.number, keys=bitmaps)
        overlaps = seen_bitmaps.join(
            bitmaps.toDF(*BITMAP_KEY, "arrived"), self.key
        ).filter("bits & arrived <> 0")
        return records if overlaps.isEmpty() else exclude_offsets(records, overlaps)
