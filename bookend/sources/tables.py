"""Plain Parquet tables with atomic, idempotent writes.

Each write creates one immutable ``batch=N`` folder, committed by a single rename. Rewriting an
existing batch number is a no-op, which gives a retried job or micro-batch exactly-once semantics.
A table supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bookend.functions.sql import (
    KEY_HASH,
    sql_list,
    named_columns,
    union_by_name,
    with_key_hash,
)
from bookend.sources.folders import Folder
from bookend.sources.parallel import run_in_parallel
from bookend.sources.scratch import keep

# Writes are partitioned by this column when it is present.
PART = "part"

_BATCH_PREFIX = "batch="
_MAX_PARTS = 65_536
# Base rows sort before all changes, and a merge's deletes before its upserts.
_VERSION_RANK = "2 * ifnull(_batch, -1) + int(_live)"

# Disable dictionary encoding for these columns: Parquet would build a dictionary in every file,
# only to fall back to plain encoding.
_HIGH_CARDINALITY_COLUMNS = (
    *("record_offset", "record_ts", "record_key", "record_value"),
    *(
        "booking_id",
        "payment_uid",
        "correlation_id",
        "payload",
        "event_time",
        "stored_at",
    ),
    "headers.list.element.header_value",
)
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}


class _BatchFolders:
    def __init__(self, folder: Folder):
        self.folder = folder

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = (name for name in self.folder.names() if name.startswith(_BATCH_PREFIX))
        numbers = (int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return sorted(number for number in numbers if before is None or number < before)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def batch_folder(self, batch: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch}"


class TableSet(_BatchFolders):
    """A group of tables committed atomically: a batch is written for all of them or for none."""

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        def write_staging(staging: Folder) -> None:
            writers = ((rows.write, staging / name) for name, rows in tables.items())
            run_in_parallel(
                staging.spark,
                *(partial(writer.parquet, target.path) for writer, target in writers),
            )

        self.batch_folder(self.next_batch()).publish(write_staging)

    def newest(self, name: str) -> DataFrame:
        """Read the named table from the latest batch."""
        return self.folder.spark.read.parquet(
            (self.batch_folder(self.batches()[-1]) / name).path
        )


class _Table(_BatchFolders):
    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        super().__init__(folder)
        self.schema = schema
        self._written: dict[int, Folder] = {}

    def write(
        self, rows: DataFrame, batch: int, *pre_commit_actions: Callable[[], object]
    ) -> None:
        """Write ``rows`` under this batch number, unless the batch is already committed.

        ``pre_commit_actions`` run in parallel with the write, which commits only if all succeed.
        """

        def write_staging(staging: Folder) -> None:
            writer = rows.write.options(**_WRITE_OPTIONS)
            writer = writer.partitionBy(PART) if PART in rows.columns else writer
            run_in_parallel(
                staging.spark,
                partial(writer.parquet, staging.path),
                *pre_commit_actions,
            )

        self.schema = self.schema or StructType(
            [f for f in rows.schema if f.name != PART]
        )
        self._written.setdefault(batch, self.batch_folder(batch)).publish(write_staging)

    def retire(self, before: int) -> None:
        """Delete batches numbered below ``before``, but only those written by this instance."""
        for batch in [batch for batch in self._written if batch < before]:
            self._written.pop(batch).withdraw()

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        return self._read_folders([self.batch_folder(batch) for batch in batches])

    def _read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if folders:
            reader = spark.read.schema(self.schema) if self.schema else spark.read
            return reader.parquet(*map(str, folders), recursiveFileLookup=True)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return spark.createDataFrame([], self.schema).filter("false")


class AppendTable(_Table):
    """An append-only table whose contents are the union of all its batches."""

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def add_missing(self, rows: DataFrame, key: Sequence[str] | None = None) -> None:
        """Append only rows not already in the table, so overlapping loads add no duplicates.

        Rows are matched on ``key``. Without a key, whole rows are compared as in ``EXCEPT ALL``.
        If the rows have offsets, the scan of existing records is limited to the load's offset range.
        """
        if self.batches():
            rows, existing = keep(rows), self.read()
            if "record_offset" in rows.columns:
                min_offset, max_offset = rows.selectExpr(
                    "min(record_offset)", "max(record_offset)"
                ).first()
                offset = existing["record_offset"]
                existing = existing.filter(
                    offset.between(min_offset, max_offset) | offset.isNull()
                )
            rows = keep(
                rows.join(existing, list(key), "anti")
                if key
                else rows.exceptAll(existing)
            )
            rows = rows.select(*existing.columns)
            if rows.isEmpty():
                return
        self.write(rows, self.next_batch())


class VersionedTable(_Table):
    """A table where each batch is a full snapshot and the latest one is current."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch ``before``."""
        return self.read_batches(self.batches(before)[-1:])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new snapshot and read it back."""
        self.write(rows, self.next_batch())
        return self.read()

    def advance(self, rows: DataFrame, batch: int) -> None:
        """Save a stream's state after a batch, retaining only the previous snapshot for retries."""
        self.write(rows, batch)
        self.retire(before=batch - 1)


class _Layer(VersionedTable):
    """A versioned layer of a keyed table, partitioned by ``hash_expr`` for partition pruning."""

    def __init__(self, folder: Folder, schema: str, hash_expr: str):
        super().__init__(folder, schema)
        self._placement = hash_expr

    def _part_name(self, num_partitions: int | str) -> str:
        return f"concat(pmod({self._placement}, {num_partitions}), '-of-{num_partitions}') AS {PART}"

    def store(self, rows: DataFrame, batch: int, num_partitions: int) -> None:
        if num_partitions > 1:
            rows = rows.selectExpr(
                "*", self._part_name(min(num_partitions, _MAX_PARTS))
            ).repartition(PART)
        self.write(rows, batch)

    def read_parts(self, batch: int, keys: DataFrame | None) -> DataFrame:
        """Read one version, pruned to the partitions that ``keys`` hash to, if given."""
        folder = self.batch_folder(batch)
        partition_dirs = {
            name for name in folder.names() if name.startswith(f"{PART}=")
        }
        if keys is None or not partition_dirs:
            return self._read_folders([folder])
        partitions = keys.selectExpr(
            self._part_name(min(partition_dirs).rpartition("-")[2])
        ).distinct()
        matching_dirs = partition_dirs & {
            f"{PART}={partition}" for (partition,) in partitions.collect()
        }
        return self._read_folders([folder / name for name in sorted(matching_dirs)])


class KeyedTable:
    """A merge-on-read table with one row per key that supports batched upserts and deletes.

    A merge writes only the changed rows, as a delta. Every ``fold_every`` merges, the deltas are
    compacted into one, or into a new base once they reach a quarter of its size. Both layers are
    hash-partitioned by ``locality``, or by the key if it is not set, with about ``part_rows`` rows
    per partition, so looking up a few keys reads only a few partitions. The key columns must come
    first in the schema.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        fold_every: int = 16,
        part_rows: int = 1_000_000,
        locality: Sequence[str] = (),
    ):
        self.key = list(key)
        self.fold_every = fold_every
        self.part_rows = part_rows
        hash_expr = f"xxhash64({sql_list(*locality or key)})"
        delta_schema = f"{schema}, _batch bigint, _live boolean"
        self._base = _Layer(folder / "base", schema, hash_expr)
        self._folded = _Layer(folder / "folded", delta_schema, hash_expr)
        self._changes = AppendTable(folder / "changes", delta_schema)

    def next_batch(self) -> int:
        return max(self._changes.next_batch(), self._base.next_batch())

    def start_from(self, rows: DataFrame) -> None:
        """Seed a new table with ``rows``. Does nothing if the table has already been written to."""
        if not self._base.batches() and not self._changes.batches():
            rows = keep(rows)
            self._base.store(rows, -1, ceil(rows.count() / self.part_rows))

    def _in_force(self, before: int | None) -> list[list[int]]:
        """Return the active batch numbers of the base, the compacted delta and later deltas."""
        base = self._base.batches(before)[-1:]
        compacted = [
            batch for batch in self._folded.batches(before)[-1:] if [batch] > base
        ]
        deltas = [
            batch
            for batch in self._changes.batches(before)
            if [batch] > (compacted or base)
        ]
        return [base, compacted, deltas]

    def versions(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the base rows and all later changes, with their ``_batch``.

        Deletes are tombstones with ``_live`` set to false. If ``keys`` is given, partitions that
        cannot contain any of the keys are pruned.
        """
        base, compacted, deltas = self._in_force(before)
        return union_by_name(
            self._changes.read_batches(deltas),
            *(self._folded.read_parts(batch, keys) for batch in compacted),
            *(
                self._base.read_parts(batch, keys).selectExpr("*", "true AS _live")
                for batch in base
            ),
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key.

        Each column is aggregated separately so that column pruning still applies.
        """
        if KEY_HASH not in versions.columns:
            versions = with_key_hash(versions, *self.key)
        key_columns = [KEY_HASH, *self.key]
        value_columns = (
            column for column in versions.columns if column not in key_columns
        )
        aggregations = named_columns(
            **{column: f"max_by({column}, {_VERSION_RANK})" for column in value_columns}
        )
        return versions.groupBy(*key_columns).agg(*aggregations).drop(KEY_HASH)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before``.

        If ``keys`` is given, only rows with those keys are resolved and returned.
        """
        versions = self.versions(before, keys)
        if keys is not None:
            lookup_keys = with_key_hash(
                keys.selectExpr(*self.key), *self.key
            ).distinct()
            hashed = with_key_hash(versions, *self.key)
            versions = hashed.join(lookup_keys, [KEY_HASH, *self.key], "semi")
        base, compacted, deltas = self._in_force(before)
        # Keys are unique within a base, except in the seed data (batch -1).
        if compacted or deltas or base == [-1]:
            versions = self.newest(versions)
        return versions.filter("_live").drop(KEY_HASH, "_batch", "_live")

    def merge(
        self, batch: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``, whose keys must be unique."""
        changes = upserts.selectExpr("*", "true AS _live")
        if deletes is not None:
            changes = union_by_name(
                changes, deletes.selectExpr(*self.key, "false AS _live")
            )
        self._changes.write(
            changes.selectExpr("*", f"bigint({batch}) AS _batch"), batch
        )
        if (batch + 1) % self.fold_every == 0:
            self._fold(batch)

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` instead of merging. Keys must be unique.

        Each partition is written by a single task, so use at least one partition per core.
        """
        row_count = rows.count()
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._base.store(
            rows,
            batch,
            max(ceil(row_count / self.part_rows), min(row_count, num_cores)),
        )
        self._retire(batch)

    def _fold(self, batch: int) -> None:
        """Compact the deltas into a single delta, or into a new base."""
        base, _, _ = self._in_force(before=batch)
        versions = self.versions(before=batch + 1)
        total_count = versions.count()
        base_count = self._base.read_batches(base).count()
        if 4 * (total_count - base_count) >= base_count:
            self._base.store(
                self.read(before=batch + 1), batch, ceil(total_count / self.part_rows)
            )
        else:
            changes = self.newest(versions.filter("_batch IS NOT NULL"))
            self._folded.store(
                changes, batch, ceil((total_count - base_count) / self.part_rows)
            )
        self._retire(batch)

    def _retire(self, batch: int) -> None:
        """Delete old versions, retaining the state preceding ``batch`` for retries and readers."""
        base, compacted, deltas = self._in_force(before=batch)
        for table, retained in (
            (self._base, base),
            (self._folded, compacted),
            (self._changes, deltas),
        ):
            table.retire(before=min(retained, default=batch))
