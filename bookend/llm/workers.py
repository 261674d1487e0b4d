"""Vectorised functions on the executors, fed with a bounded amount of data at a time.

Spark cuts Arrow batches by their number of rows. The wrappers here cut them again by the size of
their first column, so that a task's working memory does not depend on how long the texts are.

Spark keeps its Python workers for later tasks, and their allocators keep freed memory for later
use. The wrappers release that memory, or every later stage would run beside the peak of the
hungriest function so far, even a stage without any Python.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import bookend
from bookend.llm.arrays import batch_slices
from bookend.sources.scratch import create_scratch_folder

MEGABYTE = 1024 * 1024
_ELEMENT_BYTES = 16
_LARGE_GROUP_BYTES = MEGABYTE // 4

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this package, unless it came as an archive that they have too."""
    package = Path(bookend.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    contents = io.BytesIO()
    with ZipFile(contents, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = create_scratch_folder(spark).add_file(
        f"bookend-{uuid4().hex}.zip", contents.getvalue()
    )
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    if pa.types.is_list(columns[0].type):
        sizes = pc.multiply(pc.list_value_length(columns[0]), _ELEMENT_BYTES)
    else:
        sizes = pc.binary_length(columns[0])
    for part in batch_slices(sizes.fill_null(0).to_numpy(), chunk_bytes):
        yield [column[part] for column in columns]


def _release_memory() -> None:
    """Give back what is free in Arrow's pool, and in the C library's heap, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    returns: str,
    chunk_bytes: int = MEGABYTE,
) -> Callable[..., Column]:
    """A function of columns, from one that takes Arrow arrays and gives a value for each row."""
    _ship_package(spark)

    def in_chunks(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [compute(*chunk) for chunk in _iter_chunks(columns, chunk_bytes)]
        )
        _release_memory()
        return values

    in_chunks.__name__ = compute.__name__
    return F.arrow_udf(in_chunks, returns)


def map_rows(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """The rows that ``compute`` makes, as columns, of each chunk of ``rows``, given as columns."""
    _ship_package(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_bytes):
                yield pa.RecordBatch.from_arrays(list(compute(*chunk)), schema=layout)

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from computed(batches)
        _release_memory()

    in_chunks.__name__ = compute.__name__
    numbered = rows.toDF(*(f"column_{number}" for number in range(len(rows.columns))))
    return numbered.mapInArrow(in_chunks, schema)


def map_groups(
    rows: DataFrame, key: str, compute: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Like ``map_rows``, for the other columns of each ``key``. The caller bounds the groups."""
    _ship_package(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def in_group(group: pa.Table) -> pa.Table:
        columns = (
            column.combine_chunks() for column in group.drop_columns(key).columns
        )
        result = pa.Table.from_arrays(list(compute(*columns)), schema=layout)
        # Small groups are many, and each leaves little behind.
        if group.nbytes >= _LARGE_GROUP_BYTES:
            _release_memory()
        return result

    in_group.__name__ = compute.__name__
    return rows.groupBy(key).applyInArrow(in_group, schema)
