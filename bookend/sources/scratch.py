"""Materialize intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from bookend.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options for temporary files, which do not benefit from dictionary encoding or statistics.
# Small row groups let many tasks read one file in parallel.
SCRATCH_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether AQE is enabled and the estimated input fits its advisory partition size."""
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        return False
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = to_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )
    return sum(int(str(size)) for size in sizes) <= advisory_bytes


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local_session(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, path or f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder that is deleted when the application exits."""
    return get_shared_folder(spark).new_child("bookend")


def keep(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in plans that reuse them."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_scratch_folder(rows.sparkSession).path)
    return rows.checkpoint()


def keep_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table; use this instead of ``keep`` in loops.

    A checkpoint inherits Spark's size estimate, which every join multiplies until the numbers are
    large enough to stall query planning. Writing a table resets the estimate to the actual size.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession) / "rows")


class IterationCheckpointer:
    """Materializes each iteration as a table and deletes the previous iteration's table."""

    def __init__(self) -> None:
        self._latest: Folder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._latest = (
            self._latest,
            create_scratch_folder(rows.sparkSession) / "rows",
        )
        stored_df = _written(rows, self._latest)
        if previous_folder:
            previous_folder.withdraw()
        return stored_df


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    folder.publish(
        lambda staging: rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(
            staging.path
        )
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
