"""Read and write the tables in a job's output folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookend.sources.folders import Folder, Location
from bookend.sources.logs import RECORD_ID_COLUMNS
from bookend.sources.parallel import run_in_parallel
from bookend.sources.scratch import create_scratch_folder
from bookend.sources.tables import AppendTable, VersionedTable

DEAD_LETTERS = "dead_letters"
ORPHANS = "orphans"
CONSUMED = "audit_consumed"
TAPS = "audit_taps"


class Outputs:
    """A job's output tables, one per folder. A published topic is stored in a table of the same name.

    The location defaults to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, location: Location | None):
        self.spark = spark
        self.folder = (
            Folder(spark, location) if location else create_scratch_folder(spark)
        )
        self._tables: dict[str, AppendTable] = {}

    def table(self, name: str) -> AppendTable:
        return self._tables.setdefault(name, AppendTable(self.folder / name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new version of the table and return the stored rows."""
        return VersionedTable(self.folder / name).replace(rows)

    def write(self, tables: Mapping[str, DataFrame], batch: int) -> None:
        """Append one numbered batch to each table, skipping those that already have it."""
        write_actions = (
            partial(self.table(name).write, rows, batch)
            for name, rows in tables.items()
        )
        run_in_parallel(self.spark, *write_actions)

    def add_records(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to each table, skipping source positions that it already contains."""

        def append_new_records(name: str, rows: DataFrame) -> None:
            key_columns = [
                column for column in RECORD_ID_COLUMNS if column in rows.columns
            ]
            self.table(name).add_missing(rows, key_columns)

        run_in_parallel(
            self.spark,
            *(partial(append_new_records, name, rows) for name, rows in tables.items())
        )
