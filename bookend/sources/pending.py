"""Persistent state for requests awaiting a response."""

from pyspark.sql import DataFrame

from bookend.sources.folders import Folder
from bookend.sources.logs import SNAPSHOT_SCHEMA
from bookend.sources.tables import KeyedTable
from bookend.topics import POSTING_REQUESTS


class PendingStore(KeyedTable):
    """Pending requests keyed by booking id, with the request fields, ``stored_at`` and ``origin``.

    The origin is ``snapshot`` for entries from the initial snapshot, and ``log`` otherwise.
    """

    def __init__(self, folder: Folder):
        super().__init__(
            folder, f"{SNAPSHOT_SCHEMA}, origin string", key=["booking_id"]
        )

    def start_from_snapshot(self, snapshot_df: DataFrame) -> None:
        """Initialize a new store from a snapshot; an existing store is left unchanged."""
        self.start_from(snapshot_df.selectExpr("*", "'snapshot' AS origin"))

    def apply(self, batch: int, requests: DataFrame, removed: DataFrame) -> None:
        """Delete the booking ids in ``removed``, then upsert ``requests`` (one row per id)."""
        entries_df = requests.selectExpr(
            "booking_id",
            *POSTING_REQUESTS.columns,
            "unix_millis(record_ts) AS stored_at",
            "'log' AS origin",
        )
        self.merge(batch, upserts=entries_df, deletes=removed)

    def keep_only(self, batch: int, pending_df: DataFrame) -> None:
        """Overwrite the store with ``pending_df``: existing entries and new requests, one row per id."""
        entries_df = pending_df.selectExpr(
            "booking_id",
            *POSTING_REQUESTS.columns,
            "ifnull(unix_millis(record_ts), stored_at) AS stored_at",
            "ifnull(origin, 'log') AS origin",
        )
        self.replace(batch, entries_df)
