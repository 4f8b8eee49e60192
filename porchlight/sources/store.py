"""Shared storage for all state and output written by a deployment's jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.session import run_concurrently
from porchlight.sources.appendable import AppendTable, DatePartitionedTable, Ledger
from porchlight.sources.folders import Folder, create_scratch_folder
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.lease import Lease
from porchlight.sources.schemas import (
    CALL_KEY,
    NOTICES_SCHEMA,
    RUN_KEY,
    SEND_EVENTS_SCHEMA,
    SEND_TOTALS_SCHEMA,
    TABLE_SCHEMAS,
)
from porchlight.sources.snapshots import SnapshotTable
from porchlight.sources.versions import VersionedFolder


class Store:
    """Snapshots, ledger, opt-outs, dispatches, logs, reports, outbox and result tables under one shared folder.

    ``path`` defaults to a new folder under ``spark.checkpoint.dir``. Runs and sends are serialized by the store's
    ``lease``, so campaigns that must send concurrently need to share a job or use separate stores. The call log is
    named like a source table, so the store's folder can be the input of any job that reads only ``send_attempts``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = (
            Folder(spark, path) if path else create_scratch_folder(spark, "store")
        )
        self.lease = Lease(self.root / "lease")
        self.snapshots = SnapshotTable(self.root / "snapshots")
        self.ledger = Ledger(self.root / "sent_ledger")
        self.dispatches = VersionedFolder(self.root / "dispatches")
        self.suppressions = self.appendable(
            "suppression_list", TABLE_SCHEMAS["suppression_list"]
        )
        self.calls = self.appendable(
            "send_attempts.parquet", TABLE_SCHEMAS["send_attempts"], CALL_KEY
        )
        self.send_events = DatePartitionedTable(
            self.root / "send_events", SEND_EVENTS_SCHEMA, [*CALL_KEY, "event"]
        )
        self.send_totals = self.appendable("send_totals", SEND_TOTALS_SCHEMA, RUN_KEY)
        self.reports = self.appendable(
            "campaign_runs", TABLE_SCHEMAS["campaign_runs"], [*RUN_KEY, "status"]
        )
        self.outbox = self.appendable("outbox", NOTICES_SCHEMA)

    def all_suppressions(self, source_suppressions: DataFrame) -> DataFrame:
        """Union a suppression list with the opt-outs that were merged into this store."""
        return source_suppressions.unionByName(
            self.suppressions.read(), allowMissingColumns=True
        )

    def report(self, reports: DataFrame, notices: DataFrame, among: Column) -> None:
        """Insert run reports and notices that are not already stored. All input rows must satisfy ``among``.

        A retried run is reported again if it sent any messages, so the reports count each message exactly once.
        """
        run_concurrently(
            self.spark,
            lambda: self.reports.insert_absent(
                reports, among, always=F.col("total_sent") > 0
            ),
            lambda: self.outbox.insert_absent(notices, among),
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a result table with ``df`` and return the stored rows."""
        return VersionedFolder(self.root / name).add(df, partition_by).read()

    def freeze(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read a write-once result table, materializing it with ``build_df`` on first access."""
        versions = VersionedFolder(self.root / name)
        return (versions.latest() or versions.add(build_df())).read()

    def read(self, name: str) -> DataFrame:
        """Read a table written by :meth:`replace` or :meth:`freeze`."""
        latest = VersionedFolder(self.root / name).latest()
        if latest is None:
            raise LookupError(f"No table {name} under {self.root.path}")
        return latest.read()

    def appendable(
        self, name: str, schema: StructType, key: Sequence[str] | None = None
    ) -> AppendTable:
        """Return an append-only table. ``key`` defaults to all columns."""
        return AppendTable(self.root / name, schema, key or schema.names)

    def keyed(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a table with one current row per key."""
        return KeyedTable(self.root / name, key)
