"""Append-only tables, such as the sent ledger, run reports and the outbox."""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.operators.skew import first_per_key
from porchlight.sources.folders import Folder
from porchlight.sources.schemas import RENTER_FIRST_LEDGER_KEY, TABLE_SCHEMAS
from porchlight.sources.tables import check_schema, create_parameter_df

Scope = Literal["run_date", "campaign"]


class AppendTable:
    """An append-only Parquet table. Existing files are never modified, so a failed write cannot lose stored data."""

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]) -> None:
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._is_checked = False

    def read(self) -> DataFrame:
        """Read the currently stored rows. A missing table is treated as empty; an unreadable one raises."""
        return self._scan([self.folder] if self.folder.has_data() else [])

    def newest(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the most recently appended row for each combination of ``key_columns``."""
        if not self.folder.has_data():
            return self.read()
        timestamped_df = self.read().select(
            "*", F.col("_metadata.file_modification_time").alias("added_at")
        )
        return first_per_key(timestamped_df, key_columns, [F.desc("added_at")]).drop(
            "added_at"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating."""
        self._conformed(df).write.mode("append").parquet(self.folder.path)

    def append_beside_writer(self, df: DataFrame) -> None:
        """Append a small batch alongside a concurrent writer. Two regular appends would share a temporary directory."""
        staging_folder = self.folder / f"_draft-{uuid.uuid4().hex}"
        staging_folder.write(self._conformed(df))
        for name in staging_folder.names():
            (staging_folder / name).move_to(self.folder / name)

    def seed(self, df: DataFrame) -> None:
        """Initialise the table from ``df``, including duplicates, unless it already has data."""
        if not self.folder.has_data():
            self.append(df)
            self._is_checked = True

    def insert_absent(
        self, df: DataFrame, among: Column | None = None, always: Column | None = None
    ) -> None:
        """Idempotently insert rows whose key is not in the table. Keys in ``df`` must be unique.

        ``among`` filters the existing rows before the comparison and must hold for every row in ``df``. Rows matching
        ``always`` are inserted even if their key already exists.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        # Use a struct for a null-safe join key; separate join columns would not match on nulls.
        key = F.struct(*self.key)
        join_condition = (
            key == F.col("stored_key")
            if always is None
            else (key == F.col("stored_key")) & ~always
        )
        self.append(
            df.join(
                existing_df.select(key.alias("stored_key")), join_condition, "left_anti"
            )
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _scan(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_parameter_df(spark, [], self.schema)
        paths = [folder.path for folder in folders]
        # Spark treats two scans of the same path as identical and reuses one, even if files were added in between.
        # A unique option keeps reads from before and after an append distinct within one query plan.
        reader = spark.read.options(
            basePath=self.folder.path,
            ignoreCorruptFiles=False,
            ignoreMissingFiles=False,
            listing=uuid.uuid4().hex,
        )
        if not self._is_checked:
            check_schema(self.folder.path, reader.parquet(*paths).schema, self.schema)
            self._is_checked = True
        return reader.schema(self.schema).parquet(*paths).select(self.schema.names)


class DatePartitionedTable(AppendTable):
    """A multi-campaign table partitioned by run date and clustered by campaign. Keys must be non-null.

    Clustering lets a run skip other campaigns' files. Partitioning by campaign as well would create a small file for
    each of the many local campaigns.
    """

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only the ``run_dates`` partitions without listing files in the others."""
        if run_dates is None:
            return super().read()
        partitions = self.folder.names()
        if not all(name.startswith("run_date=") for name in partitions):
            raise OSError(
                f"{self.folder.path} holds something other than run date folders"
            )
        requested_partitions = {f"run_date={run_date}" for run_date in run_dates}
        return self._scan(
            [self.folder / name for name in partitions if name in requested_partitions]
        )

    def append(self, df: DataFrame) -> None:
        # Range partitioning writes one file per low-volume date and splits large dates or campaigns across files.
        sort_columns = list(dict.fromkeys(["run_date", "campaign_id", *self.key]))
        clustered_df = (
            self._conformed(df)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(sort_columns)
        )
        clustered_df.write.mode("append").partitionBy("run_date").parquet(
            self.folder.path
        )

    def absent(
        self, df: DataFrame, run_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return distinct rows whose key is not in the table. Pass their ``run_dates`` to prune other partitions."""
        distinct_df = df.select(
            list(dict.fromkeys([*self.key, *self.schema.names]))
        ).distinct()
        return distinct_df.join(self.read(run_dates), self.key, "left_anti")

    def record(self, df: DataFrame, run_dates: Sequence[date] | None = None) -> None:
        """Insert the new rows returned by :meth:`absent`."""
        self.append(self.absent(df, run_dates))


class Ledger(DatePartitionedTable):
    """A ledger of sent messages, keyed by (campaign, run date, renter).

    Clearing a campaign's run date modifies no files. It writes a tombstone that soft-deletes the campaign's rows in
    the partition's current files, so the operation is atomic and later entries are unaffected.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, TABLE_SCHEMAS["sent_ledger"], RENTER_FIRST_LEDGER_KEY)
        self._clearings = folder / "_cleared"

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        is_cleared = self._was_cleared(
            run_dates, lambda marker: F.col("_metadata.file_name").isin(marker["files"])
        )
        entries = super().read(run_dates)
        return entries if is_cleared is None else entries.filter(~is_cleared)

    def already_sent(
        self, campaign_ids: Sequence[str], run_date: date, scope: Scope = "run_date"
    ) -> DataFrame:
        """Return the (campaign, renter) pairs that a run must skip; see :func:`sent_renters`."""
        return sent_renters(
            self.read([run_date] if scope == "run_date" else None),
            campaign_ids,
            run_date,
            scope,
        )

    def clear(self, campaign_id: str, run_date: date) -> None:
        """Soft-delete all entries for a campaign and run date; see :func:`porchlight.delivery.send.clear_sent`."""
        if files := (self.folder / f"run_date={run_date}").names():
            marker = {
                "campaign_id": campaign_id,
                "files": files,
                "at": f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}",
            }
            self._clearings.add_text(
                f"{run_date}_{uuid.uuid4().hex}.json", json.dumps(marker)
            )

    def without_cleared(
        self, send_records: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Drop send records for cleared campaign dates, unless ``time_column`` is later than the tombstone."""

        def predates_clear(marker: Any) -> Column:
            return (
                F.col(time_column) <= F.lit(marker["at"]).cast("timestamp_ntz")
                if time_column
                else F.lit(True)
            )

        is_cleared = self._was_cleared(None, predates_clear)
        return send_records if is_cleared is None else send_records.filter(~is_cleared)

    def _was_cleared(
        self, run_dates: Sequence[date] | None, build_predicate: Callable[[Any], Column]
    ) -> Column | None:
        conditions = []
        for name in self._clearings.names():
            run_date = date.fromisoformat(name.partition("_")[0])
            if run_dates is None or run_date in run_dates:
                marker = json.loads(self._clearings.read_text(name))
                matches_run = (F.col("campaign_id") == marker["campaign_id"]) & F.col(
                    "run_date"
                ).eqNullSafe(run_date)
                conditions.append(matches_run & build_predicate(marker))
        return reduce(or_, conditions) if conditions else None


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct run dates to the driver. The result is small: at most one value per day."""
    return sorted(df.agg(F.collect_set("run_date")).first()[0])


def sent_renters(
    ledger: DataFrame, campaign_ids: Sequence[str], run_date: date, scope: Scope
) -> DataFrame:
    """Return the distinct (campaign, renter) pairs considered already sent for a run of these campaigns.

    Scope ``run_date`` allows one message per renter and campaign each day; scope ``campaign`` allows one in total.
    """
    entries = ledger.filter(F.col("campaign_id").isin(list(campaign_ids)))
    if scope == "run_date":
        entries = entries.filter(F.col("run_date") == run_date)
    elif scope != "campaign":
        raise ValueError(f"scope must be 'run_date' or 'campaign', not {scope!r}")
    return entries.select("campaign_id", "renter_id").distinct()
