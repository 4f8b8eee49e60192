"""Audience snapshots: one materialized list of renters per campaign and run date."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.sources.folders import Folder
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY
from porchlight.sources.tables import create_parameter_df
from porchlight.sources.versions import VersionedFolder


class MissingSnapshotError(LookupError):
    """Raised when a requested snapshot was never saved. An empty snapshot does not count as missing."""


class SnapshotTable:
    """A table partitioned by campaign and run date. Steps downstream of the build read only this, never the sources.

    A save atomically overwrites exactly the specified snapshots, including those for which it has no rows. Spark's
    dynamic partition overwrite would keep the old rows in those partitions, and a stale audience would be sent.
    """

    def __init__(self, root: Folder) -> None:
        self._versions = VersionedFolder(root)

    def save(self, audience: DataFrame, campaign_id: str, run_date: date) -> DataFrame:
        """Overwrite one snapshot and return its stored rows."""
        snapshot = audience.withColumns(
            {"campaign_id": F.lit(campaign_id), "run_date": F.lit(run_date)}
        )
        self.save_all(snapshot, [campaign_id], [run_date])
        return self.read([campaign_id], [run_date]).select(audience.columns)

    def save_all(
        self,
        audiences: DataFrame,
        campaign_ids: Sequence[str],
        run_dates: Sequence[date],
    ) -> None:
        """Overwrite the snapshots for these campaigns and dates in one write. Rows must have both partition columns."""
        iso_dates = [day.isoformat() for day in run_dates]
        self._versions.add(
            audiences,
            tuple(CAMPAIGN_DAY_KEY),
            campaign_ids=list(campaign_ids),
            run_dates=iso_dates,
        )

    def read(self, campaign_ids: Sequence[str], run_dates: Sequence[date]) -> DataFrame:
        """Read the current snapshots for these campaigns and dates, including both partition columns."""
        missing_keys = set(product(campaign_ids, run_dates))
        dfs = []
        for version in self._versions.published():
            saved_keys = product(
                version.note["campaign_ids"],
                map(date.fromisoformat, version.note["run_dates"]),
            )
            matched_keys = missing_keys.intersection(saved_keys)
            if matched_keys or not missing_keys:
                dfs.append(version.read().filter(_matches_snapshots(matched_keys)))
            missing_keys -= matched_keys
            if not missing_keys:
                return reduce(_union, dfs).withColumn("campaign_id", _campaign_id())
        raise MissingSnapshotError(
            f"No snapshot under {self._versions.root.path} for {sorted(missing_keys)}"
        )

    def sizes(
        self, campaign_ids: Sequence[str], run_dates: Sequence[date]
    ) -> DataFrame:
        """Return ``audience_count`` and ``search_total`` for each snapshot, with zeros for empty snapshots."""
        members = self.read(campaign_ids, run_dates).select(
            *CAMPAIGN_DAY_KEY, F.lit(1).alias("member"), "search_count"
        )
        zero_counts = create_parameter_df(
            members.sparkSession,
            (
                (campaign_id, day, 0, 0)
                for campaign_id, day in product(campaign_ids, run_dates)
            ),
            "campaign_id string, run_date date, member int, search_count bigint",
        )
        return (
            members.unionByName(zero_counts)
            .groupBy(CAMPAIGN_DAY_KEY)
            .agg(
                F.sum("member").alias("audience_count"),
                F.sum("search_count").alias("search_total"),
            )
        )


def _campaign_id() -> Column:
    """Restore an empty ``campaign_id``, since Spark reads an empty partition value back as null."""
    return F.coalesce("campaign_id", F.lit(""))


def _matches_snapshots(snapshot_keys: set[tuple[str, date]]) -> Column:
    partition_key = F.concat(F.col("run_date").cast("string"), _campaign_id())
    return partition_key.isin(
        sorted(f"{day}{campaign_id}" for campaign_id, day in snapshot_keys)
    )


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
