"""A table with one current row per key, kept up to date without rewriting it for every change."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.skew import first_per_key
from porchlight.sources.folders import Folder
from porchlight.sources.versions import Version, VersionedFolder, read_versions


class KeyedTable:
    """Each upsert stores only its changed rows, and readers take the newest row of each key.

    When a read would span more than ``max_changes`` versions, the recent ones are merged. An old version takes part
    only once the changes have caught up with it in size, so a trickle of upserts never rewrites a large table.
    """

    def __init__(self, root: Folder, key: Sequence[str], max_changes: int = 16) -> None:
        self._versions = VersionedFolder(root)
        self.key = list(key)
        self.max_changes = max_changes

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def progress(self) -> dict[str, Any]:
        """What the last write said about how far the table has come; nothing before the first write."""
        latest = self._versions.latest()
        return latest.note["progress"] if latest else {}

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Make ``rows``, which have distinct keys, the whole table."""
        self._add(rows.withColumn("live", F.lit(True)), [], progress)

    def upsert(
        self, changes: DataFrame, keep: Column | None = None, **progress: Any
    ) -> DataFrame:
        """Insert or update ``changes``, which have distinct keys, and delete those where ``keep`` is not true.

        The rows and ``progress`` become visible together, so a caller can tell whether a step has been applied.
        Returns the changes as stored, deletions included.
        """
        live = F.lit(True) if keep is None else keep.eqNullSafe(True)
        older = self._current_versions()
        version = self._add(changes.withColumn("live", live), older, progress)
        self._merge_if_due([version, *older])
        return version.read().drop("live")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``matching``, a frame of some key columns, only the rows that it names."""
        versions = self._current_versions()
        if not versions:
            raise LookupError(f"Nothing has been written to {self._versions.root.path}")
        return self._newest_rows(versions, matching).filter("live").drop("live")

    def _add(
        self, rows: DataFrame, older: list[Version], progress: dict[str, Any]
    ) -> Version:
        return self._versions.add(
            rows, rests_on=[version.number for version in older], progress=progress
        )

    def _current_versions(self) -> list[Version]:
        latest = self._versions.latest()
        return (
            [latest, *map(self._versions.numbered, latest.note["rests_on"])]
            if latest
            else []
        )

    def _newest_rows(
        self, versions: list[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        rows = read_versions(versions, with_version=True)
        columns = [column for column in rows.columns if column != "version"]
        if matching is not None:
            # Structs compare null fields as equal, and the hash spares a sort from comparing whole structs.
            hashed = F.xxhash64(*matching.columns)
            whole = F.struct(*matching.columns)
            wanted = matching.select(hashed.alias("wanted_hash"), whole.alias("wanted"))
            rows = rows.join(
                wanted,
                (hashed == F.col("wanted_hash")) & (whole == F.col("wanted")),
                "left_semi",
            )
        if len(versions) > 1:
            # The sort looks at its first column before whole rows, and unlike a campaign id a hash rarely ties.
            rows = first_per_key(
                rows, [F.xxhash64(*self.key), *self.key], [F.desc("version")]
            )
        return rows.select(columns)

    def _merge_if_due(self, versions: list[Version]) -> None:
        if len(versions) <= self.max_changes:
            return
        sizes = [version.folder.size() for version in versions]
        oldest = max(
            (age for age in range(1, len(sizes)) if sizes[age] <= sum(sizes[:age])),
            default=1,
        )
        merged = self._newest_rows(versions[: oldest + 1])
        older = versions[oldest + 1 :]
        # A deletion has to stay on record for as long as an older version may still hold the row.
        self._add(
            merged if older else merged.filter("live"),
            older,
            versions[0].note["progress"],
        )
