"""Site event storage optimised for audience queries: partitioned by date and clustered by event type and renter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.sources.schemas import TABLE_SCHEMAS
from porchlight.sources.store import Store
from porchlight.sources.versions import VersionedFolder, read_versions


class ActivityTable:
    """An event table that deduplicates by load id, since events have no id and identical events are valid.

    Each load is atomic and append-only, regardless of which dates it covers.
    """

    def __init__(self, store: Store) -> None:
        self._loads = VersionedFolder(store.root / "renter_activity")

    def load(self, events: DataFrame, load_id: str) -> bool:
        """Append the events and return True, or return False if ``load_id`` has already been loaded."""
        if any(
            version.note["load_id"] == load_id for version in self._loads.published()
        ):
            return False
        event_date = F.when(
            F.col("renter_id").isNotNull(), F.col("event_timestamp").cast("date")
        )
        # Rebalance so that small date partitions get one file and large ones are split across tasks.
        clustered_df = (
            events.select(
                *TABLE_SCHEMAS["renter_activity"].names, event_date.alias("event_date")
            )
            .hint("rebalance", "event_date")
            .withColumn(
                "area",
                F.when(F.col("event_date").isNull(), "quarantine").otherwise("events"),
            )
            .sortWithinPartitions("area", "event_date", "event_type", "renter_id")
        )
        self._loads.add(clustered_df, ("area", "event_date"), load_id=load_id)
        return True

    def events(self) -> DataFrame:
        """Return the valid events. The audience operators use ``event_date`` for partition pruning."""
        return self._stored().filter(F.col("area") == "events").drop("area")

    def quarantine(self) -> DataFrame:
        """Return the events quarantined for a null renter id or timestamp."""
        return (
            self._stored()
            .filter(F.col("area") == "quarantine")
            .drop("area", "event_date")
        )

    def daily_counts(self) -> DataFrame:
        """Count events, searches and distinct renters per date. Quarantined events are grouped under a null date."""
        return (
            self._stored()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("event_rows"),
                F.count_if(F.col("event_type") == "search").alias("search_rows"),
                F.count_distinct("renter_id").alias("renters"),
            )
        )

    def _stored(self) -> DataFrame:
        versions = list(self._loads.published())
        if not versions:
            raise LookupError(
                f"No activity has been loaded into {self._loads.root.path}"
            )
        return read_versions(versions)
