"""The current profile of each renter, maintained from a feed of profile versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.skew import broadcast_if_small, first_per_key
from porchlight.session import run_concurrently
from porchlight.sources.schemas import TABLE_SCHEMAS
from porchlight.sources.store import Store

# Ties on last_login are broken by sorting on these columns, ascending. All remaining columns are included, so the
# result is deterministic regardless of how versions are batched into loads.
TIE_BREAKERS = (
    "phone",
    "email",
    "subscription_status",
    "sms_consent",
    "email_consent",
    "dnd_until",
    "created_at",
)


class CurrentProfiles:
    """One row per renter: the version with the latest login. Stale and duplicate versions are ignored."""

    def __init__(self, store: Store) -> None:
        self._table = store.keyed("current_profiles", ["renter_id"])
        self.quarantine = store.appendable(
            "quarantine/renter_profiles", TABLE_SCHEMAS["renter_profiles"]
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest profile version for each renter and quarantine rows with a null ``renter_id``."""
        order_by = [
            F.desc_nulls_last("last_login"),
            *map(F.asc_nulls_last, TIE_BREAKERS),
            F.asc("is_new"),
        ]
        candidates = updates.dropna(subset="renter_id").withColumn(
            "is_new", F.lit(True)
        )
        if self._table.exists():
            existing = self._table.read(
                matching=broadcast_if_small(candidates.select("renter_id").distinct())
            )
            candidates = candidates.unionByName(
                existing.withColumn("is_new", F.lit(False))
            )
        changed = (
            first_per_key(candidates, ["renter_id"], order_by)
            .filter("is_new")
            .drop("is_new")
        )
        invalid = updates.filter(F.col("renter_id").isNull()).distinct()
        run_concurrently(
            updates.sparkSession,
            lambda: self._table.upsert(changed),
            lambda: self.quarantine.insert_absent(invalid),
        )

    def read(self) -> DataFrame:
        return self._table.read()
