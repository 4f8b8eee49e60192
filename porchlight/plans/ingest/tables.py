"""Jobs that validate source tables and merge events, profiles and provider callbacks into stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.profiling import profile_columns
from porchlight.operators.skew import broadcast_if_small
from porchlight.session import run_concurrently
from porchlight.sources.activity import ActivityTable
from porchlight.sources.feedback import (
    gather_confirmed,
    merge_confirmed,
    merge_opt_outs,
)
from porchlight.sources.folders import Folder
from porchlight.sources.profiles import CurrentProfiles
from porchlight.sources.schemas import (
    LEDGER_KEY,
    RENTER_FIRST_LEDGER_KEY,
    TABLE_SCHEMAS,
)
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table, read_tables

SOURCE_TABLES = (
    "renter_activity",
    "renter_profiles",
    "suppression_list",
    "renter_send_scores",
)


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four audience source tables have the required columns, and profile each column.

    Selection matches strings exactly and filters out nulls, so bad values silently shrink an audience.
    ``invalid_count`` covers unknown labels, blank strings and probabilities outside 0 to 1.
    """
    tables = zip(
        SOURCE_TABLES, read_tables(spark, data_dir, *SOURCE_TABLES), strict=True
    )
    column_profiles = (
        profile_columns(df.select(TABLE_SCHEMAS[name].names), name)
        for name, df in tables
    )
    return reduce(DataFrame.unionByName, column_profiles)


def load_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Load site events into the date-partitioned table, once per load id, and return the stored daily counts.

    The load id defaults to the source directory's path, so each batch of events should have its own directory.
    """
    activity = ActivityTable(Store(spark, store_dir))
    activity.load(
        read_table(spark, data_dir, "renter_activity"),
        load_id or Folder(spark, data_dir).uri,
    )
    return activity.daily_counts()


def upsert_profiles(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the source profile versions into the current profiles table and return that table."""
    current_profiles = CurrentProfiles(Store(spark, store_dir))
    current_profiles.upsert(read_table(spark, data_dir, "renter_profiles"))
    return current_profiles.read()


def record_sent(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing ledger entries from the provider's 'accepted' callbacks.

    This prevents the next run from repeating a send whose ledger write failed. Existing entries are never modified.
    Returns the full ledger, with ``added`` set on new entries.
    """
    source_ledger, callbacks = read_tables(
        spark, data_dir, "sent_ledger", "provider_deliveries"
    )
    store = Store(spark, store_dir)
    with store.lease.held():
        copy_ledger = partial(
            store.ledger.record, store.ledger.without_cleared(source_ledger)
        )
        _, confirmed = run_concurrently(
            spark, copy_ledger, partial(gather_confirmed, store, callbacks)
        )
        inserted = merge_confirmed(store, confirmed).withColumn("added", F.lit(True))
        # Callbacks have at-least-once delivery, so the merge must be idempotent.
        merge_confirmed(store, confirmed)
    flagged_ledger = store.ledger.read().join(
        broadcast_if_small(inserted), RENTER_FIRST_LEDGER_KEY, "left"
    )
    return flagged_ledger.select(*LEDGER_KEY, F.col("added").isNotNull().alias("added"))


def merge_provider_suppressions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Add renters with bounces, complaints or opt-outs to the stored suppression list.

    Each (renter, reason) pair is inserted once, dated by its first callback. Callbacks without a renter are
    quarantined. Returns the inserted rows; ``newly_suppressed`` flags renters who were previously contactable.
    All later runs on the store apply the stored list.
    """
    callbacks, source_suppressions = read_tables(
        spark, data_dir, "provider_deliveries", "suppression_list"
    )
    store = Store(spark, store_dir)
    store.suppressions.seed(source_suppressions)
    return merge_opt_outs(store, callbacks)
