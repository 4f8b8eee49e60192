"""Ingestion of provider callbacks into the suppression list and sent ledger used by later runs."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.callbacks import (
    SUPPRESSION_STATUSES,
    accepted_entries,
    has_status,
    new_suppressions,
)
from porchlight.session import run_concurrently
from porchlight.sources.appendable import collect_run_dates
from porchlight.sources.folders import stage
from porchlight.sources.store import Store


class ConfirmedSends(NamedTuple):
    """Distinct ledger entries for messages the provider accepted, and their run dates."""

    entries: DataFrame
    run_dates: list[date]


def merge_opt_outs(store: Store, callbacks: DataFrame) -> DataFrame:
    """Add bounces, complaints and opt-outs to the stored suppressions, and return the inserted rows.

    Callbacks with a null renter id are quarantined.
    """
    missing_renter_df = callbacks.filter(
        has_status(*SUPPRESSION_STATUSES) & F.col("renter_id").isNull()
    )
    inserted_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "new_suppressions", new_suppressions(callbacks, store.suppressions.read())
        ),
        lambda: store.replace("quarantine/suppressing_callbacks", missing_renter_df),
    )
    store.suppressions.append(inserted_df)
    return inserted_df


def merge_accepted(store: Store, callbacks: DataFrame) -> DataFrame:
    """Add messages accepted by the provider to the ledger, and return the inserted entries."""
    with store.lease.held():
        return merge_confirmed(store, gather_confirmed(store, callbacks))


def gather_confirmed(store: Store, callbacks: DataFrame) -> ConfirmedSends:
    """Derive ledger entries in one pass, ignoring callbacks that occurred before their run date was cleared."""
    entries = stage(
        accepted_entries(
            store.ledger.without_cleared(callbacks, "occurred_at")
        ).distinct(),
        "confirmed",
    )
    return ConfirmedSends(entries, collect_run_dates(entries))


def merge_confirmed(store: Store, confirmed: ConfirmedSends) -> DataFrame:
    """Insert and return the confirmed entries missing from the ledger.

    The caller must hold the lease continuously from :func:`gather_confirmed` through this call.
    """
    new_entries = confirmed.entries.join(
        store.ledger.read(confirmed.run_dates), store.ledger.key, "left_anti"
    )
    inserted_df = stage(new_entries, "ledger-entries")
    if not inserted_df.isEmpty():
        store.ledger.append(inserted_df)
    return inserted_df
