"""Reconcile a store's receipts with the provider's record of queued messages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.dispatch import read_outcomes, explode_recipient_outcomes
from porchlight.functions.messages import notice
from porchlight.operators.callbacks import reconcile_receipts
from porchlight.operators.calls import ACCEPTED_OUTCOMES
from porchlight.operators.reports import to_notices
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY
from porchlight.sources.store import Store


def reconcile_with_provider(
    store: Store, queued: DataFrame, run_dates: Sequence[date], run_id: str
) -> DataFrame:
    """Compare the receipts for ``run_dates`` with the messages the provider queued.

    ``queued`` has one row per message, with its ledger key and ``response_id``. Mismatches are stored as
    ``receipt_differences``, and an alert is written for each affected campaign and run date. Returns the full
    comparison; see :func:`~porchlight.operators.callbacks.reconcile_receipts`.
    """
    date_filter = F.col("run_date").isin(list(run_dates))
    accepted = read_outcomes(store, run_dates).filter(
        date_filter & F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    )
    receipts = explode_recipient_outcomes(accepted)
    comparison = store.replace(
        "receipt_comparison", reconcile_receipts(receipts, queued.filter(date_filter))
    )
    count_diff = F.col("messages") - F.col("receipts")
    mismatches = store.replace(
        "receipt_differences", comparison.filter(count_diff != 0)
    )
    daily_mismatches = mismatches.groupBy(
        *CAMPAIGN_DAY_KEY, F.lit(run_id).alias("dag_run_id")
    ).agg(
        F.sum(F.greatest(count_diff, F.lit(0))).alias("provider_only"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("receipt_only"),
    )
    store.outbox.append_beside_writer(
        to_notices(daily_mismatches, notice("receipts_differ", F.lit(True)))
    )
    return comparison
