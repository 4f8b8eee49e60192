"""Jobs that prepare recipients, batches and idempotency keys before the first provider call."""

from datetime import date
from functools import reduce
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.delivery import send
from porchlight.operators import batching
from porchlight.operators.audience import select_audience
from porchlight.settings import DEFAULT_CAMPAIGN, DEFAULT_RUN_DATE
from porchlight.sources.appendable import Scope, sent_renters
from porchlight.sources.store import Store
from porchlight.sources.tables import read_audience_sources, read_table_or_empty


def read_recipients(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the run date's audience snapshot and read back only the recipient fields the provider needs."""
    store = Store(spark, store_dir)
    store.snapshots.save(
        select_audience(*read_audience_sources(spark, data_dir), run_date),
        campaign_id,
        run_date,
    )
    return send.read_recipients(store, [campaign_id], run_date)


def load_sent_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    scope: Scope = "run_date",
) -> DataFrame:
    """Return the renters a run would skip. A missing ledger is treated as empty; an unreadable one raises."""
    return sent_renters(
        read_table_or_empty(spark, data_dir, "sent_ledger"),
        [campaign_id],
        run_date,
        scope,
    )


def exclude_already_sent(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Mark each audience member as skipped or pending, without sending.

    The audience is returned once per scope: 'run_date' checks only that day's sends, and 'campaign' checks all previous
    sends. An unreadable ledger raises, since treating it as empty would message everyone again.
    """
    recipients = read_recipients(
        spark, data_dir, run_date=run_date, campaign_id=campaign_id
    )
    ledger = read_table_or_empty(spark, data_dir, "sent_ledger")
    action = F.when(F.col("already_sent"), "skipped").otherwise("pending")

    def preview_scope(scope: Scope) -> DataFrame:
        marked_df = batching.mark_already_sent(
            recipients, sent_renters(ledger, [campaign_id], run_date, scope)
        )
        return marked_df.select(
            F.lit(scope).alias("scope"), "renter_id", "phone", action.alias("action")
        )

    return reduce(DataFrame.unionByName, map(preview_scope, get_args(Scope)))


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    batch_size: int = batching.BATCH_SIZE,
    store_dir: str | None = None,
) -> DataFrame:
    """Group pending renters into provider request batches and store the batches.

    The provider accepts at most ``batch_size`` recipients per request and rate-limits calls, so every batch is full
    except the last in each lane. Returns each recipient with their assigned batch.
    """
    store = Store(spark, store_dir)
    recipients = read_recipients(
        spark,
        data_dir,
        run_date=run_date,
        campaign_id=campaign_id,
        store_dir=store.root.path,
    )
    sent_df = load_sent_ledger(
        spark, data_dir, run_date=run_date, campaign_id=campaign_id
    )
    pending_df = batching.exclude_already_sent(recipients, sent_df)
    lane_counts = {
        campaign_id: batching.required_lane_count(pending_df.count(), batch_size)
    }
    batches = store.replace(
        "staged_batches", batching.assign_batches(pending_df, lane_counts, batch_size)
    )
    batches_with_size = batches.withColumn("batch_size", F.size("recipients"))
    return batches_with_size.select(F.inline("recipients"), "batch_id", "batch_size")


def idempotency_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate the idempotency keys that let the provider deduplicate messages.

    A crash between a call and its receipt resends the batch, and only the provider can drop the duplicate.
    ``daily_key`` allows one message per run date and ``campaign_key`` one per campaign. Both are SHA-256 digests that
    are stable across reruns.
    """
    audience = select_audience(*read_audience_sources(spark, data_dir), run_date)
    keyed_df = batching.with_idempotency_keys(
        audience.withColumn("campaign_id", F.lit(campaign_id)), run_date
    )
    return keyed_df.select("renter_id", "phone", "campaign_key", "daily_key")
