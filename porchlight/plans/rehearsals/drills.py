"""Fault-injection drills that exercise recovery from rejected requests, outages and crashes."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.campaign import run_campaign
from porchlight.delivery.dispatch import explode_recipient_outcomes
from porchlight.delivery.options import Probing, build_dry_run_options
from porchlight.delivery.provider import Response
from porchlight.delivery.send import resend_batches, send_campaigns
from porchlight.operators.batching import BATCH_SIZE, required_lane_count
from porchlight.operators.calls import batches_to_resend
from porchlight.operators.provider_health import CONSECUTIVE_FAILURES_RULE
from porchlight.plans.rehearsals.sandbox import (
    CRASH_MARKER,
    ProviderCallLog,
    RecordingProvider,
    copy_history,
    prepare_send,
)
from porchlight.settings import DEFAULT_CAMPAIGN, DEFAULT_RUN_DATE, DEFAULT_RUN_ID
from porchlight.sources.schemas import RECIPIENT_KEY, RUN_TOTALS
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table

PROVIDER_TIMEOUT = TimeoutError("the provider did not answer")
# Scripted responses per campaign: each retryable error followed by success, an outage, and a non-retryable rejection.
RESPONSES_BY_CAMPAIGN = {
    "reactivation_sms": [429, 503, PROVIDER_TIMEOUT, 200],
    "price_drop_sms": [503],
    "saved_search_sms": [400],
}
# Response sequences assigned to resent batches round-robin by batch id.
MIXED_RESPONSES = (
    [200],
    [Response(429, {"Retry-After": "2"}), 200],
    [400],
    [503],
    [PROVIDER_TIMEOUT, 200],
)
FLAPPING_RESPONSES = ([200], [200], [200], [503], [503], [503], [503])


def drill_provider_errors(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Send three campaigns that hit transient errors, an outage and rejected requests, respectively.

    Returns each recipient's outcome, call count and whether they are in the ledger afterwards.
    """
    campaign_ids = list(RESPONSES_BY_CAMPAIGN)
    store = Store(spark)
    recipients = prepare_send(store, data_dir, campaign_ids, run_date)
    delivery = build_dry_run_options(
        lambda campaign_id, batch: RESPONSES_BY_CAMPAIGN[campaign_id]
    )
    outcomes = send_campaigns(
        store, campaign_ids, run_date, DEFAULT_RUN_ID, delivery
    ).outcomes

    ledger_entries = store.ledger.already_sent(campaign_ids, run_date).withColumn(
        "in_ledger", F.lit(True)
    )
    return (
        recipients.join(explode_recipient_outcomes(outcomes), RECIPIENT_KEY, "left")
        .join(ledger_entries, RECIPIENT_KEY, "left")
        .withColumn(
            "outcome",
            F.when(F.col("already_sent"), "skipped").otherwise(_sent_or_failed()),
        )
        .select("campaign_id", "renter_id", "outcome", "calls", "in_ledger")
        .fillna({"calls": 0, "in_ledger": False})
    )


def drill_crash_and_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Crash a send midway, resume it from persisted state only, and count the messages per renter.

    ``messages`` comes from the provider's own call log, so it is independent of the senders' receipts.
    """
    store = Store(spark)
    recipients = prepare_send(store, data_dir, [campaign_id], run_date)
    pending_count = recipients.filter(~F.col("already_sent")).count()
    provider_log = ProviderCallLog(store)
    healthy_provider = partial(RecordingProvider, provider_log.folder.uri)
    # With no more senders than full lanes, at least one sender exceeds half the average batch count and triggers the crash.
    senders = required_lane_count(pending_count)
    crashing_provider = partial(
        healthy_provider,
        crash_after=max(1, pending_count // BATCH_SIZE // senders // 2),
    )
    try:
        send_campaigns(
            store,
            [campaign_id],
            run_date,
            DEFAULT_RUN_ID,
            build_dry_run_options(provider=crashing_provider, senders=senders),
        )
    except Exception:
        if not (provider_log.folder / CRASH_MARKER).exists():
            raise

    reopened_store = Store(spark, store.root.path)
    outcomes = send_campaigns(
        reopened_store,
        [campaign_id],
        run_date,
        DEFAULT_RUN_ID,
        build_dry_run_options(provider=healthy_provider),
    ).outcomes

    sources = {
        "sent_before": recipients.filter("already_sent"),
        "audience": recipients,
        "ledger": reopened_store.ledger.read([run_date]).filter(
            F.col("campaign_id") == campaign_id
        ),
        "second_try": explode_recipient_outcomes(outcomes).filter(
            F.col("outcome") == "sent"
        ),
        "provider": provider_log.messages(),
    }
    counts = {name: F.count_if(F.col("seen_in") == name) for name in sources}
    tagged_dfs = (
        df.select("renter_id", F.lit(name).alias("seen_in"))
        for name, df in sources.items()
    )
    try_number = (
        F.when(counts["sent_before"] > 0, 0)
        .when(counts["second_try"] > 0, 2)
        .otherwise(1)
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("renter_id")
        .agg(
            (counts["sent_before"] > 0).alias("sent_before"),
            counts["ledger"].alias("ledger_rows"),
            try_number.alias("try_number"),
            counts["provider"].cast("int").alias("messages"),
            (counts["audience"] > 0).alias("in_audience"),
        )
        .filter("in_audience")
        .drop("in_audience")
    )


def drill_reruns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Run the same date three times: during an outage, after recovery, and as an accidental rerun.

    The first run fails for all pending recipients and adds no ledger entries, the second sends to exactly those, and
    the third makes no calls and records a warning. Together they show that rerunning a date is always safe.
    """
    store = copy_history(Store(spark), data_dir)
    runs = []
    for run_id, status_code in {"run-1": 503, "run-2": 200, "run-3": 200}.items():
        run = run_campaign(
            data_dir,
            store,
            campaign_id,
            run_date,
            run_id,
            build_dry_run_options([status_code]),
        )
        ledger_rows = F.lit(
            store.ledger.already_sent([campaign_id], run_date).count()
        ).cast("bigint")
        runs.append(
            run.select(
                "dag_run_id", *RUN_TOTALS, "status", ledger_rows.alias("ledger_rows")
            )
        )
    return reduce(DataFrame.unionByName, runs)


def drill_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the call log's undelivered batches to a provider that returns mixed responses.

    Batches keep their ids and recipients and are assigned ``MIXED_RESPONSES`` round-robin, which exercises every branch
    of the retry policy. Returns each batch's call count, outcome and total planned backoff.
    """
    batches = batches_to_resend(read_table(spark, data_dir, "send_attempts"))
    delivery = build_dry_run_options(
        lambda campaign_id, batch: MIXED_RESPONSES[
            batch.batch_id % len(MIXED_RESPONSES)
        ]
    )
    return resend_batches(Store(spark), batches, DEFAULT_RUN_ID, delivery).select(
        "batch_id",
        F.size("recipients").alias("recipients"),
        F.size("calls").alias("calls"),
        F.element_at("calls.status_code", -1).alias("last_status"),
        _sent_or_failed().alias("outcome"),
        F.aggregate(
            "calls.wait_seconds", F.lit(0.0), lambda total, wait: total + wait
        ).alias("wait_seconds"),
    )


def drill_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the call log's undelivered batches to a flapping provider with circuit breakers enabled.

    Each campaign lane sends in batch id order until three consecutive batches fail; its remaining batches are
    'not_attempted'. Accepted messages stay in the ledger, and the aborted run gets a failed report and a notification.
    """
    batches = batches_to_resend(read_table(spark, data_dir, "send_attempts"))
    delivery = build_dry_run_options(
        lambda campaign_id, batch: FLAPPING_RESPONSES[
            batch.batch_id % len(FLAPPING_RESPONSES)
        ],
        breaker=CONSECUTIVE_FAILURES_RULE,
    )
    return resend_batches(Store(spark), batches, DEFAULT_RUN_ID, delivery).select(
        "batch_id",
        "campaign_id",
        "lane",
        _sent_or_failed().alias("outcome"),
        F.size("calls").alias("calls"),
        "opened_breaker",
    )


def drill_shared_breaker(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    outage_seconds: float = 90.0,
    calls_per_second: float = 50.0,
    senders: int = 4,
) -> DataFrame:
    """Send during an outage with a rate limit and circuit breaker shared by all senders, probing every 60 seconds.

    Three consecutive failed batches from any senders open the breaker. The outage uses simulated time, which advances
    with each cooldown. Returns each recipient's final outcome, the number of dispatches that attempted them, and their
    call count.
    """
    store = Store(spark)
    recipients = prepare_send(store, data_dir, [campaign_id], run_date)
    cooldowns = []
    delivery = build_dry_run_options(
        lambda campaign_id, batch: [503 if sum(cooldowns) < outage_seconds else 200],
        breaker=CONSECUTIVE_FAILURES_RULE,
        probing=Probing(wait=cooldowns.append),
        calls_per_second=calls_per_second,
        senders=senders,
        min_lanes=senders,
    )
    outcomes = send_campaigns(
        store, [campaign_id], run_date, DEFAULT_RUN_ID, delivery
    ).outcomes
    recipient_outcomes = (
        explode_recipient_outcomes(outcomes)
        .groupBy(RECIPIENT_KEY)
        .agg(
            F.max_by(_sent_or_failed(), "batch_id").alias("outcome"),
            F.count_if(F.col("calls") > 0).alias("dispatches"),
            F.sum("calls").alias("calls"),
        )
    )
    return (
        recipients.join(recipient_outcomes, RECIPIENT_KEY, "left")
        .select("renter_id", "outcome", "dispatches", "calls")
        .fillna({"outcome": "skipped", "dispatches": 0, "calls": 0})
    )


def _sent_or_failed() -> Column:
    """Return the batch outcome with all failure reasons mapped to 'failed'."""
    return F.when(
        F.col("outcome").isin("sent", "not_attempted"), F.col("outcome")
    ).otherwise("failed")
