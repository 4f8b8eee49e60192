"""Dry runs of the safeguards against wrong recipients, late sends and duplicate messages.

Message counts come from the fake provider's own call log, so the results are independent of the senders' receipts.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime, time
from functools import partial, reduce
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.campaign import run_campaign, run_scored_campaigns
from porchlight.delivery.options import Delivery, build_dry_run_options
from porchlight.delivery.reconcile import reconcile_with_provider
from porchlight.delivery.send import clear_sent, send_backlog, send_campaigns
from porchlight.functions.times import HOUR, MINUTE
from porchlight.operators.audience import select_audience
from porchlight.operators.batching import BATCH_SIZE, required_lane_count
from porchlight.operators.skew import broadcast_if_small
from porchlight.operators.targeting import ConfidenceTier
from porchlight.plans.rehearsals import sandbox
from porchlight.plans.rehearsals.drills import RESPONSES_BY_CAMPAIGN
from porchlight.session import run_concurrently
from porchlight.settings import (
    DEFAULT_CAMPAIGN,
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_ID,
    RUN_START,
    RUN_TIME_LIMIT,
)
from porchlight.sources.feedback import merge_accepted, merge_opt_outs
from porchlight.sources.schemas import (
    LEDGER_KEY,
    RECIPIENT_KEY,
    RENTER_FIRST_LEDGER_KEY,
    RUN_KEY,
)
from porchlight.sources.store import Store
from porchlight.sources.tables import (
    create_parameter_df,
    read_table_stream,
    read_audience_sources,
    read_table,
    read_tables,
)
from porchlight.streaming.progress import track_send_events

_EVENT_COUNTS_SCHEMA = "campaign_id string, event string, level string, events bigint, recipients bigint, batches bigint"


def rehearse_feedback_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Ingest the provider's opt-outs and accepted messages, then run the campaign without messaging those renters.

    Returns an outcome for each renter selected from the source tables alone: 'suppressed' by an opt-out, 'blocked' by the
    size gate, 'skipped' if already in the ledger, 'recovered' if only a callback confirmed the send, or 'sent' in this run.
    """
    store, (callbacks, suppressions) = Store(spark), read_tables(
        spark, data_dir, "provider_deliveries", "suppression_list"
    )
    run_concurrently(
        spark,
        lambda: sandbox.copy_history(store, data_dir),
        lambda: store.suppressions.seed(suppressions),
    )
    sent_before = store.ledger.already_sent([campaign_id], run_date)
    provider_log = sandbox.ProviderCallLog(store)
    _, confirmed = run_concurrently(
        spark,
        *(
            partial(merge_fn, store, callbacks)
            for merge_fn in (merge_opt_outs, merge_accepted)
        )
    )
    run = run_campaign(
        data_dir,
        store,
        campaign_id,
        run_date,
        DEFAULT_RUN_ID,
        _make_recording_delivery(provider_log),
    ).first()

    renter_counts = _count_rows_by_key(
        ["renter_id"],
        selected=select_audience(*read_audience_sources(spark, data_dir), run_date),
        snapshot=store.snapshots.read([campaign_id], [run_date]),
        before=sent_before,
        confirmed=confirmed.filter(_matches_campaign_day(campaign_id, run_date)),
        messages=provider_log.messages(),
    )
    outcome = (
        F.when(~_is_positive("snapshot"), "suppressed")
        .when(F.lit(run.decision != "pass"), "blocked")
        .when(_is_positive("before"), "skipped")
        .when(_is_positive("confirmed"), "recovered")
        .otherwise("sent")
    )
    columns = (
        outcome.alias("outcome"),
        _is_positive("snapshot").alias("in_snapshot"),
        F.col("messages").cast("int"),
    )
    return renter_counts.filter(_is_positive("selected")).select("renter_id", *columns)


def rehearse_backlog(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Resend the call log's dropped batches using current phone numbers, then rerun to check idempotency.

    Recipients marked 'already_sent', 'suppressed', 'superseded' by a later message or 'unreachable' are not messaged.
    Returns each dropped recipient's outcome, the phone number passed to the provider, and their message count over both runs.
    """
    store = Store(spark)
    store.ledger.seed(read_table(spark, data_dir, "sent_ledger"))
    sources = read_tables(
        spark, data_dir, "send_attempts", "renter_profiles", "suppression_list"
    )
    provider_log = sandbox.ProviderCallLog(store)
    first_run, _ = [
        send_backlog(
            store, *sources, today, run_id, _make_recording_delivery(provider_log)
        )
        for run_id in ("run-1", "run-2")
    ]

    received = (
        provider_log.messages()
        .groupBy(RENTER_FIRST_LEDGER_KEY)
        .agg(F.min("phone").alias("phone"), _message_count())
    )
    outcome = (
        F.when(F.col("decision") == "send", "sent")
        .otherwise(F.col("decision"))
        .alias("outcome")
    )
    outcomes = first_run.decisions.select(*LEDGER_KEY, outcome)
    return (
        outcomes.join(received, RENTER_FIRST_LEDGER_KEY, "left")
        .select(*outcomes.columns, "phone", "messages")
        .fillna(0)
    )


def drill_overlapping_triggers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Trigger a concurrent run for the same date after the first has staged its batches but before it calls the provider.

    The runs share only the store. Returns each renter's outcome, message count, the run that messaged them and
    whether they are in the ledger afterwards.
    """
    store = sandbox.copy_history(Store(spark), data_dir)
    sent_before = store.ledger.already_sent([campaign_id], run_date)
    provider_log = sandbox.ProviderCallLog(store)
    first_run_staged = Event()
    second_run_finished = Event()

    def wait_for_second_run(batches: DataFrame) -> None:
        first_run_staged.set()
        second_run_finished.wait()

    def trigger_run(run_id: str, **options: Callable) -> DataFrame:
        delivery = replace(
            _make_recording_delivery(provider_log, caller=run_id), **options
        )
        return run_campaign(
            data_dir,
            Store(spark, store.root.path),
            campaign_id,
            run_date,
            run_id,
            delivery,
        )

    with ThreadPoolExecutor(1) as pool:
        first_run_future = pool.submit(
            inheritable_thread_target(spark)(trigger_run),
            "run-1",
            review=wait_for_second_run,
        )
        first_run_future.add_done_callback(lambda _: first_run_staged.set())
        try:
            first_run_staged.wait()
            trigger_run("run-2")
        finally:
            second_run_finished.set()
        is_blocked = first_run_future.result().first().decision != "pass"

    audience = store.snapshots.read([campaign_id], [run_date])
    sent_after = store.ledger.already_sent([campaign_id], run_date)
    renter_counts = _count_rows_by_key(
        ["renter_id"], audience=audience, before=sent_before, ledger=sent_after
    ).filter(_is_positive("audience"))
    received = (
        provider_log.messages()
        .groupBy("renter_id")
        .agg(_message_count(), F.min("caller").alias("sent_by"))
    )
    outcome = (
        F.when(F.lit(is_blocked), "blocked")
        .when(_is_positive("before"), "skipped")
        .otherwise("sent")
        .alias("outcome")
    )
    columns = (
        "renter_id",
        outcome,
        "messages",
        "sent_by",
        _is_positive("ledger").alias("in_ledger"),
    )
    return renter_counts.join(received, "renter_id", "left").select(*columns).fillna(0)


def rehearse_monitored_sends(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Send three campaigns from separate stores and stream their call logs into one table of event counts.

    The campaigns hit transient errors, an outage and rejected requests, respectively. The monitor resumes from its checkpoint
    after each send. Returns event, recipient and batch counts per campaign and event, plus totals across campaigns.
    """
    stores = {campaign_id: Store(spark) for campaign_id in RESPONSES_BY_CAMPAIGN}
    monitor_store = Store(spark)
    run_concurrently(
        spark,
        *(
            partial(sandbox.prepare_send, s, data_dir, [name], run_date)
            for name, s in stores.items()
        )
    )
    for store in stores.values():
        store.calls.folder.create()
    log_streams = (
        read_table_stream(spark, store.root.path, "send_attempts")
        for store in stores.values()
    )
    event_counts = track_send_events(
        reduce(DataFrame.unionByName, log_streams), monitor_store
    )
    for campaign_id, store in stores.items():
        send_campaigns(
            store,
            [campaign_id],
            run_date,
            DEFAULT_RUN_ID,
            build_dry_run_options(RESPONSES_BY_CAMPAIGN[campaign_id]),
        )
        event_counts.catch_up()
    return (
        event_counts.read()
        if event_counts.exists()
        else create_parameter_df(spark, [], _EVENT_COUNTS_SCHEMA)
    )


def drill_frozen_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    tier: ConfidenceTier = ConfidenceTier()
) -> DataFrame:
    """Run the scored campaigns during an outage, then retry with the scores and decisions saved by the first attempt.

    Partially scored campaigns target only high-scoring renters. Returns the audience of each campaign that passed its
    gate, with the tier and score used to select each renter, their outcome, and the sent total from the latest report.
    """
    store = sandbox.copy_history(Store(spark), data_dir)
    sent_before = store.ledger.read([run_date])
    for status_code in (503, 200):
        delivery = build_dry_run_options([status_code])
        runs = run_scored_campaigns(
            data_dir, store, run_date, DEFAULT_RUN_ID, delivery, freeze=True, tier=tier
        )

    successful_campaign_ids = [
        row.campaign_id for row in runs.filter(F.col("status") == "success").collect()
    ]
    is_current_run = (F.col("run_date") == run_date) & (
        F.col("dag_run_id") == DEFAULT_RUN_ID
    )
    reports = store.reports.newest(RUN_KEY).filter(is_current_run)
    ledger_counts = _count_rows_by_key(
        RECIPIENT_KEY, before=sent_before, ledger=store.ledger.read([run_date])
    )
    outcome = (
        F.when(_is_positive("before"), "skipped")
        .when(_is_positive("ledger"), "sent")
        .otherwise("failed")
        .alias("outcome")
    )
    return (
        store.snapshots.read(successful_campaign_ids, [run_date])
        .join(ledger_counts, RECIPIENT_KEY, "left")
        .join(
            broadcast_if_small(reports.select("campaign_id", "total_sent")),
            "campaign_id",
        )
        .select(
            "campaign_id",
            "renter_id",
            "tier",
            "probability",
            outcome,
            F.col("total_sent").alias("reported_sent"),
        )
    )


def drill_deadline(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Start three sends a minute before the 08:00 deadline, and trigger them again an hour after it.

    One is throttled past the deadline, one is fast, and one sends only about half of its batches in time. Returns each
    campaign's totals over both runs, its count of new ledger entries, and its count of provider calls past the deadline.
    """
    store = Store(spark)
    deadline = datetime.combine(run_date, time()) + RUN_START + RUN_TIME_LIMIT
    slow_campaign, throttled_campaign, fast_campaign = campaign_ids = list(
        RESPONSES_BY_CAMPAIGN
    )
    recipients = sandbox.prepare_send(store, data_dir, campaign_ids, run_date)
    provider_log = sandbox.ProviderCallLog(store)
    sent_before = store.ledger.already_sent(campaign_ids, run_date)
    pending_count = recipients.filter(
        (F.col("campaign_id") == slow_campaign) & ~F.col("already_sent")
    ).count()
    senders = required_lane_count(pending_count)

    def send_with_deadline(
        campaigns: list[str],
        run_id: str,
        start: datetime,
        call_seconds: float = 0.0,
        throttle_minutes: int = 0,
    ) -> None:
        clock = sandbox.FakeClock(start)
        provider = partial(
            sandbox.SlowProvider,
            provider_log.folder.uri,
            clock,
            call_seconds,
            start + throttle_minutes * MINUTE,
        )
        delivery = build_dry_run_options(
            provider=provider,
            senders=senders,
            deadline=deadline,
            now=clock.now,
            sleep=clock.sleep,
        )
        send_campaigns(store, campaigns, run_date, run_id, delivery)

    send_with_deadline(
        [throttled_campaign], "run-1", deadline - MINUTE, throttle_minutes=2
    )
    send_with_deadline([fast_campaign], "run-1", deadline - MINUTE)
    send_with_deadline(
        [slow_campaign],
        "run-1",
        deadline - MINUTE,
        call_seconds=60 / max(1, pending_count // BATCH_SIZE // senders // 2),
    )
    send_with_deadline(campaign_ids, "run-2", deadline + HOUR)

    total_sent = F.sum("total_sent")
    total_missed = F.max_by("total_missed", "dag_run_id")
    totals = (
        store.send_totals.read()
        .groupBy("campaign_id")
        .agg(
            F.min_by("total_skipped", "dag_run_id").alias("total_skipped"),
            total_sent.alias("total_sent"),
            total_missed.alias("total_missed"),
            F.when(total_missed == 0, "success")
            .when(total_sent > 0, "partial")
            .otherwise("missed")
            .alias("status"),
        )
    )
    campaign_counts = _count_rows_by_key(
        ["campaign_id"],
        audience_count=recipients,
        before=sent_before,
        after=store.ledger.already_sent(campaign_ids, run_date),
        late_calls=provider_log.calls().filter(
            F.col("called_at") >= deadline.replace(tzinfo=UTC).timestamp()
        ),
    )
    ledger_added = (F.col("after") - F.col("before")).alias("ledger_added")
    columns = (
        "audience_count",
        "total_skipped",
        "total_sent",
        "total_missed",
        ledger_added,
        "late_calls",
        "status",
    )
    return (
        totals.join(campaign_counts, "campaign_id", "left")
        .fillna(0)
        .select("campaign_id", *columns)
    )


def drill_lost_replies(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Send one campaign with idempotency keys and one without, to a provider that drops each batch's first response.

    Receipts are then reconciled with the provider's call log by response id. Returns each recipient's idempotency key,
    receipt response id, total and matched message counts, and the response id of any duplicate without a receipt.
    """
    idempotency_by_campaign = {"reactivation_sms": True, "price_drop_sms": False}
    store = Store(spark)
    sandbox.prepare_send(store, data_dir, list(idempotency_by_campaign), run_date)
    provider_log = sandbox.ProviderCallLog(store)
    delivery = build_dry_run_options(
        provider=partial(sandbox.LostResponseProvider, provider_log.folder.uri)
    )
    for campaign_id, use_keys in idempotency_by_campaign.items():
        send_campaigns(
            store,
            [campaign_id],
            run_date,
            DEFAULT_RUN_ID,
            replace(delivery, idempotency_keys=use_keys),
        )

    reconciled = reconcile_with_provider(
        store, provider_log.messages(), [run_date], DEFAULT_RUN_ID
    )
    idempotency_keys = provider_log.messages().select(*RECIPIENT_KEY, "idempotency_key")
    return (
        reconciled.unionByName(idempotency_keys, allowMissingColumns=True)
        .groupBy("campaign_id", "renter_id")
        .agg(
            F.min("idempotency_key").alias("idempotency_key"),
            F.min(F.when(_is_positive("receipts"), F.col("response_id"))).alias(
                "response_id"
            ),
            F.sum("messages").cast("int").alias("messages"),
            F.sum(F.when(_is_positive("receipts"), F.col("messages")))
            .cast("int")
            .alias("matched"),
            F.min(F.when(~_is_positive("receipts"), F.col("response_id"))).alias(
                "unmatched_response_id"
            ),
        )
    )


def rehearse_clear_and_resend(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Send a campaign for one date, deliberately clear its ledger entries for that date, and send it twice more.

    For each renter in the audience or the date's original entries, returns whether they were messaged before, their message
    count, whether they end up in the ledger, and their entry count for other campaigns and dates, which is unaffected.
    """
    store = Store(spark)
    recipients = sandbox.prepare_send(store, data_dir, [campaign_id], run_date)
    provider_log = sandbox.ProviderCallLog(store)
    sent_before = store.ledger.already_sent([campaign_id], run_date)
    send_campaigns(
        store, [campaign_id], run_date, "run-1", _make_recording_delivery(provider_log)
    )
    clear_sent(store, campaign_id, run_date)
    for run_id in ("run-2", "run-3"):
        send_campaigns(
            store,
            [campaign_id],
            run_date,
            run_id,
            _make_recording_delivery(provider_log),
        )

    renter_counts = _count_rows_by_key(
        ["renter_id"],
        audience=recipients,
        before=sent_before,
        messages=provider_log.messages(),
        ledger=store.ledger.already_sent([campaign_id], run_date),
        other_entries=store.ledger.read()
        .filter(~_matches_campaign_day(campaign_id, run_date))
        .distinct(),
    )
    columns = (
        _is_positive("before").alias("sent_before"),
        F.col("messages").cast("int"),
        _is_positive("ledger").alias("in_ledger"),
    )
    return renter_counts.filter(
        _is_positive("audience") | _is_positive("before")
    ).select("renter_id", *columns, "other_entries")


def _make_recording_delivery(
    provider_log: sandbox.ProviderCallLog, caller: str | None = None
) -> Delivery:
    return build_dry_run_options(
        provider=partial(sandbox.RecordingProvider, provider_log.folder.uri, caller)
    )


def _count_rows_by_key(key_columns: list[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key across all tables, returning one count column named after each table."""
    tagged_dfs = (
        df.select(*key_columns, F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    counts = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(key_columns).agg(*counts)


def _is_positive(count_column: str) -> Column:
    return F.col(count_column) > 0


def _message_count() -> Column:
    return F.count("*").cast("int").alias("messages")


def _matches_campaign_day(campaign_id: str, run_date: date) -> Column:
    return (F.col("campaign_id") == campaign_id) & (F.col("run_date") == run_date)
