"""Send stored audiences and the backlog of dropped recipients, and resend batches from the call log.

Each operation holds the store's lease. It raises :class:`~porchlight.sources.lease.SupersededError` if the same send
is already in progress, or if it stalls and another send takes over the lease.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.dispatch import (
    Dispatch,
    count_recipients_where,
    recover_dispatches,
    build_stopped_run_reports,
    was_sent,
)
from porchlight.delivery.options import Delivery
from porchlight.delivery.probing import send_with_probes
from porchlight.delivery.waves import dispatch_in_waves
from porchlight.functions.messages import notice
from porchlight.functions.responses import is_accepted
from porchlight.operators import batching
from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    exclude_suppressed,
)
from porchlight.operators.backlog import backlog_decisions
from porchlight.operators.calls import dropped_recipients
from porchlight.operators.reports import to_notices
from porchlight.sources.appendable import collect_run_dates
from porchlight.sources.folders import stage
from porchlight.sources.schemas import LEDGER_KEY, SEND_TOTALS_SCHEMA
from porchlight.sources.store import Store
from porchlight.sources.tables import create_parameter_df


class SendTotals(NamedTuple):
    """Recipient counts for one campaign's send. Sent, failed and skipped sum to the audience size.

    ``total_missed`` is the subset of failed recipients that missed the deadline. ``elapsed_seconds`` excludes periods
    in which only other campaigns in the same job were being sent.
    """

    total_sent: int = 0
    total_failed: int = 0
    total_skipped: int = 0
    elapsed_seconds: float = 0.0
    breaker_open: bool = False
    total_missed: int = 0

    @property
    def status(self) -> str:
        """'partial' or 'missed' if the deadline was hit, 'failed' if the breaker is open, otherwise 'success'."""
        if self.total_missed:
            return "partial" if self.total_sent else "missed"
        return "failed" if self.breaker_open else "success"


class SendResult(NamedTuple):
    """Per-campaign totals and the stored outcome of each batch; ``resumed`` marks batches sent after a cooldown."""

    totals: dict[str, SendTotals]
    outcomes: DataFrame


class BacklogResult(NamedTuple):
    """The decision for each dropped recipient, and the stored batch outcomes for those selected for sending."""

    decisions: DataFrame
    outcomes: DataFrame


def read_recipients(
    store: Store,
    campaign_ids: Sequence[str],
    run_date: date,
    payload_cols: Sequence[str] = Delivery.payload,
) -> DataFrame:
    """Read ``campaign_id``, ``renter_id`` and the provider payload columns from the stored snapshots."""
    return store.snapshots.read(campaign_ids, [run_date]).select(
        "campaign_id", "renter_id", *payload_cols
    )


def send_campaigns(
    store: Store,
    campaign_ids: Sequence[str],
    run_date: date,
    run_id: str,
    options: Delivery,
    audience_counts: Mapping[str, int] | None = None,
) -> SendResult:
    """Send the given campaigns' stored snapshots, skipping recipients in the store's ledger or suppression list.

    Rerunning after a crash, an outage or by mistake sends only to the remaining recipients. A failed batch does not
    stop the others or raise; it is counted in the totals, which are also appended to ``store.send_totals``.
    Pass ``audience_counts`` to avoid recounting snapshots that have just been counted.
    """
    with store.lease.held([run_date, *campaign_ids]):
        start_time = options.clock()
        recover_dispatches(store)
        if audience_counts is None:
            sizes = store.snapshots.sizes(campaign_ids, [run_date])
            audience_counts = dict(
                sizes.select("campaign_id", "audience_count").collect()
            )
        lane_counts = {
            campaign_id: options.lanes_for(audience_counts[campaign_id])
            for campaign_id in campaign_ids
        }
        pending = _get_pending_recipients(store, campaign_ids, run_date, options)
        batches = batching.assign_batches(
            pending, lane_counts, options.batch_size
        ).withColumn("run_date", F.lit(run_date))
        outcomes, is_open = _deliver(
            store, batches, [run_date], run_id, options, sum(lane_counts.values())
        )

        sizes = {
            campaign_id: audience_counts[campaign_id] for campaign_id in campaign_ids
        }
        totals = _compute_totals(outcomes, is_open, sizes, options.clock() - start_time)
        rows = (
            (campaign_id, run_date, run_id, *metrics, metrics.status)
            for campaign_id, metrics in totals.items()
        )
        totals_df = create_parameter_df(store.spark, rows, SEND_TOTALS_SCHEMA)
        store.send_totals.append(totals_df)
        if any(metrics.total_missed for metrics in totals.values()):
            deadline_notices = to_notices(
                totals_df, notice("deadline", F.col("total_missed") > 0)
            )
            store.outbox.insert_absent(
                deadline_notices, among=F.col("run_date") == run_date
            )
        return SendResult(totals, outcomes)


def send_backlog(
    store: Store,
    attempts: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    today: date,
    run_id: str,
    options: Delivery,
    rules: AudienceRules = REACTIVATION,
) -> BacklogResult:
    """Send to the recipients of dropped batches, using their current contact details.

    ``attempts`` is a call log, such as ``store.calls.read()``.
    :func:`~porchlight.operators.backlog.backlog_decisions` determines who is excluded; the store's suppressions apply
    in addition to ``suppressions``. Each message is recorded under its original run date, so a rerun is idempotent.
    """
    with store.lease.held(["backlog", run_id]):
        recover_dispatches(store)
        dropped = dropped_recipients(attempts, options.retry)
        suppressed = store.all_suppressions(suppressions)
        decisions = backlog_decisions(
            dropped,
            store.ledger.read(),
            suppressed,
            profiles,
            today,
            options.scope,
            rules,
        )
        decisions = store.replace("backlog_decisions", decisions)
        pending = decisions.filter(F.col("decision") == "send").select(
            *LEDGER_KEY, *options.payload
        )
        keyed_recipients = _with_idempotency_key(pending, F.col("run_date"), options)
        batches = batching.assign_dated_batches(
            keyed_recipients, options.batch_size, options.batches_per_lane
        )
        return BacklogResult(
            decisions,
            _deliver(store, batches, collect_run_dates(pending), run_id, options)[0],
        )


def resend_batches(
    store: Store, batches: DataFrame, run_id: str, options: Delivery
) -> DataFrame:
    """Resend logged batches intact and with their original IDs, skipping any that were already resent.

    This replays requests as they were logged: recipients have only their ID and are not checked against the ledger or
    the suppression list. To reach recipients after an outage, use :func:`send_backlog`.

    With per-lane circuit breakers, each campaign lane is sent in order as a single sequence across dates. Otherwise
    batches are distributed across all senders. A run stopped by a breaker produces a failed report and a notice.
    """
    with store.lease.held(["resend", run_id]):
        recover_dispatches(store)
        staged_batches = stage(
            batches.withColumn("dag_run_id", F.lit(run_id)), "logged-batches"
        )
        run_dates = collect_run_dates(staged_batches)
        already_sent = store.send_events.read(run_dates).filter(
            is_accepted(F.col("status_code")) & F.col("error").isNull()
        )
        pending = staged_batches.join(already_sent, "batch_id", "left_anti")
        if options.breaker and not options.probing:
            outcomes = dispatch_in_waves(store, pending, run_dates, options)
        else:
            dispatch = Dispatch(store, pending, run_dates, options)
            dispatch.send(keep_lanes_together=False)
            outcomes = dispatch.close()
        if options.breaker:
            _report_stopped_runs(store, outcomes, run_id)
        return outcomes


def clear_sent(store: Store, campaign_id: str, run_date: date) -> None:
    """Clear the ledger entries for one campaign and run date, so that the next send messages all recipients again.

    Interrupted sends are recovered first, so their receipts cannot restore a cleared entry. A provider that honours
    idempotency keys will still drop the duplicates; send without keys to bypass its deduplication.
    """
    with store.lease.held(["clear", run_date, campaign_id]):
        recover_dispatches(store)
        store.ledger.clear(campaign_id, run_date)


def _get_pending_recipients(
    store: Store, campaign_ids: Sequence[str], run_date: date, options: Delivery
) -> DataFrame:
    recipients = read_recipients(store, campaign_ids, run_date, options.payload)
    eligible = exclude_suppressed(recipients, store.suppressions.read())
    pending = batching.exclude_already_sent(
        eligible, store.ledger.already_sent(campaign_ids, run_date, options.scope)
    )
    return _with_idempotency_key(pending, run_date, options)


def _with_idempotency_key(
    recipients: DataFrame, run_date: date | Column, options: Delivery
) -> DataFrame:
    if not options.idempotency_keys:
        return recipients
    key = F.col("daily_key" if options.scope == "run_date" else "campaign_key").alias(
        "idempotency_key"
    )
    return batching.with_idempotency_keys(recipients, run_date).select(
        *recipients.columns, key
    )


def _deliver(
    store: Store,
    batches: DataFrame,
    run_dates: Sequence[date],
    run_id: str,
    options: Delivery,
    num_lanes: int | None = None,
) -> tuple[DataFrame, Column]:
    """Send batches; return all dispatch outcomes and an aggregate expression for whether a breaker is still open."""
    batches = batches.withColumn("dag_run_id", F.lit(run_id))
    if options.probing:
        outcomes, is_open = send_with_probes(
            store, batches, run_dates, options, num_lanes
        )
        return outcomes, F.lit(is_open)
    dispatch = Dispatch(store, batches, run_dates, options, renumber=True)
    dispatch.send(lanes=num_lanes)
    return dispatch.close().withColumn("resumed", F.lit(False)), F.bool_or(
        "opened_breaker"
    )


def _compute_totals(
    outcomes: DataFrame,
    is_open: Column,
    audience_counts: Mapping[str, int],
    total_seconds: float,
) -> dict[str, SendTotals]:
    campaign_metrics = outcomes.groupBy("campaign_id").agg(
        count_recipients_where(was_sent()).alias("sent"),
        count_recipients_where(~F.col("resumed")).alias("pending"),
        count_recipients_where(F.col("outcome") == "missed").alias("missed"),
        is_open.alias("is_open"),
        (F.min(F.array_min("calls.attempted_at")) / 1e6).alias("first_call"),
        (F.max(F.array_max("calls.attempted_at")) / 1e6).alias("last_call"),
    )
    rows = campaign_metrics.collect()
    call_times = [
        ts for row in rows for ts in (row.first_call, row.last_call) if ts is not None
    ] or [0.0]
    overhead_seconds = max(0.0, total_seconds - (max(call_times) - min(call_times)))
    totals = {
        campaign_id: SendTotals(0, 0, size, overhead_seconds)
        for campaign_id, size in audience_counts.items()
    }
    for row in rows:
        failed = row.pending - row.sent
        skipped = audience_counts[row.campaign_id] - row.pending
        elapsed = overhead_seconds + (
            0.0 if row.first_call is None else row.last_call - row.first_call
        )
        totals[row.campaign_id] = SendTotals(
            row.sent, failed, skipped, elapsed, row.is_open and failed > 0, row.missed
        )
    return totals


def _report_stopped_runs(store: Store, outcomes: DataFrame, run_id: str) -> None:
    reports = build_stopped_run_reports(
        outcomes, F.col("opened_breaker") | (F.col("outcome") == "not_attempted")
    )
    notices = to_notices(
        outcomes, notice("breaker_open", F.col("opened_breaker"))
    ).distinct()
    store.report(reports, notices, among=F.col("dag_run_id") == run_id)
