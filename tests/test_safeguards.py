"""Tests for the safeguards against duplicate sends, late sends and sends after opt-out. All renter data is synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from porchlight import campaign
from porchlight.delivery.breaker import SharedCircuitBreaker
from porchlight.delivery.call_log import extract_call_log
from porchlight.delivery.options import Delivery, Probing
from porchlight.delivery.provider import Response
from porchlight.delivery.reconcile import reconcile_with_provider
from porchlight.delivery.send import clear_sent, send_backlog, send_campaigns
from porchlight.operators import calls
from porchlight.operators.provider_health import CONSECUTIVE_FAILURES_RULE, BreakerRule
from porchlight.operators.targeting import ConfidenceTier
from porchlight.plans.rehearsals.sandbox import FakeClock
from porchlight.plans.sending.call_log import logged_totals
from porchlight.sources.feedback import merge_accepted, merge_opt_outs
from porchlight.sources.lease import Lease
from porchlight.sources.schemas import RUN_KEY
from porchlight.sources.store import Store
from porchlight.sources.tables import create_parameter_df
from porchlight.sources.task_files import TaskFolder
from tests.support import (
    DEFAULT_PROFILE,
    RUN_DATE,
    at,
    make_eligible_renters,
    collect_rows,
    table,
    collect_values,
    write_tables,
)
from tests.test_sending import (
    get_first_renter_number,
    get_ledger_renter_ids,
    mark_sent,
    renter,
    save_audience,
    send,
)

CONFIG = [
    {
        "campaign_id": "scored",
        "segment": "churned_renters",
        "model_version": "v",
        "score_threshold": 0.3,
    }
]


def scores(*probabilities: float) -> list[dict]:
    base_row = {"model_version": "v", "scored_at": at("04-25 04:00")}
    return [
        base_row | {"renter_id": f"r{n}", "predicted_conversion_probability": p}
        for n, p in enumerate(probabilities)
    ]


def callbacks(spark, status: str, renter_id: str):
    base_row = {
        "message_id": "m",
        "campaign_id": "spring",
        "run_date": RUN_DATE,
        "occurred_at": at("04-25 05:00"),
    }
    return table(
        spark,
        "provider_deliveries",
        [base_row | {"status": status, "renter_id": renter_id}],
    )


def test_merged_opt_outs_apply_to_unscored_scored_and_resumed_runs(
    spark, tmp_path, store, witness
):
    tables = make_eligible_renters(3) | {
        "campaign_config": CONFIG,
        "renter_send_scores": scores(0.9, 0.9, 0.9),
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    campaign.backfill_snapshots(data_dir, store, "early", RUN_DATE, RUN_DATE)
    merge_opt_outs(store, callbacks(spark, "unsubscribed", "r1"))

    campaign.run_campaign(
        data_dir, store, "spring", RUN_DATE, "run", witness.delivery()
    )
    campaign.run_scored_campaigns(data_dir, store, RUN_DATE, "run", witness.delivery())
    resumed_run = campaign.run_from_snapshots(
        store, ["early"], RUN_DATE, "run", witness.delivery()
    )
    assert witness.calls_per_renter == {"r0": 3, "r2": 3}
    assert collect_rows(resumed_run, "total_sent", "total_skipped") == [(2, 1)]


@pytest.mark.parametrize(
    ("is_stalled", "sender", "other"),
    [(False, "run-1", "run-2"), (True, "run-2", "run-1")],
)
def test_only_one_of_two_overlapping_runs_sends(
    spark, tmp_path, store, witness, is_stalled, sender, other
):
    data_dir = write_tables(tmp_path / "data", **make_eligible_renters(150))
    runs = []
    store.lease.heartbeat_seconds = 3600 if is_stalled else 0.1

    def trigger_run(run_store, run_id, **options):
        run = campaign.run_campaign(
            data_dir, run_store, "spring", RUN_DATE, run_id, witness.delivery(**options)
        )
        runs.extend(collect_rows(run, "dag_run_id", "status"))

    def trigger_overlapping_run(batches):
        for lease_file in (
            Path(store.root.path, "lease").iterdir() if is_stalled else ()
        ):
            os.utime(lease_file, (0, 0))
        trigger_run(Store(spark, store.root.path), "run-2")

    trigger_run(store, "run-1", review=trigger_overlapping_run)
    assert dict(runs) == {sender: "success", other: "withdrawn"}
    assert witness.calls_per_renter == {f"r{number}": 1 for number in range(150)}
    assert collect_rows(store.reports.read(), "dag_run_id", "total_sent") == [
        (sender, 150)
    ]
    assert collect_rows(store.outbox.read(), "kind", "dag_run_id") == [
        ("completed", sender),
        ("overlap", other),
    ]


def test_lease_serializes_jobs_with_different_work(store):
    active_jobs, active_counts = [], []

    def run_job(name):
        with Lease(store.root / "lease", heartbeat_seconds=0.05).held([name]):
            active_jobs.append(name)
            time.sleep(0.1)
            active_counts.append(len(active_jobs))
            active_jobs.remove(name)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, "abcd"))
    assert active_counts == [1, 1, 1, 1]


def test_backlog_sends_only_to_eligible_unsent_renters_and_includes_phone(
    spark, store, witness
):
    save_audience(store, 6)
    send(store, witness.delivery([503]))
    save_audience(store, 2)
    send(store, witness.delivery())
    mark_sent(store, [2], run_date=RUN_DATE + timedelta(days=1))
    merge_opt_outs(store, callbacks(spark, "complained", renter(3)))
    profiles = (
        DEFAULT_PROFILE | {"renter_id": renter(number), "sms_consent": number != 4}
        for number in range(6)
    )
    sources = (
        table(spark, "renter_profiles", profiles),
        table(spark, "suppression_list", []),
        RUN_DATE,
    )

    first_result = send_backlog(
        store, store.calls.read(), *sources, "retry", witness.delivery()
    )
    send_backlog(store, store.calls.read(), *sources, "retry", witness.delivery())
    expected = [
        "already_sent",
        "already_sent",
        "superseded",
        "suppressed",
        "unreachable",
        "send",
    ]
    assert [
        decision
        for _, decision in collect_rows(first_result.decisions, "renter_id", "decision")
    ] == expected
    assert [call["recipients"] for call in witness.calls[6:]] == [
        [{"renter_id": renter(5), "phone": DEFAULT_PROFILE["phone"]}]
    ]


def test_call_count_during_provider_outage_is_independent_of_lane_count(store, witness):
    save_audience(store, 100)
    for batches_per_lane, cumulative_calls in {100: 15, 5: 30}.items():
        options = {
            "batch_size": 1,
            "batches_per_lane": batches_per_lane,
            "senders": 1,
            "breaker": CONSECUTIVE_FAILURES_RULE,
        }
        assert send(store, witness.delivery([503], **options))[0] == (0, 100, 0)
        assert len(witness.calls) == cumulative_calls


def test_send_recovers_from_more_outages_than_max_probes(store, witness):
    cooldowns = []
    save_audience(store, 9)
    options = {
        "batch_size": 1,
        "breaker": BreakerRule(1, 1),
        "probing": Probing(max_probes=1, wait=cooldowns.append),
    }
    delivery = witness.delivery(
        lambda _, batch: [
            200 if get_first_renter_number(batch) < 3 * len(cooldowns) else 503
        ],
        **options,
    )
    assert (send(store, delivery)[0], len(cooldowns)) == ((9, 0, 0), 3)


def test_shared_breaker_counts_failures_across_senders(tmp_path):
    breakers = [
        SharedCircuitBreaker(
            CONSECUTIVE_FAILURES_RULE, TaskFolder(tmp_path.as_uri()), sender_id, 3
        )
        for sender_id in range(3)
    ]
    for timestamp, (sender_id, failed) in enumerate(
        [(0, True), (1, True), (2, False), (0, True), (1, True), (2, True)]
    ):
        assert not any(breaker.is_open for breaker in breakers)
        breakers[sender_id].record(failed, timestamp)
    assert breakers[2].is_open


def test_delivery_options_require_concurrency_or_rate_limit():
    with pytest.raises(ValueError, match="senders or calls_per_second"):
        Delivery(provider=object, senders=None)


def test_calls_are_logged_incrementally_with_batch_ids_unique_across_stores(
    spark, tmp_path, store, witness
):
    log_path = store.calls.folder.path

    def get_responses(campaign_id, batch):
        return [
            429,
            (
                200 + pq.read_table(log_path).num_rows
                if get_first_renter_number(batch)
                else 400
            ),
        ]

    other_store = Store(spark, str(tmp_path / "other"))
    for target_store in (store, other_store):
        save_audience(target_store, 300)
    _, outcomes = send(store, witness.delivery(get_responses, log_interval_seconds=0))
    send(other_store, witness.delivery())

    assert collect_values(store.calls.read().filter("attempt = 1"), "status_code") == [
        202,
        204,
        400,
    ]
    assert collect_rows(store.calls.read()) == collect_rows(extract_call_log(outcomes))
    assert collect_rows(store.send_events.read()) == collect_rows(
        calls.derive_call_events(extract_call_log(outcomes))
    )
    assert collect_rows(
        logged_totals(spark, store.root.path), "total_sent", "total_failed"
    ) == [(200, 100)]
    assert (
        calls.batch_outcomes(store.calls.read().union(other_store.calls.read())).count()
        == 6
    )


def test_no_call_or_retry_starts_at_deadline(store, witness):
    clock = FakeClock(at("04-25 07:59"))
    start = FakeClock(at("04-25 07:59")).now()

    def get_responses(campaign_id, batch):
        clock.sleep(20)
        return [
            200 if clock.now() == start + 20 else Response(429, {"Retry-After": "20"})
        ]

    save_audience(store, 300)
    delivery = witness.delivery(
        get_responses, deadline=at("04-25 08:00"), now=clock.now, sleep=clock.sleep
    )
    run = campaign.run_from_snapshots(store, ["spring"], RUN_DATE, "run", delivery)
    assert (
        collect_rows(run, "total_sent", "total_missed", "status"),
        len(witness.calls),
    ) == ([(100, 200, "partial")], 2)
    assert collect_values(store.outbox.read(), "kind") == ["deadline"]
    assert collect_values(store.reports.read(), "status") == ["partial"]
    assert calls.dropped_recipients(store.calls.read()).isEmpty()


def test_retry_with_frozen_snapshot_ignores_rescoring_and_reports_own_totals(
    tmp_path, store, witness
):
    def run_attempt(status_code, *probabilities):
        tables = make_eligible_renters(4) | {
            "campaign_config": CONFIG,
            "renter_send_scores": scores(*probabilities),
        }
        data_dir = write_tables(tmp_path / str(status_code), **tables)
        delivery = witness.delivery([status_code])
        campaign.run_scored_campaigns(
            data_dir,
            store,
            RUN_DATE,
            "run",
            delivery,
            freeze=True,
            tier=ConfidenceTier(),
        )

    run_attempt(400, 0.6, 0.59, 0.9)
    run_attempt(200, 0.1, 0.9, 0.9, 0.9)
    assert witness.calls_per_renter == {"r0": 2, "r2": 2}
    assert collect_values(store.snapshots.read(["scored"], [RUN_DATE]), "tier") == [
        "partial",
        "partial",
    ]
    assert collect_rows(
        store.reports.newest(RUN_KEY), "total_sent", "total_failed"
    ) == [(2, 0)]


def test_stale_receipts_and_callbacks_do_not_restore_cleared_ledger_rows(
    spark, store, witness
):
    save_audience(store, 200)
    mark_sent(store, [0], campaign_id="autumn")
    mark_sent(store, [1], run_date=RUN_DATE - timedelta(days=1))
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        send(
            store,
            witness.delivery(
                lambda _, batch: [
                    KeyboardInterrupt() if get_first_renter_number(batch) else 200
                ]
            ),
        )

    clear_sent(store, "spring", RUN_DATE)
    merge_accepted(store, callbacks(spark, "accepted", renter(7)))
    assert get_ledger_renter_ids(store) == [renter(0), renter(1)]
    assert [send(store, witness.delivery())[0] for _ in range(2)] == [
        (200, 0, 0),
        (0, 0, 200),
    ]


def test_receipts_are_reconciled_in_both_directions(spark, store, witness):
    save_audience(store, 2)
    send_campaigns(
        store,
        ["spring"],
        RUN_DATE,
        "run",
        witness.delivery([Response(200, response_id="a")]),
    )
    provider_messages = [
        ("spring", RUN_DATE, renter(0), response_id) for response_id in "ab"
    ]
    provider_messages = create_parameter_df(
        spark,
        provider_messages,
        "campaign_id string, run_date date, renter_id string, response_id string",
    )
    reconcile_with_provider(store, provider_messages, [RUN_DATE], "run")
    differences = collect_rows(
        store.read("receipt_differences"),
        "renter_id",
        "response_id",
        "receipts",
        "messages",
    )
    assert differences == [(renter(0), "b", 0, 1), (renter(1), "a", 1, 0)]
    assert collect_values(store.outbox.read(), "kind") == ["receipts_differ"]
