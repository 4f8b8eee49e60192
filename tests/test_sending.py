"""Tests for batching, retries, the sent ledger and recovery. All phone numbers are synthetic."""

import os
import time
from collections import Counter
from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from porchlight.delivery.call_log import extract_call_log
from porchlight.delivery.dispatch import (
    read_outcomes,
    explode_recipient_outcomes,
    recover_dispatches,
)
from porchlight.delivery.journal import RECEIPTS_PER_FILE, Journal
from porchlight.delivery.options import Delivery, Probing
from porchlight.delivery.provider import Response
from porchlight.delivery.send import resend_batches, send_campaigns
from porchlight.operators import calls
from porchlight.operators.provider_health import (
    CONSECUTIVE_FAILURES_RULE,
    BreakerRule,
    breaker_trips,
    judged_batches,
)
from porchlight.sources.snapshots import MissingSnapshotError
from porchlight.sources.task_files import TaskFolder
from tests.support import RUN_DATE, collect_rows, table, collect_values


def renter(number: int) -> str:
    return f"r{number:05}"


def get_first_renter_number(batch) -> int:
    return int(batch[0]["renter_id"][1:])


def save_audience(
    store, size: int, campaign_id: str = "spring", run_date=RUN_DATE
) -> None:
    audience = store.spark.range(size).select(
        F.format_string("r%05d", "id").alias("renter_id"),
        F.format_string("+999%07d", "id").alias("phone"),
        F.col("id").alias("search_count"),
    )
    store.snapshots.save(audience, campaign_id, run_date)


def mark_sent(
    store, renter_numbers, campaign_id: str = "spring", run_date=RUN_DATE
) -> None:
    rows = (
        {"campaign_id": campaign_id, "run_date": run_date, "renter_id": renter(number)}
        for number in renter_numbers
    )
    store.ledger.record(table(store.spark, "sent_ledger", rows))


def send(store, delivery):
    result = send_campaigns(store, ["spring"], RUN_DATE, "run", delivery)
    return result.totals["spring"][:3], result.outcomes


def get_ledger_renter_ids(store) -> list[str]:
    return collect_values(store.ledger.read(), "renter_id")


def test_audience_is_sent_in_full_batches_and_recorded(store, witness):
    save_audience(store, 250)
    totals, outcomes = send(store, witness.delivery())

    assert totals == (250, 0, 0)
    assert [len(call["recipients"]) for call in witness.calls] == [100, 100, 50]
    assert witness.calls[0]["campaign_id"] == "spring"
    assert witness.calls[0]["recipients"][7] == {
        "renter_id": "r00007",
        "phone": "+9990000007",
    }
    assert get_ledger_renter_ids(store) == [renter(number) for number in range(250)]
    assert collect_rows(store.send_totals.read(), "campaign_id", "total_sent") == [
        ("spring", 250)
    ]
    assert outcomes.count() == outcomes.count() == len(witness.calls) == 3


def test_default_scope_deduplicates_by_campaign_and_run_date(store, witness):
    save_audience(store, 100)
    mark_sent(store, range(50))
    mark_sent(store, range(50, 60), campaign_id="autumn")
    mark_sent(store, range(60, 70), run_date=RUN_DATE - timedelta(days=1))
    assert send(store, witness.delivery())[0] == (50, 0, 50)
    assert set(witness.calls_per_renter) == {
        renter(number) for number in range(50, 100)
    }


def test_campaign_scope_deduplicates_across_run_dates(store, witness):
    save_audience(store, 20)
    for days_back in (1, 2):
        mark_sent(store, range(5), run_date=RUN_DATE - timedelta(days=days_back))
    assert send(store, witness.delivery(scope="campaign"))[0] == (15, 0, 5)


def test_provider_is_not_called_without_pending_renters(store, witness):
    save_audience(store, 20)
    mark_sent(store, range(20))
    totals, outcomes = send(store, witness.delivery())
    assert (totals, outcomes.count(), witness.calls) == ((0, 0, 20), 0, [])


def test_missing_snapshot_raises(store, witness):
    save_audience(store, 5, campaign_id="autumn")
    with pytest.raises(MissingSnapshotError):
        send(store, witness.delivery())


def test_retries_and_backoff_match_response_type(store, witness):
    backoff = [(1, 2), (2, 4), (4, 8), (8, 16)]
    cases = [
        ([204], "sent", []),
        ([429, 200], "sent", backoff[:1]),
        ([503, ConnectionError("reset"), 200], "sent", backoff[:2]),
        ([Response(429, {"Retry-After": "120"}), 200], "sent", [(120, 121)]),
        ([Response(429, {"Retry-After": "soon"}), 200], "sent", backoff[:1]),
        ([Response(429, {"Retry-After": "-5"}), 200], "sent", backoff[:1]),
        ([Response(503, {"Retry-After": "120"}), 200], "sent", backoff[:1]),
        (
            [SimpleNamespace(status_code=429), SimpleNamespace(status_code=200)],
            "sent",
            backoff[:1],
        ),
        *(
            ([response], "exhausted", backoff)
            for response in (429, 503, TimeoutError())
        ),
        *(([status], "rejected", []) for status in (199, 301, 400, 401, 403, 422, 600)),
    ]
    save_audience(store, len(cases))
    totals, outcomes = send(
        store,
        witness.delivery(
            lambda _, batch: cases[get_first_renter_number(batch)][0], batch_size=1
        ),
    )

    expected = [
        (renter(number), outcome, len(waits) + 1)
        for number, (_, outcome, waits) in enumerate(cases)
    ]
    assert (
        collect_rows(
            explode_recipient_outcomes(outcomes), "renter_id", "outcome", "calls"
        )
        == expected
    )
    assert witness.calls_per_renter == {
        renter_id: attempts for renter_id, _, attempts in expected
    }
    bounds = [bound for _, _, waits in cases for bound in waits]
    assert all(
        low <= wait <= high
        for wait, (low, high) in zip(witness.waits, bounds, strict=True)
    )
    assert totals == (8, 10, 0)
    assert get_ledger_renter_ids(store) == [renter(number) for number in range(8)]


def test_accepted_batch_without_receipt_counts_as_failure_and_duplicate_risk(
    store, witness
):
    class DiskFullJournal(Journal):
        def record(self, receipt):
            if receipt["batch_id"] % 3 == 2:
                raise OSError("no space left")
            super().record(receipt)

    save_audience(store, 300)
    totals, outcomes = send(store, witness.delivery(journal=DiskFullJournal))

    assert totals == (200, 100, 0)
    assert len(get_ledger_renter_ids(store)) == 200
    assert collect_rows(
        calls.duplicate_risk_batches(extract_call_log(outcomes)),
        "unrecorded",
        "messages_at_risk",
    ) == [(True, 100)]
    errors = calls.derive_call_events(extract_call_log(outcomes)).filter(
        "level = 'error'"
    )
    assert collect_rows(errors, "event", "error") == [
        ("persist_failed", "OSError: no space left")
    ]


def test_elapsed_time_and_latency_use_injected_clock(store, witness):
    save_audience(store, 5)
    ticks = [0.0]

    def clock():
        ticks[0] += 1.5
        return ticks[0]

    result = send_campaigns(
        store, ["spring"], RUN_DATE, "run", witness.delivery(clock=clock)
    )
    assert result.totals["spring"].elapsed_seconds == 1.5
    assert collect_values(extract_call_log(result.outcomes), "latency_ms") == [1500.0]


def test_provider_receives_payload_columns_and_idempotency_keys(store, witness):
    for run_date in (RUN_DATE, RUN_DATE, RUN_DATE + timedelta(days=1)):
        save_audience(store, 1, run_date=run_date)
        delivery = witness.delivery(
            [400], payload=("search_count",), idempotency_keys=True
        )
        send_campaigns(store, ["spring"], run_date, "run", delivery)

    first_payload, rerun_payload, next_day_payload = (
        call["recipients"][0] for call in witness.calls
    )
    assert list(first_payload) == ["renter_id", "search_count", "idempotency_key"]
    assert (
        first_payload == rerun_payload
        and first_payload["idempotency_key"] != next_day_payload["idempotency_key"]
    )


def test_multiple_lanes_send_each_message_once_in_nearly_full_batches(store, witness):
    save_audience(store, 2000)
    save_audience(store, 30, campaign_id="autumn")
    result = send_campaigns(
        store,
        ["spring", "autumn"],
        RUN_DATE,
        "run",
        witness.delivery(batches_per_lane=4),
    )

    assert {
        campaign_id: totals.total_sent for campaign_id, totals in result.totals.items()
    } == {"spring": 2000, "autumn": 30}
    assert Counter(witness.calls_per_renter.values()) == {2: 30, 1: 1970}
    assert result.outcomes.select("campaign_id", "lane").distinct().count() == 6
    assert (
        len(set(collect_values(result.outcomes, "batch_id")))
        == len(witness.calls)
        <= 20 + 6
    )
    assert max(len(call["recipients"]) for call in witness.calls) == 100


def test_task_retry_resends_only_in_flight_batch(store, witness):
    in_flight_number = RECEIPTS_PER_FILE + 6

    def get_responses(campaign_id, batch):
        if (
            get_first_renter_number(batch) == in_flight_number
            and TaskContext.get().attemptNumber() == 0
        ):
            os._exit(1)
        return [400 if get_first_renter_number(batch) == 3 else 200]

    save_audience(store, 150)
    totals, outcomes = send(store, witness.delivery(get_responses, batch_size=1))

    assert totals == (149, 1, 0)
    assert [
        renter_id
        for renter_id, call_count in witness.calls_per_renter.items()
        if call_count > 1
    ] == [renter(in_flight_number)]
    assert extract_call_log(outcomes).count() == 150


def test_stale_task_attempts_are_fenced_after_takeover(tmp_path):
    folder = TaskFolder(tmp_path.as_uri())
    stale_journal = Journal(folder, sender=0, task_id=7)
    assert stale_journal.advance(batch_id=1) is None
    stale_journal.record({"batch_id": 1, "outcome": "sent"})

    current_journal = Journal(folder, sender=0, task_id=12)
    delayed_journal = Journal(folder, sender=0, task_id=9)
    assert current_journal.advance(batch_id=1) == {"batch_id": 1, "outcome": "sent"}
    for journal in (stale_journal, delayed_journal):
        with pytest.raises(RuntimeError, match="taken over"):
            journal.advance(batch_id=2)


def test_killed_job_resumes_from_receipts(store, witness):
    save_audience(store, 500)
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        send(
            store,
            witness.delivery(
                lambda _, batch: [
                    (
                        KeyboardInterrupt()
                        if get_first_renter_number(batch) == 300
                        else 200
                    )
                ]
            ),
        )
    assert get_ledger_renter_ids(store) == []

    assert send(store, witness.delivery())[0] == (200, 0, 300)
    assert get_ledger_renter_ids(store) == [renter(number) for number in range(500)]
    assert all(
        witness.calls_per_renter[renter(number)] == 1
        for number in [*range(300), *range(400, 500)]
    )
    assert len(set(collect_values(read_outcomes(store), "batch_id"))) == 5
    assert collect_rows(store.reports.read(), "total_sent", "status") == [
        (300, "failed")
    ]


def test_recovery_skips_failed_dispatches_without_receipts(store, witness):
    save_audience(store, 5)
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        send(store, witness.delivery([KeyboardInterrupt()]))
    (store.dispatches.draft().folder / "batches").create()
    recover_dispatches(store)
    recover_dispatches(store)
    assert read_outcomes(store).count() == 0
    assert send(store, witness.delivery())[0] == (5, 0, 0)


def test_live_send_rejects_speculative_execution(store, witness, monkeypatch):
    save_audience(store, 5)
    monkeypatch.setattr(
        store.spark.sparkContext, "getConf", lambda: {"spark.speculation": "true"}
    )
    with pytest.raises(RuntimeError, match="speculation"):
        send(store, Delivery(witness.delivery().provider))
    assert witness.calls == []


def test_lanes_are_distributed_evenly_across_senders(store, witness):
    save_audience(store, 800)
    delivery = witness.delivery(
        lambda *_: [200 + TaskContext.get().partitionId()],
        batches_per_lane=1,
        senders=4,
    )
    lanes = (
        extract_call_log(send(store, delivery)[1])
        .select("lane", "status_code")
        .distinct()
    )
    assert collect_values(lanes, "status_code") == [
        200,
        200,
        201,
        201,
        202,
        202,
        203,
        203,
    ]


def test_client_initialization_error_fails_job_instead_of_batches(store):
    def failing_client_factory():
        raise PermissionError("no credentials")

    save_audience(store, 5)
    with pytest.raises(Exception, match="no credentials"):
        send(store, Delivery(provider=failing_client_factory))


@pytest.mark.parametrize(
    ("rule", "answers", "last_tried"),
    [
        (CONSECUTIVE_FAILURES_RULE, "..xx.xxx..xx", 7),
        (BreakerRule(failures=2, window=5), "xx..........", 4),
    ],
)
def test_breaker_trips_on_same_batch_as_audit(
    store, witness, rule, answers, last_tried
):
    save_audience(store, len(answers))
    delivery = witness.delivery(
        lambda _, batch: [
            400 if answers[get_first_renter_number(batch)] == "x" else 200
        ],
        batch_size=1,
        breaker=rule,
    )
    result = send_campaigns(store, ["spring"], RUN_DATE, "run", delivery)

    sent_count = answers[: last_tried + 1].count(".")
    assert len(witness.calls) == last_tried + 1
    assert (
        result.totals["spring"][:3] == (sent_count, len(answers) - sent_count, 0)
        and result.totals["spring"].breaker_open
    )
    assert len(get_ledger_renter_ids(store)) == sent_count
    audited_trips = breaker_trips(
        judged_batches(extract_call_log(result.outcomes)), {"rule": rule}
    )
    assert collect_values(audited_trips, "batch_id") == collect_values(
        result.outcomes.filter("opened_breaker"), "batch_id"
    )


def test_shared_breaker_pauses_all_senders_and_resumes_after_successful_probe(
    store, witness
):
    cooldowns = []
    save_audience(store, 400)
    delivery = witness.delivery(
        lambda _, batch: [503 if len(cooldowns) < 2 else 200],
        batch_size=2,
        batches_per_lane=10,
        senders=4,
        breaker=CONSECUTIVE_FAILURES_RULE,
        probing=Probing(wait=cooldowns.append),
    )
    result = send_campaigns(store, ["spring"], RUN_DATE, "run", delivery)

    assert cooldowns == [60, 60]
    assert (
        result.totals["spring"][:3] == (400, 0, 0)
        and not result.totals["spring"].breaker_open
    )
    assert 3 + 1 <= result.outcomes.filter("outcome = 'exhausted'").count() <= 4 * 3 + 1
    assert collect_values(
        explode_recipient_outcomes(result.outcomes).filter("outcome = 'sent'"),
        "renter_id",
    ) == get_ledger_renter_ids(store)


def test_shared_breaker_stays_open_after_max_probes(store, witness):
    save_audience(store, 10)
    probing = Probing(max_probes=2, wait=lambda seconds: None)
    delivery = witness.delivery(
        [503], batch_size=1, breaker=CONSECUTIVE_FAILURES_RULE, probing=probing
    )
    totals = send_campaigns(store, ["spring"], RUN_DATE, "run", delivery).totals[
        "spring"
    ]
    assert totals[:3] == (0, 10, 0) and totals.breaker_open
    assert len(witness.calls) == (3 + 2) * 5


def test_probes_skip_persistently_failing_batch(store, witness):
    save_audience(store, 4)
    options = {
        "batch_size": 1,
        "breaker": BreakerRule(1, 1),
        "probing": Probing(max_probes=2, wait=lambda _: None),
    }
    delivery = witness.delivery(
        lambda _, batch: [503 if get_first_renter_number(batch) == 0 else 200],
        **options,
    )
    send(store, delivery)
    assert get_ledger_renter_ids(store) == [renter(number) for number in range(1, 4)]


def test_rate_limit_applies_across_all_senders(store, witness):
    save_audience(store, 60)
    send(
        store,
        witness.delivery(
            batch_size=1,
            batches_per_lane=3,
            senders=4,
            calls_per_second=25,
            sleep=time.sleep,
        ),
    )
    call_times = witness.call_times
    assert len(call_times) == 60
    assert (
        max(
            sum(start <= timestamp < start + 1 for timestamp in call_times)
            for start in call_times
        )
        <= 25 + 4
    )


def test_resending_dropped_batches_from_call_log_is_idempotent(store, witness):
    save_audience(store, 300)
    _, outcomes = send(
        store,
        witness.delivery(
            lambda _, batch: [200 if get_first_renter_number(batch) == 0 else 400]
        ),
    )
    dropped_batches = calls.batches_to_resend(extract_call_log(outcomes))

    assert collect_values(
        resend_batches(store, dropped_batches, "retry", witness.delivery()), "outcome"
    ) == ["sent", "sent"]
    assert (
        resend_batches(store, dropped_batches, "retry", witness.delivery()).count() == 0
    )
    assert len(witness.calls) == 3 + 2
    assert len(get_ledger_renter_ids(store)) == 300


@pytest.mark.parametrize(
    ("rule", "batches_per_wave"),
    [(CONSECUTIVE_FAILURES_RULE, 4), (BreakerRule(failures=3, window=5), 2)],
)
def test_breaker_state_persists_across_waves(store, witness, rule, batches_per_wave):
    lane_patterns = [
        "...xxx......",
        ".xxx....",
        "xxx.......",
        "..xx.xx.x",
        "x..",
        "......xxx..",
    ]
    responses = {
        100 * position + lane: response
        for lane, pattern in enumerate(lane_patterns)
        for position, response in enumerate(pattern)
    }
    base_row = {"campaign_id": "spring", "run_date": RUN_DATE, "attempt": 4}
    attempt_rows = (
        base_row
        | {
            "lane": batch_id % 100,
            "batch_id": batch_id,
            "renter_ids": [renter(batch_id)],
        }
        for batch_id in responses
    )
    delivery = witness.delivery(
        lambda _, batch: [400 if responses[batch.batch_id] == "x" else 200],
        breaker=rule,
        batches_per_wave=batches_per_wave,
    )
    batches = calls.batches_to_resend(table(store.spark, "send_attempts", attempt_rows))
    outcomes = resend_batches(store, batches, "retry", delivery)

    expected = []
    for lane, pattern in enumerate(lane_patterns):
        is_open = False
        for position, response in enumerate(pattern):
            recent_responses = pattern[: position + 1][-rule.window :]
            opened_breaker = (
                not is_open
                and len(recent_responses) == rule.window
                and recent_responses.count("x") >= rule.failures
            )
            outcome = (
                "not_attempted"
                if is_open
                else "rejected" if response == "x" else "sent"
            )
            expected.append((100 * position + lane, outcome, opened_breaker))
            is_open |= opened_breaker
    columns = ("batch_id", "outcome", "opened_breaker")
    assert (
        collect_rows(outcomes, *columns)
        == collect_rows(read_outcomes(store), *columns)
        == sorted(expected)
    )
    assert witness.calls_per_renter == {
        renter(row[0]): 1 for row in expected if row[1] != "not_attempted"
    }
    assert get_ledger_renter_ids(store) == sorted(
        renter(row[0]) for row in expected if row[1] == "sent"
    )
    attempted_batches = read_outcomes(store).filter("outcome != 'not_attempted'")
    batches_per_task = attempted_batches.groupBy("lane", "_metadata.file_path").count()
    assert max(collect_values(batches_per_task, "count")) == max(
        batches_per_wave, rule.window
    )


def test_resend_that_trips_breaker_is_reported_as_failed(store, witness):
    attempt_rows = (
        {
            "campaign_id": campaign_id,
            "run_date": RUN_DATE,
            "lane": 0,
            "batch_id": batch_id,
            "attempt": 4,
            "renter_ids": ["r"],
        }
        for campaign_id, batch_id in zip(["down"] * 5 + ["up"] * 2, count())
    )
    delivery = witness.delivery(
        lambda campaign_id, batch: [
            503 if campaign_id == "down" and batch.batch_id else 200
        ],
        breaker=CONSECUTIVE_FAILURES_RULE,
        senders=1,
    )
    batches = calls.batches_to_resend(table(store.spark, "send_attempts", attempt_rows))
    outcomes = resend_batches(store, batches, "retry", delivery)

    expected = [
        "sent",
        "exhausted",
        "exhausted",
        "exhausted",
        "not_attempted",
        "sent",
        "sent",
    ]
    assert collect_rows(outcomes, "batch_id", "outcome") == list(enumerate(expected))
    assert collect_rows(
        store.reports.read(), "campaign_id", "total_sent", "total_failed", "status"
    ) == [("down", 1, 4, "failed")]
    assert collect_rows(store.outbox.read(), "campaign_id", "kind") == [
        ("down", "breaker_open")
    ]
    assert collect_values(store.ledger.read(), "campaign_id") == ["down", "up"]
