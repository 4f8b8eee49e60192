"""Tests for the invariants of sending jobs whose row-level output is nondeterministic."""

import hashlib
from collections import Counter

from porchlight.plans.rehearsals import drills, dry_runs, safeguards
from porchlight.plans.sending.preparation import assign_batches
from porchlight.plans.sql import load_statement
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    collect_rows,
    run_sql,
    read_stored_rows,
)


def sent_before(data_dir: str) -> dict[str, bool]:
    return dict(
        row.values()
        for row in run_sql(
            load_statement("audience_with_history"), data_dir
        ).to_pylist()
    )


def test_batches_contain_each_pending_renter_once_and_are_nearly_full(spark, data_dir):
    assignments = assign_batches(spark, data_dir)
    pending_sql = f"FROM ({load_statement('exclude_already_sent')}) WHERE scope = 'run_date' AND action = 'pending'"
    assert_matches_sql(
        assignments.select("renter_id", "phone"),
        f"SELECT renter_id, phone {pending_sql}",
        data_dir,
    )
    rows = collect_rows(assignments, "batch_id", "batch_size")
    batch_sizes = Counter(batch_id for batch_id, _ in rows)
    assert all(size == batch_sizes[batch_id] <= 100 for batch_id, size in rows)
    assert len(batch_sizes) <= 1 + len(rows) / 99


def test_dry_run_send_totals_match_audience(spark, data_dir):
    sent_before_counts = Counter(sent_before(data_dir).values())
    (totals,) = dry_runs.rehearse_send(spark, data_dir).collect()
    assert (totals.total_sent, totals.total_failed, totals.total_skipped) == (
        sent_before_counts[False],
        0,
        sent_before_counts[True],
    )
    assert totals.elapsed_seconds > 0


def test_dry_run_campaign_sends_to_pending_renters_and_writes_report(spark, data_dir):
    history = sent_before(data_dir)
    (validation,) = run_sql(load_statement("validate_audience"), data_dir).to_pylist()
    (run,) = dry_runs.rehearse_campaign(spark, data_dir).collect()

    passed = validation["decision"] == "pass"
    assert (
        run.status
        == {"pass": "success", "skip": "skipped", "fail": "failed"}[
            validation["decision"]
        ]
    )
    assert (run.audience_count, run.total_failed) == (
        len(history),
        0,
    ) and run.elapsed_seconds >= 0
    assert run.total_skipped == passed * sum(history.values())
    assert run.total_sent == passed * len(history) - run.total_skipped
    assert (
        run.ledger_rows
        == len(read_stored_rows(data_dir, "sent_ledger")) + run.total_sent
    )
    assert run.report_rows == len(read_stored_rows(data_dir, "campaign_runs")) + passed


def test_crashed_send_resumes_without_duplicate_messages(spark, data_dir):
    history = sent_before(data_dir)
    rows = drills.drill_crash_and_resume(spark, data_dir).collect()
    assert {row.renter_id: row.sent_before for row in rows} == history and len(
        rows
    ) == len(history)
    assert all(
        row.ledger_rows == 1 and row.messages == (not row.sent_before) for row in rows
    )
    assert all((row.try_number == 0) == row.sent_before for row in rows)
    if list(history.values()).count(False) > 100:
        assert {1, 2} <= {row.try_number for row in rows}


def test_resent_batches_follow_retry_policy(spark, data_dir):
    resent_df = drills.drill_resend(spark, data_dir)
    assert_matches_sql(
        resent_df.drop("wait_seconds"),
        load_statement("drill_resend_outcomes"),
        data_dir,
    )
    bounds = [(0, 0), (2, 3), (0, 0), (15, 30), (1, 2)]
    waits = collect_rows(resent_df, "batch_id", "wait_seconds")
    assert all(
        bounds[batch_id % 5][0] <= wait <= bounds[batch_id % 5][1]
        for batch_id, wait in waits
    )
    assert waits == collect_rows(resent_df, "batch_id", "wait_seconds")


def test_closed_shared_breaker_allows_one_call_per_pending_renter(spark, data_dir):
    outcomes = drills.drill_shared_breaker(spark, data_dir, outage_seconds=0)
    expected_outcomes = {True: ("skipped", 0, 0), False: ("sent", 1, 1)}
    assert collect_rows(outcomes) == sorted(
        (renter_id, *expected_outcomes[was_sent])
        for renter_id, was_sent in sent_before(data_dir).items()
    )


def test_send_with_shared_breaker_recovers_from_outage(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    outcomes = drills.drill_shared_breaker(spark, data_dir)
    expected = {
        renter_id: "skipped" if was_sent else "sent"
        for renter_id, was_sent in sent_before(data_dir).items()
    }
    assert collect_rows(outcomes, "renter_id", "outcome") == sorted(expected.items())


def get_pending_renter_ids(data_dir: str, campaign_id: str) -> set[str]:
    ledger = read_stored_rows(data_dir, "sent_ledger")
    sent_ids = {
        row["renter_id"]
        for row in ledger
        if (row["campaign_id"], row["run_date"]) == (campaign_id, RUN_DATE)
    }
    return sent_before(data_dir).keys() - sent_ids


def test_monitor_counts_each_call_once(spark, data_dir):
    events_per_batch = {
        "reactivation_sms": {
            "batch_attempt": 3,
            "rate_limited": 1,
            "transient_error": 1,
            "batch_exception": 1,
        },
        "price_drop_sms": {
            "batch_attempt": 5,
            "transient_error": 5,
            "batch_retries_exhausted": 1,
            "batch_dropped": 1,
        },
        "saved_search_sms": {
            "batch_attempt": 1,
            "batch_permanent_failure": 1,
            "batch_dropped": 1,
        },
    }
    expected = Counter()
    for campaign_id, events in events_per_batch.items():
        pending_count = len(get_pending_renter_ids(data_dir, campaign_id))
        expected += Counter(
            {
                (name, event): n * pending_count
                for event, n in events.items()
                for name in (campaign_id, None)
            }
        )
    rows = safeguards.rehearse_monitored_sends(spark, data_dir).collect()
    assert {
        (row.campaign_id, row.event): row.recipients for row in rows
    } == expected and len(rows) == len(expected)
    assert all(
        row.events == row.batches * events_per_batch[row.campaign_id][row.event]
        for row in rows
        if row.campaign_id
    )
    assert sum(row.batches if row.campaign_id else -row.batches for row in rows) == 0


def test_deadline_preserves_progress_and_blocks_late_calls(spark, data_dir):
    rows = safeguards.drill_deadline(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        pending_count = len(get_pending_renter_ids(data_dir, row.campaign_id))
        assert (
            row.total_sent + row.total_missed
            == row.audience_count - row.total_skipped
            == pending_count
        )
        assert (row.ledger_added, row.late_calls) == (row.total_sent, 0)
        deadline_statuses = {
            "price_drop_sms": pending_count > 0 and "missed",
            "reactivation_sms": pending_count > 100 and "partial",
        }
        assert row.status == (deadline_statuses.get(row.campaign_id) or "success")


def test_lost_responses_duplicate_only_messages_without_idempotency_key(
    spark, data_dir
):
    result = safeguards.drill_lost_replies(spark, data_dir)
    expected = [
        ("price_drop_sms", renter_id, None, 2, 1)
        for renter_id in get_pending_renter_ids(data_dir, "price_drop_sms")
    ]
    for renter_id in get_pending_renter_ids(data_dir, "reactivation_sms"):
        idempotency_key = hashlib.sha256(
            f"reactivation_sms\x1f{renter_id}\x1f{RUN_DATE}".encode()
        ).hexdigest()
        expected.append(("reactivation_sms", renter_id, idempotency_key, 1, 1))
    assert collect_rows(
        result, "campaign_id", "renter_id", "idempotency_key", "messages", "matched"
    ) == sorted(expected)
    response_rows = collect_rows(
        result, "messages", "response_id", "unmatched_response_id"
    )
    assert all(
        response_id
        and response_id != unmatched_id
        and bool(unmatched_id) == (messages == 2)
        for messages, response_id, unmatched_id in response_rows
    )
