"""End-to-end tests for the daily run and its validation gate. Renters and contact data are synthetic."""

from datetime import date, timedelta

import pytest

from porchlight import campaign
from porchlight.operators.gate import gate_decisions
from porchlight.operators.provider_health import CONSECUTIVE_FAILURES_RULE
from porchlight.operators.reports import to_reports
from porchlight.sources.snapshots import MissingSnapshotError
from porchlight.sources.tables import create_parameter_df
from tests.support import (
    RUN_DATE,
    at,
    make_eligible_renters,
    report,
    collect_rows,
    table,
    collect_values,
    write_tables,
)

TOTALS_COLUMNS = (
    "audience_count",
    "total_sent",
    "total_failed",
    "total_skipped",
    "status",
)


def run(tmp_path, store, delivery, renter_count: int, run_id: str = "run-1"):
    data_dir = write_tables(
        tmp_path / f"data-{renter_count}", **make_eligible_renters(renter_count)
    )
    (row,) = collect_rows(
        campaign.run_campaign(data_dir, store, "spring", RUN_DATE, run_id, delivery),
        *TOTALS_COLUMNS,
    )
    return row


def test_validation_gate_edge_cases(spark):
    cases = {
        "empty": (0, [report(100)], "skip"),
        "no history": (10**6, [], "pass"),
        "zero average": (10**6, [report(0)], "pass"),
        "tiny": (1, [report(100)], "pass"),
        "exactly twice": (200, [report(100)], "pass"),
        "just over": (201, [report(100)], "fail"),
        "oldest day": (201, [report(100, run_date=date(2024, 4, 11))], "fail"),
        "later day": (201, [report(100, run_date=date(2024, 4, 26))], "fail"),
        "too old": (201, [report(100, run_date=date(2024, 4, 10))], "pass"),
        "failed history": (201, [report(100, status="failed")], "pass"),
        "repeats count": (201, [report(50), report(50), report(200)], "fail"),
    }
    audience_sizes = create_parameter_df(
        spark,
        ((name, RUN_DATE, size) for name, (size, _, _) in cases.items()),
        "campaign_id string, run_date date, audience_count bigint",
    )
    history = (
        row | {"campaign_id": name}
        for name, (_, rows, _) in cases.items()
        for row in rows
    )
    decisions = gate_decisions(
        audience_sizes, table(spark, "campaign_runs", history), RUN_DATE
    )
    assert dict(collect_rows(decisions, "campaign_id", "decision")) == {
        name: case[2] for name, case in cases.items()
    }


def test_reports_once_per_run_id_and_warns_on_duplicate_trigger(
    tmp_path, store, witness
):
    assert run(tmp_path, store, witness.delivery(), 120) == (120, 120, 0, 0, "success")
    assert collect_values(store.outbox.read(), "message") == [
        ":white_check_mark: `spring` completed for 2024-04-25\nAudience: 120 | Sent: 120 | Failed: 0 | Skipped: 0"
    ]

    for _ in range(2):
        assert run(tmp_path, store, witness.delivery(), 120, "run-2") == (
            120,
            0,
            0,
            120,
            "success",
        )
    assert len(witness.calls) == 2
    assert collect_rows(store.reports.read(), "dag_run_id", "total_sent") == [
        ("run-1", 120),
        ("run-2", 0),
    ]
    assert collect_values(
        store.outbox.read().filter("dag_run_id = 'run-2'"), "kind"
    ) == ["already_sent", "completed"]


def test_empty_audience_skips_run_instead_of_using_stale_snapshot(
    tmp_path, store, witness
):
    assert run(tmp_path, store, witness.delivery([400]), 5) == (5, 0, 5, 0, "success")
    assert run(tmp_path, store, witness.delivery(), 0, "run-2") == (
        0,
        0,
        0,
        0,
        "skipped",
    )
    assert len(witness.calls) == store.reports.read().count() == 1
    assert collect_values(store.outbox.read().filter("kind = 'empty'"), "message") == [
        ":information_source: `spring` skipped for 2024-04-25: no eligible audience."
    ]


def test_oversized_audience_fails_before_calling_provider(tmp_path, store, witness):
    store.reports.append(table(store.spark, "campaign_runs", [report(2), report(3)]))
    assert run(tmp_path, store, witness.delivery(), 6) == (6, 0, 0, 0, "failed")
    assert (witness.calls, store.reports.read().count()) == ([], 2)
    assert collect_values(store.outbox.read(), "message") == [
        ":x: `spring` validation failed: audience 6 exceeds 2× historical avg (2) for 2024-04-25"
    ]


def test_open_circuit_breaker_fails_run_and_resume_completes_it(
    tmp_path, store, witness
):
    failing_delivery = witness.delivery(
        lambda _, batch: [200 if batch[0]["renter_id"] < "r2" else 503],
        batch_size=1,
        breaker=CONSECUTIVE_FAILURES_RULE,
    )
    assert run(tmp_path, store, failing_delivery, 9) == (9, 2, 7, 0, "failed")
    assert collect_values(store.outbox.read(), "kind") == ["breaker_open"]

    resumed_run = campaign.run_from_snapshots(
        store, ["spring"], RUN_DATE, "run-1", witness.delivery()
    )
    assert collect_rows(resumed_run, *TOTALS_COLUMNS) == [(9, 7, 0, 2, "success")]
    assert collect_values(store.reports.read(), "status") == ["failed", "success"]


def test_configured_campaigns_fall_back_independently(tmp_path, store, witness):
    settings = {
        "scored": ("ready", "fail"),
        "oversized": ("ready", "fail"),
        "unfiltered": ("late", "send_unfiltered"),
        "skipping": ("late", None),
        "failing": ("late", "fail"),
    }
    base_config = {"segment": "churned_renters", "score_threshold": 0.5}
    scores = [
        ("r0", "ready", "06:00"),
        ("r1", "ready", "00:00"),
        ("r2", "ready", "05:00"),
    ]
    scores += [("r3", "ready", "06:00:01"), ("r0", "late", "06:00:01")]
    data_dir = write_tables(
        tmp_path / "data",
        **make_eligible_renters(5),
        campaign_config=[
            {
                "campaign_id": name,
                "model_version": model,
                "timeout_action": action,
                **base_config,
            }
            for name, (model, action) in settings.items()
        ],
        renter_send_scores=[
            {
                "renter_id": r,
                "model_version": m,
                "scored_at": at(f"04-25 {t}"),
                "predicted_conversion_probability": 0.5,
            }
            for r, m, t in scores
        ],
    )
    store.reports.append(
        table(store.spark, "campaign_runs", [report(1, campaign_id="oversized")])
    )
    runs = campaign.run_scored_campaigns(
        data_dir, store, RUN_DATE, "run-1", witness.delivery()
    )

    assert collect_rows(
        runs, "campaign_id", "mode", "audience_count", "total_sent", "status"
    ) == [
        ("failing", "fail", 0, 0, "failed"),
        ("oversized", "scored", 3, 0, "failed"),
        ("scored", "scored", 3, 3, "success"),
        ("skipping", "skip", 0, 0, "skipped"),
        ("unfiltered", "send_unfiltered", 5, 5, "success"),
    ]
    assert collect_rows(store.outbox.read(), "campaign_id", "kind") == [
        ("failing", "scores_fail"),
        ("failing", "scores_late"),
        ("oversized", "anomaly"),
        ("scored", "completed"),
        ("skipping", "scores_late"),
        ("skipping", "scores_skip"),
        ("unfiltered", "completed"),
        ("unfiltered", "scores_late"),
    ]
    assert collect_values(
        store.reports.read().filter("dag_run_id = 'run-1'"), "campaign_id"
    ) == ["scored", "unfiltered"]
    with pytest.raises(MissingSnapshotError):
        store.snapshots.read(["skipping"], [RUN_DATE])


def test_overlapping_multi_pass_backfill_creates_no_duplicates(tmp_path, store):
    data_dir = write_tables(tmp_path / "data", **make_eligible_renters(2))
    start_date = RUN_DATE - timedelta(days=campaign.BACKFILL_DAYS_PER_PASS + 1)
    campaign.backfill_snapshots(
        data_dir, store, "spring", RUN_DATE - timedelta(days=5), RUN_DATE
    )
    snapshots = campaign.backfill_snapshots(
        data_dir, store, "spring", start_date, RUN_DATE
    )
    assert collect_rows(snapshots, "run_date", "renter_id") == [
        (date(2024, 4, day), renter_id)
        for day in range(2, 26)
        for renter_id in ("r0", "r1")
    ]


def test_missing_report_fields_get_defaults(spark):
    schema = "campaign_id string, run_date date, audience_count int, total_sent int"
    runs = create_parameter_df(spark, [("spring", RUN_DATE, 7, None)], schema)
    assert collect_rows(to_reports(runs)) == [
        ("spring", RUN_DATE, 7, 0, 0, 0, 0.0, "", "success")
    ]
