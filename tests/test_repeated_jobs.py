"""Tests that write jobs persist their auxiliary tables and are idempotent when rerun on the same store."""

import pytest
from porchlight.plans.ingest.tables import merge_provider_suppressions
from porchlight.plans.monitoring.runs import append_run_report
from porchlight.plans.scoring.targeting import multi_model_targeting, score_fallback
from porchlight.plans.sending.call_log import send_event_log
from porchlight.sources.schemas import TABLE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.support import RUN_DATE, collect_rows, collect_values, write_tables

EDGE_CASE_TABLES = generate_edge_case_tables(seed=4)


@pytest.fixture
def run(spark, tmp_path, store):
    data_dir = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    return lambda job: job(spark, data_dir, store_dir=store.root.path)


def test_missing_reports_are_appended_once_with_one_notification_each(run, store):
    appended_count = run(append_run_report).count()
    assert appended_count > 0 and run(append_run_report).isEmpty()
    assert (
        store.reports.read().count()
        == len(EDGE_CASE_TABLES["campaign_runs"]) + appended_count
    )
    assert collect_values(store.outbox.read(), "kind") == ["completed"] * appended_count


def test_suppressions_are_merged_once_and_null_renter_ids_are_quarantined(run, store):
    inserted_count = run(merge_provider_suppressions).count()
    assert inserted_count > 0 and run(merge_provider_suppressions).isEmpty()
    suppression_table = store.appendable(
        "suppression_list", TABLE_SCHEMAS["suppression_list"]
    )
    assert (
        suppression_table.read().count()
        == len(EDGE_CASE_TABLES["suppression_list"]) + inserted_count
    )
    assert set(
        collect_values(store.read("quarantine/suppressing_callbacks"), "renter_id")
    ) == {None}


def test_events_are_logged_once(run):
    assert collect_rows(run(send_event_log), "batch_id", "event") == collect_rows(
        run(send_event_log), "batch_id", "event"
    )


def test_each_score_timeout_creates_one_notification(run, store):
    run(score_fallback)
    timeouts = run(score_fallback).filter("NOT ml_filtered")
    assert collect_rows(store.outbox.read(), "campaign_id", "run_date") == collect_rows(
        timeouts, "campaign_id", "run_date"
    )
    expected = ":warning: `saved_search_sms` ML scores not ready after 4 retries for 2024-04-25 (unknown)."
    assert f"{expected} Action: `fail`." in collect_values(
        store.outbox.read(), "message"
    )


def test_snapshot_is_saved_for_every_configured_campaign_even_if_empty(run, store):
    targeted_count = run(multi_model_targeting).count()
    snapshot_sizes = store.snapshots.sizes(
        [row["campaign_id"] for row in EDGE_CASE_TABLES["campaign_config"]], [RUN_DATE]
    )
    audience_counts = dict(
        collect_rows(snapshot_sizes, "campaign_id", "audience_count")
    )
    assert (
        audience_counts["nobody"] == 0
        and sum(audience_counts.values()) == targeted_count > 0
    )
