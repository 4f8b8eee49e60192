"""Dry runs of the send step and of end-to-end campaign runs using current data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight import campaign
from porchlight.delivery.options import build_dry_run_options
from porchlight.delivery.send import send_campaigns
from porchlight.functions.times import DAY
from porchlight.plans.rehearsals.sandbox import copy_history, prepare_send
from porchlight.settings import DEFAULT_CAMPAIGN, DEFAULT_RUN_DATE, DEFAULT_RUN_ID
from porchlight.sources.schemas import RUN_KEY, RUN_TOTALS
from porchlight.sources.store import Store


def rehearse_send(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Dry-run only the send step and return its duration and its sent, failed and skipped recipient counts."""
    store = Store(spark)
    prepare_send(store, data_dir, [campaign_id], run_date)
    send_campaigns(
        store, [campaign_id], run_date, DEFAULT_RUN_ID, build_dry_run_options()
    )
    return store.send_totals.read()


def rehearse_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Dry-run the daily pipeline: build the snapshot, apply the size gate, send and report.

    Uses copies of the ledger and reports, and a provider that throttles every batch once. Returns the run report and
    the final row counts of both copies. For production runs, use ``porchlight.campaign.run_campaign``.
    """
    store = copy_history(Store(spark), data_dir)
    run = campaign.run_campaign(
        data_dir,
        store,
        campaign_id,
        run_date,
        run_id,
        build_dry_run_options([429, 200]),
    )
    tables = {"ledger_rows": store.ledger, "report_rows": store.reports}
    row_counts = {
        name: F.lit(table.read().count()).cast("bigint")
        for name, table in tables.items()
    }
    return run.select(*RUN_KEY, *RUN_TOTALS, "elapsed_seconds", "status").withColumns(
        row_counts
    )


def rehearse_campaign_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = DEFAULT_RUN_DATE - 6 * DAY,
    last_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Dry-run the first days of a campaign that messages each renter at most once.

    Starts with no history. Each day's gate uses the earlier reports and each send skips renters already messaged, so
    the result shows how quickly a new campaign exhausts its audience.
    """
    delivery = build_dry_run_options(scope="campaign")
    runs = campaign.run_campaign_date_range(
        data_dir, Store(spark), campaign_id, first_date, last_date, delivery
    )
    return runs.select(
        "run_date",
        "audience_count",
        "historical_avg",
        "total_sent",
        "total_skipped",
        "status",
    )


def rehearse_scored_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Dry-run all campaigns in ``campaign_config`` together for one date.

    Only scores received by 06:00 are used; a campaign without any follows its ``timeout_action``. Campaigns are gated
    independently, so one failure does not block the others. Returns one row per campaign.
    """
    store = copy_history(Store(spark), data_dir)
    return campaign.run_scored_campaigns(
        data_dir, store, run_date, run_id, build_dry_run_options()
    ).drop("total_failed")
