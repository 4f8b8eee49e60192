"""Jobs that build, store and validate audiences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.campaign import backfill_snapshots, validate_snapshots
from porchlight.functions.times import DAY
from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    select_audience,
    select_email_audience,
)
from porchlight.settings import DEFAULT_CAMPAIGN, DEFAULT_RUN_DATE, DEFAULT_RUN_ID
from porchlight.sources.search_counts import SearchCounts
from porchlight.sources.store import Store
from porchlight.sources.tables import read_audience_sources, read_table


def build_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    rules: AudienceRules = REACTIVATION,
    store_dir: str | None = None,
) -> DataFrame:
    """Select the SMS reactivation audience for a run date and save it as the daily snapshot.

    The campaign targets churned renters who are still searching for a home. A single profile row must have churned
    status, SMS consent, a phone, a last login over 30 days old and no active do-not-disturb. The renter must also
    have at least three searches in the 90 days before the run date, and must not be suppressed.

    Returns the stored rows, one per renter. Retries send from the snapshot, so source changes do not affect them.
    """
    audience = select_audience(*read_audience_sources(spark, data_dir), run_date, rules)
    return Store(spark, store_dir).snapshots.save(audience, campaign_id, run_date)


def email_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = "reactivation_email",
    store_dir: str | None = None,
) -> DataFrame:
    """Select and save the reactivation audience for the email channel.

    Requires email consent and a non-blank address instead of SMS consent and a phone. ``also_sms`` flags renters
    who are also in the SMS audience, so teams can avoid contacting them on both channels.
    """
    audience = select_email_audience(*read_audience_sources(spark, data_dir), run_date)
    return Store(spark, store_dir).snapshots.save(audience, campaign_id, run_date)


def audience_count(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the daily snapshot and return its row count.

    The count comes from the written files, so it matches the actual input to a send.
    """
    store = Store(spark, store_dir)
    build_audience(
        spark,
        data_dir,
        run_date=run_date,
        campaign_id=campaign_id,
        store_dir=store.root.path,
    )
    return store.snapshots.sizes([campaign_id], [run_date])


def validate_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    run_id: str = DEFAULT_RUN_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the daily snapshot and validate its size before sending.

    Bad source data can inflate an audience, and messages cannot be recalled. ``decision`` is 'fail' if the size exceeds
    twice the mean of the campaign's successful runs in a 14-day lookback, 'skip' if the audience is empty, and 'pass'
    otherwise, including when there is no history. A skip or failure writes a notification to the outbox.
    """
    store = Store(spark, store_dir)
    build_audience(
        spark,
        data_dir,
        run_date=run_date,
        campaign_id=campaign_id,
        store_dir=store.root.path,
    )
    return validate_snapshots(
        store,
        read_table(spark, data_dir, "campaign_runs"),
        [campaign_id],
        run_date,
        run_id,
    )


def backfill_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = DEFAULT_RUN_DATE - 13 * DAY,
    last_date: date = DEFAULT_RUN_DATE,
    campaign_id: str = DEFAULT_CAMPAIGN,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill snapshots for a range of run dates in one pass over the sources.

    Each snapshot matches what ``build_audience`` would select for that date from the current tables, so current
    suppressions also apply to past dates. A rerun overwrites only those dates.
    """
    return backfill_snapshots(
        data_dir, Store(spark, store_dir), campaign_id, first_date, last_date
    ).drop("campaign_id")


def incremental_search_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    start_date: date = DEFAULT_RUN_DATE - 3 * DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored 90-day search counts to the run date.

    Each step reads only the days entering and leaving the window, instead of all 90. An empty store starts with a
    full rebuild for ``start_date``. Returns every renter with a search, and whether they meet the minimum.
    """
    activity = read_table(spark, data_dir, "renter_activity")
    counts = SearchCounts(Store(spark, store_dir))
    if counts.run_date is None:
        counts.rebuild(activity, start_date)
    counts.advance(activity, run_date)
    # The update must be idempotent: a scheduler that missed the job's success will retry the last day.
    counts.advance(activity, run_date)
    return counts.read()
