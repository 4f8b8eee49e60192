"""Audience analysis jobs: size, daily changes and data quality checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.times import DAY
from porchlight.operators import audience_analysis, audience_history
from porchlight.operators.audience import filter_activity_window, select_audience
from porchlight.settings import DEFAULT_RUN_DATE
from porchlight.sources.folders import stage
from porchlight.sources.tables import read_audience_sources, read_table


def audience_funnel(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply the audience rules in order and count the renters remaining after each.

    When size validation fails, a stage with an unusual ``removed`` count compared with other days identifies the
    faulty source. The last stage's ``remaining`` is the audience size.
    """
    stages = audience_analysis.compute_funnel_stages(
        *read_audience_sources(spark, data_dir), run_date
    )
    return audience_analysis.audience_funnel(stages)


def audience_exclusions(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the first failed rule for each renter excluded from the audience.

    Useful for support questions about individual renters. Uses the same stages as ``audience_funnel``.
    """
    stages = audience_analysis.compute_funnel_stages(
        *read_audience_sources(spark, data_dir), run_date
    )
    return audience_analysis.audience_exclusions(stages)


def audience_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = DEFAULT_RUN_DATE - 13 * DAY,
    last_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """List the renters who entered or left the audience between consecutive days.

    ``cause`` indicates whether their 'profile' became eligible, their 'searches' crossed the minimum, or 'both'.
    Suppressions apply equally to all dates, so they never cause a change.
    """
    return audience_history.audience_changes(
        *read_audience_sources(spark, data_dir), first_date, last_date
    )


def audience_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: Sequence[int] = (30, 60, 90),
    inactive_days: Sequence[int] = (14, 30, 60, 90),
    min_searches: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute the audience size for every combination of three rule parameters.

    Use this to evaluate a rule change before applying it. All combinations are computed in one pass over the sources,
    and those that match no renters are reported with size 0.
    """
    sources = read_audience_sources(spark, data_dir)
    return audience_analysis.audience_rule_sweep(
        *sources, run_date, window_days, inactive_days, min_searches
    )


def consent_conflicts(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find audience members whose latest profile conflicts with the older row that qualified them.

    Selection accepts any qualifying row, so a renter can be messaged after withdrawing consent, reactivating, enabling
    do-not-disturb or changing phone number. Each case has a flag, and members with any flag set are returned.
    """
    activity, profiles, suppressions = read_audience_sources(spark, data_dir)
    audience = select_audience(activity, profiles, suppressions, run_date)
    return audience_analysis.consent_conflicts(audience, profiles, run_date)


def repeated_search_members(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find audience members who meet the search minimum only because of duplicate events.

    Events have no id, so selection has to count a row delivered twice as two searches. The result shows which members
    would be dropped if events were deduplicated upstream.
    """
    activity, profiles, suppressions = read_audience_sources(spark, data_dir)
    audience = select_audience(activity, profiles, suppressions, run_date)
    return audience_analysis.find_members_with_inflated_searches(
        audience, filter_activity_window(activity, run_date)
    )


def doubtful_phones(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find audience members with malformed or shared phone numbers.

    Selection only requires a non-blank phone. A phone is 'malformed' unless it has 7 to 15 digits, and 'shared' if
    other members have the same digits; ``holders`` then counts all members with that number.
    """
    audience = select_audience(*read_audience_sources(spark, data_dir), run_date)
    return audience_analysis.find_suspicious_phones(
        stage(audience.select("renter_id", "phone"), "audience")
    )


def approx_heavy_searchers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_share: float = 0.002,
) -> DataFrame:
    """Find accounts with more than ``min_share`` of all searches in the audience window.

    These are likely crawlers, which selection treats as highly engaged renters. Counts are exact: partial aggregation
    runs before the shuffle, so a sketch would save little.
    """
    searches = filter_activity_window(
        read_table(spark, data_dir, "renter_activity"), run_date
    )
    return audience_analysis.find_heavy_searchers(searches, min_share)


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared phone or email.

    Sends are deduplicated by renter id, so a person with multiple accounts gets multiple messages. Phones are matched
    on digits, emails ignoring case and surrounding whitespace, and links are transitive. Each group is identified by
    its smallest renter id.
    """
    return audience_analysis.contact_groups(
        read_table(spark, data_dir, "renter_profiles")
    )
