"""Standalone jobs for each audience selection step, for inspecting which rows a rule keeps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import audience
from porchlight.operators.audience import REACTIVATION, AudienceRules
from porchlight.settings import DEFAULT_RUN_DATE
from porchlight.sources.tables import read_table


def filter_activity_window(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Keep renter searches from the 90 full days before the run date."""
    return audience.filter_activity_window(
        read_table(spark, data_dir, "renter_activity"), run_date
    )


def activity_counts(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count searches per renter in the activity window and keep renters who meet the minimum."""
    return audience.count_searches(
        filter_activity_window(spark, data_dir, run_date=run_date)
    )


def filter_status(
    spark: SparkSession, data_dir: str, *, status: str = REACTIVATION.status
) -> DataFrame:
    """Keep profile rows that exactly match the given subscription status."""
    return _read_filtered_profiles(
        spark, data_dir, "status", rules=AudienceRules(status=status)
    )


def filter_consent(
    spark: SparkSession, data_dir: str, *, consent: str = REACTIVATION.consent
) -> DataFrame:
    """Keep profile rows with explicit consent; null is treated as no consent."""
    return _read_filtered_profiles(
        spark, data_dir, "consent", rules=AudienceRules(consent=consent)
    )


def filter_contactable(
    spark: SparkSession, data_dir: str, *, contact: str = REACTIVATION.contact
) -> DataFrame:
    """Keep profile rows with a non-blank contact column. The format is not validated."""
    return _read_filtered_profiles(
        spark, data_dir, "contact", rules=AudienceRules(contact=contact)
    )


def filter_inactive(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Keep profile rows whose last login date is more than 30 days before the run date."""
    return _read_filtered_profiles(spark, data_dir, "inactive", run_date)


def filter_dnd(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Keep profile rows where do-not-disturb is unset or expired before the run date."""
    return _read_filtered_profiles(spark, data_dir, "dnd", run_date)


def latest_profile(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each renter's contact details from their latest profile row that passes all rules."""
    qualifying = audience.filter_profiles(
        read_table(spark, data_dir, "renter_profiles"), run_date
    )
    return audience.get_latest_profiles(qualifying).select(
        "renter_id", "email", "phone", "last_login"
    )


def join_profiles_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join the latest qualifying profiles to search counts, keeping renters who meet the minimum."""
    profiles = latest_profile(spark, data_dir, run_date=run_date)
    return audience.join_profiles_activity(
        profiles, activity_counts(spark, data_dir, run_date=run_date)
    )


def exclude_suppressed(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Exclude suppressed renters from the candidates that pass all other rules."""
    candidates = join_profiles_activity(spark, data_dir, run_date=run_date)
    return audience.exclude_suppressed(
        candidates, read_table(spark, data_dir, "suppression_list")
    )


def project_audience(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Project the audience to its six output columns without saving a snapshot."""
    return audience.project_audience(
        exclude_suppressed(spark, data_dir, run_date=run_date), run_date
    )


def _read_filtered_profiles(
    spark: SparkSession,
    data_dir: str,
    rule_name: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    return audience.filter_profiles(
        read_table(spark, data_dir, "renter_profiles"), run_date, rules, only=rule_name
    )
