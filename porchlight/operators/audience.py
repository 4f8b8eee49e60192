"""Select the reactivation audience: churned, contactable, unsuppressed renters who still search for homes.

Ids and labels are matched exactly, nulls fail a rule unless stated otherwise, and all time logic uses the run date.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import DAY, in_date_range, midnight
from porchlight.functions.values import has_text
from porchlight.operators.skew import first_per_key

AUDIENCE_COLUMNS = [
    "renter_id",
    "email",
    "phone",
    "last_login",
    "search_count",
    "days_since_login",
]


@dataclass(frozen=True)
class AudienceRules:
    """Audience selection criteria. ``consent`` and ``contact`` are the profile column names for the channel."""

    status: str = "churned"
    consent: str = "sms_consent"
    contact: str = "phone"
    inactive_days: int = 30
    event_type: str = "search"
    window_days: int = 90
    min_searches: int = 3

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.min_searches < 1:
            raise ValueError("window_days and min_searches must be at least 1")

    def by_email(self) -> "AudienceRules":
        """Return a copy of these rules for the email channel."""
        return replace(self, consent="email_consent", contact="email")


REACTIVATION = AudienceRules()


def events_between(
    activity: DataFrame, start_date: date, end_date: date, *event_types: str
) -> DataFrame:
    """Return renter events of the given types in an inclusive date range, pruning any ``event_date`` partitions."""
    events = activity.filter(
        F.col("renter_id").isNotNull()
        & F.col("event_type").isin(*event_types)
        & in_date_range(F.col("event_timestamp"), start_date, end_date)
    )
    if "event_date" in activity.columns:
        return events.filter(F.col("event_date").between(start_date, end_date)).drop(
            "event_date"
        )
    return events


def filter_activity_window(
    activity: DataFrame, run_date: date, rules: AudienceRules = REACTIVATION
) -> DataFrame:
    """Return searches in the lookback window of full days, excluding the run date so that retries are deterministic."""
    return events_between(
        activity, run_date - rules.window_days * DAY, run_date - DAY, rules.event_type
    )


def count_searches(
    events: DataFrame, min_count: int = REACTIVATION.min_searches
) -> DataFrame:
    """Return ``search_count`` per renter with at least ``min_count`` events. Events have no id, so duplicates count."""
    counts = events.groupBy("renter_id").agg(F.count("*").alias("search_count"))
    return counts.filter(F.col("search_count") >= min_count)


def profile_conditions(
    run_date: date, rules: AudienceRules = REACTIVATION
) -> dict[str, Column]:
    """Return the eligibility conditions for a profile row, keyed by name in funnel reporting order."""
    return {
        "profile": F.col("renter_id").isNotNull(),
        "status": F.col("subscription_status") == rules.status,
        "consent": F.col(rules.consent),
        "contact": has_text(F.col(rules.contact)),
        "inactive": F.col("last_login")
        < midnight(run_date - rules.inactive_days * DAY),
        "dnd": F.col("dnd_until").isNull() | (F.col("dnd_until") < midnight(run_date)),
    }


def filter_profiles(
    profiles: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
    *,
    only: str | None = None,
    without: str | None = None,
) -> DataFrame:
    """Filter profiles by all :func:`profile_conditions`. Use ``only`` to apply just one, or ``without`` to skip one."""
    conditions = profile_conditions(run_date, rules)
    if only:
        return profiles.filter(conditions[only])
    if without:
        del conditions[without]
    for condition in conditions.values():
        profiles = profiles.filter(condition)
    return profiles


def get_latest_profiles(
    profiles: DataFrame,
    rules: AudienceRules = REACTIVATION,
    key_cols: Sequence[str] = ("renter_id",),
) -> DataFrame:
    """Return the row with the latest login per key, breaking ties by contact details ascending, nulls last."""
    contact_cols = dict.fromkeys([rules.contact, "phone", "email"])
    return first_per_key(
        profiles,
        key_cols,
        [F.desc_nulls_last("last_login"), *map(F.asc_nulls_last, contact_cols)],
    )


def join_profiles_activity(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Join search counts to profiles. Both sides already have one row per renter, so the join key is not skewed."""
    return profiles.join(counts, "renter_id")


def exclude_suppressed(renters: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Drop renters with any suppression row, regardless of reason or time. Suppressions with a null id are ignored."""
    return renters.join(suppressed_renters(suppressions), "renter_id", "left_anti")


def suppressed_renters(suppressions: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of suppressed renters."""
    return suppressions.select("renter_id").dropna().distinct()


def project_audience(
    members: DataFrame, run_date: date | Column, *label_cols: str
) -> DataFrame:
    """Select any ``label_cols`` followed by the six audience columns. ``days_since_login`` is in calendar days."""
    days_since_login = F.datediff(
        F.lit(run_date), F.col("last_login").cast("date")
    ).cast("bigint")
    return members.withColumn("days_since_login", days_since_login).select(
        *label_cols, *AUDIENCE_COLUMNS
    )


def eligible_profiles(
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return one qualifying profile row per unsuppressed renter, before the search count threshold is applied."""
    return exclude_suppressed(
        get_latest_profiles(filter_profiles(profiles, run_date, rules), rules),
        suppressions,
    )


def select_audience(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return the audience for a run date, with one row per renter.

    Profiles are filtered before they are deduplicated, so an older qualifying row selects a renter even if a newer
    row has withdrawn consent. If ``profiles`` contains history, pass ``get_latest_profiles(profiles)`` instead.
    """
    counts = count_searches(
        filter_activity_window(activity, run_date, rules), rules.min_searches
    )
    members = join_profiles_activity(
        eligible_profiles(profiles, suppressions, run_date, rules), counts
    )
    return project_audience(members, run_date)


def select_email_audience(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return the audience for ``rules.by_email()``. ``also_sms`` flags renters who also qualify under ``rules``."""
    # Search counts and suppressions are the same for both channels, so only the profile rules need re-evaluating.
    sms_eligible = (
        filter_profiles(profiles, run_date, rules)
        .select("renter_id", F.lit(True).alias("also_sms"))
        .distinct()
    )
    audience = select_audience(
        activity, profiles, suppressions, run_date, rules.by_email()
    )
    return (
        audience.drop("phone")
        .join(sms_eligible, "renter_id", "left")
        .fillna({"also_sms": False})
    )
