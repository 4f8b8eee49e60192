"""Audience diagnostics: selection funnel, rule sensitivity and data quality checks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.keys import MAX_PHONE_DIGITS, normalize_email, normalize_phone
from porchlight.functions.values import is_true
from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    count_searches,
    exclude_suppressed,
    filter_activity_window,
    filter_profiles,
    profile_conditions,
    suppressed_renters,
)
from porchlight.operators.audience_history import count_in_window
from porchlight.operators.components import find_connected_components
from porchlight.operators.skew import join_lookup
from porchlight.sources.tables import create_parameter_df


def compute_funnel_stages(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Count the :func:`funnel_rules` that each renter with a profile ``passed`` before the first failure.

    All profile rules must be met by a single row, so the renter's row that passes the most stages is used.
    """
    conditions = list(profile_conditions(run_date, rules).values())
    failure_indexes = (
        F.when(~is_true(condition), index) for index, condition in enumerate(conditions)
    )
    profile_stages = (
        filter_profiles(profiles, run_date, rules, only="profile")
        .groupBy("renter_id")
        .agg(
            F.max(F.coalesce(*failure_indexes, F.lit(len(conditions)))).alias("passed")
        )
    )
    search_counts = count_searches(
        filter_activity_window(activity, run_date, rules), rules.min_searches
    )
    suppressed = suppressed_renters(suppressions).withColumn("suppressed", F.lit(True))
    is_ineligible = (F.col("passed") < len(conditions)) | F.col("search_count").isNull()
    additional_stages = (
        F.when(is_ineligible, 0).when(F.col("suppressed"), 1).otherwise(2)
    )
    return (
        profile_stages.join(search_counts, "renter_id", "left")
        .join(suppressed, "renter_id", "left")
        .select("renter_id", (F.col("passed") + additional_stages).alias("passed"))
    )


def funnel_rules(rules: AudienceRules = REACTIVATION) -> list[str]:
    """Return the selection rule names in evaluation order."""
    return [
        "profile",
        "status",
        "consent",
        rules.contact,
        "inactive",
        "dnd",
        "searches",
        "suppression",
    ]


def audience_funnel(
    stages: DataFrame, rules: AudienceRules = REACTIVATION
) -> DataFrame:
    """Aggregate :func:`compute_funnel_stages` output into ``remaining`` and ``removed`` renter counts per rule."""
    stage_counts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(rule).alias("rule"),
            F.count_if(F.col("passed") >= stage).alias("remaining"),
            F.count_if(F.col("passed") == stage - 1).alias("removed"),
        )
        for stage, rule in enumerate(funnel_rules(rules), start=1)
    ]
    return stages.agg(F.array(*stage_counts).alias("rows")).select(F.inline("rows"))


def audience_exclusions(
    stages: DataFrame, rules: AudienceRules = REACTIVATION
) -> DataFrame:
    """Return each excluded renter's first failed ``stage`` and ``rule`` from :func:`compute_funnel_stages` output."""
    rule_names = funnel_rules(rules)
    return stages.filter(F.col("passed") < len(rule_names)).select(
        "renter_id",
        (F.col("passed") + 1).alias("stage"),
        F.get(F.lit(rule_names), F.col("passed")).alias("rule"),
    )


def audience_rule_sweep(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    window_days: Sequence[int],
    inactive_days: Sequence[int],
    min_searches: Sequence[int],
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Compute ``audience_size`` for every combination of the three parameters in a single pass over the sources."""

    def max_threshold_met(conditions: dict[int, Column]) -> Column:
        return F.array_max(
            F.array(
                *(F.when(is_met, threshold) for threshold, is_met in conditions.items())
            )
        )

    def max_search_threshold(days: int) -> Column:
        count = count_in_window(run_date, days)
        return max_threshold_met(
            {threshold: count >= threshold for threshold in min_searches}
        )

    loosest_rules = replace(
        rules, window_days=max(window_days), inactive_days=min(inactive_days)
    )
    inactive = {
        n: profile_conditions(run_date, replace(rules, inactive_days=n))["inactive"]
        for n in inactive_days
    }
    inactivity_thresholds = (
        filter_profiles(profiles, run_date, loosest_rules)
        .groupBy("renter_id")
        .agg(F.max(max_threshold_met(inactive)).alias("inactive_reached"))
    )
    per_window = F.map_from_arrays(
        F.lit(list(window_days)), F.array(*map(max_search_threshold, window_days))
    )
    search_thresholds = (
        filter_activity_window(activity, run_date, loosest_rules)
        .groupBy("renter_id")
        .agg(per_window.alias("met"))
    )

    # Aggregate by the highest thresholds met first, so only a few rows are exploded across the lower thresholds.
    sizes = (
        exclude_suppressed(inactivity_thresholds, suppressions)
        .join(search_thresholds, "renter_id")
        .select(
            "inactive_reached",
            F.explode("met").alias("window_days", "searches_reached"),
        )
        .groupBy("window_days", "inactive_reached", "searches_reached")
        .agg(F.count("*").alias("renters"))
        .withColumn("inactive_days", F.explode(F.lit(list(inactive_days))))
        .withColumn("min_searches", F.explode(F.lit(list(min_searches))))
        .filter(
            "inactive_days <= inactive_reached AND min_searches <= searches_reached"
        )
    )
    parameter_grid = create_parameter_df(
        activity.sparkSession,
        product(window_days, inactive_days, min_searches, [0]),
        "window_days int, inactive_days int, min_searches int, renters bigint",
    )
    return (
        parameter_grid.unionByName(sizes.select(parameter_grid.columns))
        .groupBy("window_days", "inactive_days", "min_searches")
        .agg(F.sum("renters").alias("audience_size"))
    )


def consent_conflicts(
    audience: DataFrame,
    profiles: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return audience members whose latest profile rows, including ties, violate a rule or have a different phone."""
    conditions = profile_conditions(run_date, rules)
    flags = {
        "no_consent": "consent",
        "not_churned": "status",
        "recent_login": "inactive",
        "dnd_active": "dnd",
    }
    time_since_login = F.lit(run_date).cast("timestamp_ntz") - F.col("last_login")

    def max_at_latest_login(value: Column) -> Column:
        return F.max(F.struct("last_login", value.alias("value")))["value"]

    latest_profiles = (
        profiles.dropna(subset=["renter_id", "last_login"])
        .groupBy("renter_id")
        .agg(
            F.max("last_login").alias("newest_login"),
            *(
                max_at_latest_login(~is_true(conditions[rule])).alias(flag)
                for flag, rule in flags.items()
            ),
            F.min(F.struct(time_since_login, "phone"))["phone"].alias("lowest_phone"),
            max_at_latest_login(F.col("phone")).alias("highest_phone"),
        )
    )
    same_phone = (F.col("lowest_phone") == F.col("phone")) & (
        F.col("highest_phone") == F.col("phone")
    )
    return (
        audience.join(latest_profiles, "renter_id")
        .select(
            "renter_id",
            "newest_login",
            *flags,
            (~is_true(same_phone)).alias("other_phone"),
        )
        .filter(F.greatest(*flags, "other_phone"))
    )


def find_members_with_inflated_searches(
    audience: DataFrame, searches: DataFrame, rules: AudienceRules = REACTIVATION
) -> DataFrame:
    """Return audience members who fall below the search threshold once identical event rows are deduplicated."""
    below_threshold = (
        searches.distinct()
        .groupBy("renter_id")
        .agg(F.count("*").alias("distinct_searches"))
        .filter(F.col("distinct_searches") < rules.min_searches)
    )
    return audience.select("renter_id", "search_count").join(
        below_threshold, "renter_id"
    )


def find_suspicious_phones(audience: DataFrame) -> DataFrame:
    """Return audience members with a 'malformed' or 'shared' phone; ``holders`` counts the members sharing it."""
    digits = normalize_phone(F.col("phone"))
    members = audience.withColumn(
        "number", F.when(F.length(digits) <= MAX_PHONE_DIGITS, digits)
    )
    valid_phones = members.filter(F.col("number").isNotNull())
    shared_phones = (
        valid_phones.groupBy("number")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    problem = F.when(F.col("number").isNull(), "malformed").otherwise("shared")
    return (
        join_lookup(valid_phones, shared_phones, ["number"])
        .unionByName(members.filter(F.col("number").isNull()), allowMissingColumns=True)
        .select("renter_id", "phone", problem.alias("problem"), "holders")
    )


def find_heavy_searchers(searches: DataFrame, min_share: float) -> DataFrame:
    """Return renters who account for more than ``min_share`` of all searches.

    Partial aggregation reduces a hot key, such as a crawler, to one row per task, so exact counts are affordable.
    """
    counts = searches.groupBy("renter_id").agg(F.count("*").alias("estimated_searches"))
    total = counts.agg(F.sum("estimated_searches")).scalar()
    return counts.withColumn("total_searches", total).filter(
        F.col("estimated_searches") > F.col("total_searches") * min_share
    )


def contact_groups(profiles: DataFrame) -> DataFrame:
    """Group accounts transitively linked by a shared phone or email, using the minimum renter id as the group id."""
    accounts = profiles.dropna(subset="renter_id")
    # Phone keys are all digits and email keys contain an '@', so they cannot collide.
    contact = F.explode(
        F.array(normalize_phone(F.col("phone")), normalize_email(F.col("email")))
    )
    contacts = accounts.select("renter_id", contact.alias("contact")).dropna(
        subset="contact"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("renter_id").alias("parent"), F.max("renter_id").alias("highest"))
        .filter(F.col("parent") != F.col("highest"))
    )
    # Link accounts only to the contact's minimum renter id, so a placeholder number yields O(n) edges, not O(n^2).
    edges = (
        join_lookup(contacts, shared_contacts, ["contact"])
        .filter(F.col("renter_id") != F.col("parent"))
        .select(F.col("renter_id").alias("node"), "parent")
    )

    children = find_connected_components(edges).select(
        F.col("node").alias("renter_id"), F.col("parent").alias("group_id")
    )
    groups = children.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = join_lookup(children, groups, ["group_id"]).unionByName(
        groups.withColumn("renter_id", F.col("group_id"))
    )
    return (
        accounts.select("renter_id")
        .distinct()
        .join(members, "renter_id", "left")
        .select(
            "renter_id",
            F.coalesce("group_id", "renter_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
