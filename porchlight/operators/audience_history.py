"""Compute audiences for multiple run dates in a single pass over the sources."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import DAY, date_range, in_date_range
from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    events_between,
    exclude_suppressed,
    filter_profiles,
    get_latest_profiles,
    project_audience,
)


def audiences_by_date(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    start_date: date,
    end_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return the audience for each ``run_date`` in the inclusive date range, as if each were selected independently."""
    # Among a renter's rows that become eligible on the same date, only the top-ranked one can ever be selected.
    candidates = get_latest_profiles(
        _with_first_eligible_date(profiles, start_date, end_date, rules),
        rules,
        ["renter_id", "qualifies_from"],
    )
    members = (
        exclude_suppressed(candidates, suppressions)
        .join(
            _search_counts_by_date(activity, date_range(start_date, end_date), rules),
            "renter_id",
        )
        .select("*", F.posexplode("search_counts").alias("offset", "search_count"))
        .withColumn("run_date", F.date_add(F.lit(start_date), "offset"))
        .filter(
            (F.col("run_date") >= F.col("qualifies_from"))
            & (F.col("search_count") >= rules.min_searches)
        )
    )
    return project_audience(
        get_latest_profiles(members, rules, ["renter_id", "run_date"]),
        F.col("run_date"),
        "run_date",
    )


def audience_changes(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    start_date: date,
    end_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return renters who ``entered`` or ``left`` on each date, with the cause: ``profile``, ``searches`` or ``both``."""
    baseline_date = start_date - DAY
    eligible_renters = (
        _with_first_eligible_date(profiles, baseline_date, end_date, rules)
        .groupBy("renter_id")
        .agg(F.min("qualifies_from").alias("qualifies_from"))
    )
    renter_days = (
        exclude_suppressed(eligible_renters, suppressions)
        .join(
            _search_counts_by_date(
                activity, date_range(baseline_date, end_date), rules
            ),
            "renter_id",
        )
        .select("*", F.posexplode("search_counts").alias("offset", "search_count"))
        .filter(F.col("offset") > 0)
        .withColumn("run_date", F.date_add(F.lit(baseline_date), "offset"))
    )
    has_profile = F.col("run_date") >= F.col("qualifies_from")
    had_profile = F.col("run_date") > F.col("qualifies_from")
    has_searches = F.col("search_count") >= rules.min_searches
    had_searches = F.get("search_counts", F.col("offset") - 1) >= rules.min_searches
    is_member = has_profile & has_searches
    cause = F.when(has_searches == had_searches, "profile").when(
        has_profile == had_profile, "searches"
    )
    return renter_days.filter(is_member != (had_profile & had_searches)).select(
        "run_date",
        "renter_id",
        F.when(is_member, "entered").otherwise("left").alias("change"),
        cause.otherwise("both").alias("cause"),
        "search_count",
    )


def search_count_changes(
    activity: DataFrame, run_date: date, rules: AudienceRules = REACTIVATION
) -> DataFrame:
    """Compute the day-over-day ``change`` in each renter's search count, reading only two days of activity."""

    def search_deltas(day: date, sign: int) -> DataFrame:
        return events_between(activity, day, day, rules.event_type).select(
            "renter_id", F.lit(sign).alias("change")
        )

    window_end = run_date - DAY
    return (
        search_deltas(window_end, 1)
        .unionByName(search_deltas(window_end - rules.window_days * DAY, -1))
        .groupBy("renter_id")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def count_in_window(run_date: date, window_days: int) -> Column:
    """Return an aggregate expression counting events dated 1 to ``window_days`` days before ``run_date``."""
    return F.count_if(
        in_date_range(
            F.col("event_timestamp"), run_date - window_days * DAY, run_date - DAY
        )
    )


def _with_first_eligible_date(
    profiles: DataFrame, start_date: date, end_date: date, rules: AudienceRules
) -> DataFrame:
    """Return rows eligible by ``end_date`` with their first eligible date in range. Eligibility never expires."""
    inactive_from = F.date_add(
        F.col("last_login").cast("date"), rules.inactive_days + 1
    )
    contactable_from = F.date_add(F.col("dnd_until").cast("date"), 1)
    return filter_profiles(profiles, end_date, rules).withColumn(
        "qualifies_from", F.greatest(F.lit(start_date), inactive_from, contactable_from)
    )


def _search_counts_by_date(
    activity: DataFrame, run_dates: Sequence[date], rules: AudienceRules
) -> DataFrame:
    """Return an array of search counts, one per run date, for each renter who meets the threshold on any date."""
    counts = F.array(
        *(count_in_window(run_date, rules.window_days) for run_date in run_dates)
    )
    return (
        events_between(
            activity,
            run_dates[0] - rules.window_days * DAY,
            run_dates[-1] - DAY,
            rules.event_type,
        )
        .groupBy("renter_id")
        .agg(counts.alias("search_counts"))
        .filter(F.array_max("search_counts") >= rules.min_searches)
    )
