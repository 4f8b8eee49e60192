"""Targeting inputs for the next run, updated incrementally as events and scores arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    count_searches,
    eligible_profiles,
    filter_activity_window,
    join_profiles_activity,
    project_audience,
)
from porchlight.operators.scores import DAILY_SCORE_KEY, latest_scores, probability
from porchlight.operators.skew import broadcast_if_small
from porchlight.operators.targeting import passes_threshold
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.store import Store
from porchlight.streaming.live import LiveTable, with_event_time


def track_audience(
    activity: DataFrame,
    store: Store,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> LiveTable:
    """Track a run date's audience, adding renters who reach the minimum search count and updating their counts.

    State is one counter per renter with searches. Profiles and suppressions are snapshotted once, not per micro-batch.
    Later changes to them do not remove stored members, so reapply ``exclude_suppressed`` before sending.
    """
    eligible_df = store.replace(
        f"eligible_profiles_{run_date}",
        eligible_profiles(profiles, suppressions, run_date, rules).select(
            "renter_id", "email", "phone", "last_login"
        ),
    )
    search_counts_df = count_searches(
        filter_activity_window(activity, run_date, rules), rules.min_searches
    )
    audience_df = project_audience(
        join_profiles_activity(eligible_df, search_counts_df), run_date
    )
    return LiveTable(store, f"live_audience_{run_date}", ["renter_id"], audience_df)


def track_passing_scores(
    scores: DataFrame, store: Store, config: DataFrame, max_lateness: str | None = None
) -> LiveTable:
    """Track the renters whose latest score meets the threshold, per campaign and day.

    A newer score that fails the threshold removes the renter. With ``max_lateness`` (e.g. "2 days"), a day's state is
    evicted that long after the day ends.
    """
    windowed_df = with_event_time(scores, "scored_at", max_lateness).select(
        "*", F.window("event_time", "1 day")
    )
    key = ["campaign_id", "score_date", "renter_id"]
    passing_probability = F.when(passes_threshold(), F.col("probability")).alias(
        "probability"
    )
    # Renters who have never met the threshold cannot be in the table, so there is nothing to delete.
    latest_df = (
        latest_scores(
            windowed_df, [*DAILY_SCORE_KEY, "window"], highest=F.max(probability())
        )
        .join(broadcast_if_small(config), "model_version")
        .filter(F.col("highest") >= F.col("score_threshold"))
    )
    apply_batch = partial(KeyedTable.upsert, keep=F.col("probability").isNotNull())
    return LiveTable(
        store,
        "passing_scores",
        key,
        latest_df.select(*key, passing_probability, "scored_at"),
        apply_batch,
    )
