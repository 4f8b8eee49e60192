"""Jobs that replay a stored table through a streaming query in batches, with restarts, and return the final table.

By default the table is first copied into equal batches. ``in_place`` streams the original files instead, oldest first.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.settings import DEFAULT_RUN_DATE
from porchlight.sources.schemas import CALL_KEY, LANE_KEY
from porchlight.sources.tables import read_table, read_tables
from porchlight.streaming.alerts import track_error_rates, track_sustained_breaches
from porchlight.streaming.messages import (
    track_delivery_status,
    track_unconfirmed_messages,
)
from porchlight.streaming.progress import track_send_progress
from porchlight.streaming.replay import replay
from porchlight.streaming.targeting import track_audience, track_passing_scores


def rolling_error_rates(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay the call log through the provider error rate alert.

    Uses per-campaign windows that slide every minute. Over 5% 5xx responses in ten minutes is a P1, and over 15%
    429s in five minutes is a P2. Returns all windows with a response; ``severity`` flags those that trigger an alert.
    """
    columns = [*CALL_KEY, "campaign_id", "attempted_at", "status_code"]
    return replay(
        spark, data_dir, "send_attempts", track_error_rates, columns, in_place=in_place
    )


def sustained_thresholds(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay host metrics through the campaign worker overload alert.

    CPU, free memory, disk usage or I/O wait must breach its threshold in every sample for five minutes, with no minute
    missing, so spikes and data gaps do not trigger alerts.
    """
    return replay(
        spark, data_dir, "worker_metrics", track_sustained_breaches, in_place=in_place
    )


def stream_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    in_place: bool = False
) -> DataFrame:
    """Replay site events through the streaming audience query for a run date.

    Eligible renters are added on their third search, so no computation is needed at send time. The final table has
    the same members as ``build_audience``.
    """
    profiles, suppressions = read_tables(
        spark, data_dir, "renter_profiles", "suppression_list"
    )
    track_fn = partial(
        track_audience, profiles=profiles, suppressions=suppressions, run_date=run_date
    )
    columns = ["renter_id", "event_type", "event_timestamp"]
    audience = replay(
        spark, data_dir, "renter_activity", track_fn, columns, in_place=in_place
    )
    return audience.select("renter_id", "phone", "search_count", "days_since_login")


def stream_passing_scores(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay scores through the streaming query that tracks renters meeting each campaign's threshold.

    Uses the score with the latest ``scored_at`` per renter and day, regardless of arrival order. A newer low score
    removes the renter, and an older high score does not restore them. Audience rules are not applied here.
    """
    track_fn = partial(
        track_passing_scores, config=read_table(spark, data_dir, "campaign_config")
    )
    return replay(spark, data_dir, "renter_send_scores", track_fn, in_place=in_place)


def stream_delivery_status(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay provider callbacks through the streaming delivery status query.

    Callbacks can be late, duplicated or out of order, so a message's status comes from its latest callback by event
    time rather than arrival time.
    """
    return replay(
        spark, data_dir, "provider_deliveries", track_delivery_status, in_place=in_place
    )


def stream_unconfirmed_messages(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay provider callbacks through the monitor for messages stuck in the provider's queue.

    A message is stuck if it is not delivered, bounced or failed within an hour of being accepted. The timeout uses
    event time, so ingestion delays do not cause persistent alerts.
    """
    columns = ["message_id", "campaign_id", "status", "occurred_at"]
    return replay(
        spark,
        data_dir,
        "provider_deliveries",
        track_unconfirmed_messages,
        columns,
        in_place=in_place,
    )


def stream_send_progress(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Replay the call log through the streaming send progress query.

    Reports accepted, failed and pending batches per lane. ``failure_streak`` counts failures since the lane's last
    success; at three or more, ``breaker_due`` signals that its circuit breaker should trip.
    """
    columns = [*LANE_KEY, *CALL_KEY, "attempted_at", "status_code", "error"]
    return replay(
        spark,
        data_dir,
        "send_attempts",
        track_send_progress,
        columns,
        in_place=in_place,
    )
