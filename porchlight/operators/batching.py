"""Identify an audience's pending recipients and batch them into provider requests."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.keys import campaign_key, daily_key
from porchlight.operators.skew import MAX_BROADCAST_ROWS, join_lookup, running
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY, RECIPIENT_KEY
from porchlight.sources.tables import create_parameter_df

BATCH_SIZE = 100
BATCHES_PER_LANE = 100
_LAYOUT_BLOCKS = 1024


def mark_already_sent(recipients: DataFrame, sent: DataFrame) -> DataFrame:
    """Add an ``already_sent`` flag for recipients in ``sent``, which must contain distinct (campaign, renter) pairs."""
    flagged = sent.withColumn("already_sent", F.lit(True))
    return recipients.join(flagged, RECIPIENT_KEY, "left").fillna(
        {"already_sent": False}
    )


def exclude_already_sent(recipients: DataFrame, sent: DataFrame) -> DataFrame:
    """Return the recipients that are still pending, preserving duplicates."""
    return recipients.join(sent, RECIPIENT_KEY, "left_anti")


def with_idempotency_keys(recipients: DataFrame, run_date: date | Column) -> DataFrame:
    """Add ``campaign_key`` and ``daily_key``, which a provider can use to deduplicate messages."""
    campaign_id = F.col("campaign_id")
    renter_id = F.col("renter_id")
    return recipients.withColumns(
        {
            "campaign_key": campaign_key(campaign_id, renter_id),
            "daily_key": daily_key(campaign_id, renter_id, run_date),
        }
    )


def required_lane_count(
    recipient_count: int,
    batch_size: int = BATCH_SIZE,
    batches_per_lane: int = BATCHES_PER_LANE,
) -> int:
    """Return the number of lanes a campaign needs. Lane count scales with the audience; target lane size is fixed."""
    return max(1, ceil(recipient_count / (batch_size * batches_per_lane)))


def assign_batches(
    pending: DataFrame, lane_counts: Mapping[str, int], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group recipients into one row per batch, with ``campaign_id``, ``lane``, ``batch_id`` and ``recipients``.

    Renters are hash-partitioned into their campaign's lanes and numbered within each lane, which avoids a global
    sort. Only a lane's last batch can be partial. Batch ids are unique and increase within a lane. Every column
    except ``campaign_id`` becomes a field of the recipient structs.
    """
    slot_offsets = accumulate(lane_counts.values(), initial=0)
    layout = create_parameter_df(
        pending.sparkSession,
        zip(lane_counts, lane_counts.values(), slot_offsets),
        "campaign_id string, lanes int, first_slot int",
    )
    layout = layout.withColumn("slots", F.lit(sum(lane_counts.values())))
    joined = pending.join(
        F.broadcast(layout) if len(lane_counts) <= MAX_BROADCAST_ROWS else layout,
        "campaign_id",
    )
    return _split_lanes_into_batches(
        joined, ["campaign_id"], pending.columns, batch_size
    )


def assign_dated_batches(
    pending: DataFrame,
    batch_size: int = BATCH_SIZE,
    batches_per_lane: int = BATCHES_PER_LANE,
) -> DataFrame:
    """Batch recipients like :func:`assign_batches`, separately for each of any number of (campaign, run date) pairs."""
    lane_count = F.ceil(F.count("*") / (batch_size * batches_per_lane)).alias("lanes")
    campaign_days = (
        pending.groupBy(CAMPAIGN_DAY_KEY).agg(lane_count).withColumn("all", F.lit(0))
    )
    block = F.pmod(F.xxhash64(*CAMPAIGN_DAY_KEY), F.lit(_LAYOUT_BLOCKS))
    layout = running(
        campaign_days, ["all"], CAMPAIGN_DAY_KEY, block, sums={"end": F.col("lanes")}
    ).select(
        *CAMPAIGN_DAY_KEY,
        "lanes",
        (F.col("end") - F.col("lanes")).alias("first_slot"),
        F.col("end_total").alias("slots")
    )
    return _split_lanes_into_batches(
        join_lookup(pending, layout, CAMPAIGN_DAY_KEY),
        CAMPAIGN_DAY_KEY,
        pending.columns,
        batch_size,
    )


def _split_lanes_into_batches(
    recipients: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    batch_size: int,
) -> DataFrame:
    """Batch rows that have their group's ``lanes`` count, its ``first_slot`` offset and the total lane count, ``slots``."""
    other_columns = [
        column for column in columns if column not in (*group_keys, "renter_id")
    ]
    row_index = (
        F.row_number().over(
            Window.partitionBy("lane", *group_keys).orderBy("renter_id", *other_columns)
        )
        - 1
    )
    return (
        recipients.withColumn(
            "lane", F.pmod(F.xxhash64("renter_id"), "lanes").cast("int")
        )
        .withColumn(
            "batch_id",
            F.floor(row_index / batch_size) * F.col("slots")
            + F.col("first_slot")
            + F.col("lane"),
        )
        .groupBy(*group_keys, "lane", "batch_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("renter_id", *other_columns))).alias(
                "recipients"
            )
        )
    )
