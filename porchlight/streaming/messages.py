"""Message status tracking from provider callbacks that may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import HOUR, MICROSECOND, period_number, period_start
from porchlight.operators.callbacks import TERMINAL_STATUSES, has_status
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.store import Store
from porchlight.streaming.live import (
    LiveTable,
    merge_partial_aggregates,
    computed_once,
    merge_increment,
    aggregate_with_new_flag,
    with_event_time,
)

# Tie-break order for callbacks with the same timestamp. Unknown statuses rank last, in alphabetical order.
STATUS_PRECEDENCE = (
    "complained",
    "unsubscribed",
    "delivered",
    "bounced",
    "failed",
    "accepted",
)


def track_delivery_status(
    callbacks: DataFrame, store: Store, max_lateness: str | None = None
) -> LiveTable:
    """Track each message's latest status, first and last callback times, and distinct callback count.

    Streaming state is only used to deduplicate callbacks and expires after ``max_lateness`` (e.g. "2 days"), if set.
    Messages are kept in the stored table, so an opt-out weeks later still updates its message.
    """
    attribute_exprs = [
        F.min(name).alias(name) for name in ("campaign_id", "renter_id", "occurred_at")
    ]
    event_time_df = with_event_time(callbacks, "occurred_at", max_lateness)
    deduped_df = aggregate_with_new_flag(
        event_time_df, ["message_id", "status", "event_time"], *attribute_exprs
    )

    status_rank = F.array_position(F.lit(list(STATUS_PRECEDENCE)), F.col("status"))
    updated_at_desc = -period_number(F.col("updated_at"), MICROSECOND)
    latest = F.min(
        F.struct(
            updated_at_desc,
            F.when(status_rank > 0, status_rank).otherwise(len(STATUS_PRECEDENCE) + 1),
            "status",
        )
    )
    merge_exprs = {
        "campaign_id": F.min("campaign_id"),
        "renter_id": F.min("renter_id"),
        "status": latest["status"],
        "first_at": F.min("first_at"),
        "updated_at": F.max("updated_at"),
        "callbacks": F.sum("callbacks"),
    }
    # Duplicate callbacks may have different attributes, so they are merged but not counted.
    occurred_at = F.col("occurred_at")
    partials_df = deduped_df.withColumns(
        {
            "first_at": occurred_at,
            "updated_at": occurred_at,
            "callbacks": F.col("is_new").cast("bigint"),
        }
    )

    def apply_batch(
        messages_table: KeyedTable, batch_df: DataFrame, micro_batch: int
    ) -> None:
        with computed_once(
            merge_partial_aggregates(batch_df, ["message_id"], merge_exprs)
        ) as increment_df:
            merge_increment(messages_table, increment_df, merge_exprs, micro_batch)

    return LiveTable(
        store,
        "delivery_status",
        ["message_id"],
        partials_df.select("message_id", *merge_exprs),
        apply_batch,
    )


def track_unconfirmed_messages(
    callbacks: DataFrame, store: Store, time_limit: timedelta = HOUR
) -> LiveTable:
    """Track accepted messages that did not reach a terminal status within ``time_limit``.

    The stream is stateless: each micro-batch's earliest timestamps are merged into a stored message table, so a
    callback that occurred by the deadline clears its message however late it arrives. Deadlines are checked against
    the maximum event time seen. A message can become overdue without a new callback, so pending messages are kept in
    a side table.
    """
    occurred_at = F.col("occurred_at")
    is_accepted = has_status("accepted")
    partials_df = callbacks.select(
        "message_id",
        F.when(is_accepted, F.col("campaign_id")).alias("campaign_id"),
        F.when(is_accepted, occurred_at).alias("accepted_at"),
        F.when(has_status(*TERMINAL_STATUSES), occurred_at).alias("settled_at"),
        period_number(occurred_at, MICROSECOND).alias("last_seen"),
    )
    first_acceptance = F.min(
        F.when(F.col("accepted_at").isNotNull(), F.struct("accepted_at", "campaign_id"))
    )
    merge_exprs = {
        name: first_acceptance[name] for name in ("campaign_id", "accepted_at")
    }
    merge_exprs |= {"settled_at": F.min("settled_at"), "last_seen": F.max("last_seen")}

    messages_table, pending_table = (
        store.keyed(name, ["message_id"])
        for name in ("message_times", "messages_in_time")
    )
    deadline = F.col("accepted_at") + F.lit(time_limit)
    is_unconfirmed = F.col("settled_at").isNull() | (F.col("settled_at") > deadline)

    def apply_batch(
        overdue_table: KeyedTable, batch_df: DataFrame, micro_batch: int
    ) -> None:
        with computed_once(
            merge_partial_aggregates(batch_df, ["message_id"], merge_exprs)
        ) as increment_df:
            updated_df = merge_increment(
                messages_table, increment_df, merge_exprs, micro_batch
            )
            prev_max_event_time = F.lit(pending_table.progress().get("clock")).cast(
                "bigint"
            )
            max_event_time = updated_df.agg(
                F.greatest(F.max("last_seen"), prev_max_event_time)
            ).first()[0]
            is_past_deadline = deadline < period_start(
                F.lit(max_event_time).cast("bigint"), MICROSECOND
            )
            candidates_df = updated_df.drop("last_seen")
            if pending_table.exists():
                candidates_df = candidates_df.unionByName(
                    pending_table.read()
                    .filter(is_past_deadline)
                    .join(updated_df, "message_id", "left_anti")
                )
            # Write order matters: a crash in between leaves newly overdue messages in both tables instead of neither.
            overdue_table.upsert(
                candidates_df.filter(is_past_deadline), keep=is_unconfirmed
            )
            pending_table.upsert(
                candidates_df,
                keep=~is_past_deadline & is_unconfirmed,
                clock=max_event_time,
            )

    return LiveTable(
        store, "unconfirmed_messages", ["message_id"], partials_df, apply_batch
    )
