"""Send progress and event counts, computed from a call log that may contain late and duplicate rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.responses import RetryPolicy
from porchlight.functions.times import midnight
from porchlight.functions.values import is_true, sum_if
from porchlight.operators.calls import (
    ACCEPTED_OUTCOMES,
    DEFAULT_POLICY,
    DROPPED_OUTCOMES,
    derive_call_events,
    outcome,
)
from porchlight.operators.provider_health import (
    CONSECUTIVE_FAILURES_RULE,
    batch_range_id,
)
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.schemas import CALL_KEY, LANE_KEY
from porchlight.sources.store import Store
from porchlight.streaming.live import (
    LiveTable,
    computed_once,
    merge_increment,
    aggregate_with_new_flag,
    with_event_time,
)


def track_send_progress(
    attempts: DataFrame,
    store: Store,
    max_streak: int = CONSECUTIVE_FAILURES_RULE.failures,
    policy: RetryPolicy = DEFAULT_POLICY,
    max_lateness: str | None = None,
) -> LiveTable:
    """Track each lane's batch counts by state, current failure streak, and whether its circuit breaker should trip.

    Streaming state holds each batch's latest call. Only lanes affected by a micro-batch are re-aggregated.

    With ``max_lateness`` (e.g. "2 days"), batches are tracked per run date. A date's state is evicted once calls
    arrive for a run date that long after it ends.
    """
    event_time_df = with_event_time(
        attempts.withColumn("day", midnight(F.col("run_date"))), "day", max_lateness
    )
    window_cols = [F.window("event_time", "1 day")] if max_lateness else []
    lane_key = F.struct(*LANE_KEY)
    last_call = F.max(
        F.struct(
            "attempt",
            lane_key.alias("lane_key"),
            outcome(policy).alias("outcome"),
            "attempted_at",
        )
    )
    # If a later call assigns a batch to another lane, the batch must be removed from its previous lanes.
    lane_assignments_df = (
        event_time_df.groupBy("batch_id", *window_cols)
        .agg(last_call.alias("last"), F.collect_set(lane_key).alias("lane_keys"))
        .withColumn("lane_key", F.explode("lane_keys"))
        .select(
            "lane_key.*",
            "batch_id",
            F.when(
                F.col("lane_key") == F.col("last.lane_key"), F.col("last.outcome")
            ).alias("outcome"),
            "last.attempted_at",
        )
    )
    batch_states = store.keyed("batch_states", ["batch_id", *LANE_KEY])

    def apply_batch(table: KeyedTable, updates_df: DataFrame, micro_batch: int) -> None:
        upserted_df = batch_states.upsert(updates_df, keep=F.col("outcome").isNotNull())
        affected_lanes_df = upserted_df.select(LANE_KEY).distinct()
        # Use the earliest date as a literal so the scan can skip files from earlier runs.
        is_recent = F.col("run_date") >= upserted_df.agg(F.min("run_date")).first()[0]
        # Union in the lane keys so a lane with no remaining batches yields an empty aggregate and is deleted.
        current_df = (
            batch_states.read(matching=affected_lanes_df)
            .filter(is_recent)
            .unionByName(affected_lanes_df, allowMissingColumns=True)
        )
        progress_df = lane_progress(current_df, max_streak)
        table.upsert(
            progress_df, keep=F.col("last_call_at").isNotNull(), micro_batch=micro_batch
        )

    return LiveTable(store, "send_progress", LANE_KEY, lane_assignments_df, apply_batch)


def track_send_events(
    attempts: DataFrame,
    store: Store,
    policy: RetryPolicy = DEFAULT_POLICY,
    max_lateness: str | None = None,
) -> LiveTable:
    """Track counts of ``events``, ``recipients`` and distinct ``batches`` per campaign and log event type.

    Rows with a null campaign hold the totals across campaigns. Duplicate calls are counted once. With
    ``max_lateness``, calls are evicted from state and ignored once the log reaches a run date that much later.
    """
    events_df = derive_call_events(attempts, policy).withColumn(
        "day", midnight(F.col("run_date"))
    )
    # To count distinct batches, also emit a marker row with a null attempt, which is new only once per batch and event.
    batch_marker = F.struct(
        F.lit(None).cast("int").alias("attempt"), F.lit(0).alias("batch_size")
    )
    event_and_marker = F.inline(
        F.array(F.struct("attempt", "batch_size"), batch_marker)
    )
    group_cols = ["campaign_id", "event", "level"]
    event_time_df = with_event_time(
        events_df.select(*group_cols, "day", "batch_id", event_and_marker),
        "day",
        max_lateness,
    )
    new_events_df = aggregate_with_new_flag(
        event_time_df,
        [*CALL_KEY, *group_cols, "event_time"],
        F.max("batch_size").alias("batch_size"),
    ).filter("is_new")
    count_exprs = {
        "events": F.count("attempt"),
        "recipients": F.sum("batch_size"),
        "batches": F.count_if(F.isnull("attempt")),
    }

    def apply_batch(table: KeyedTable, batch_df: DataFrame, micro_batch: int) -> None:
        grouped = batch_df.groupingSets([group_cols, group_cols[1:]], *group_cols)
        with computed_once(
            grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        ) as increment_df:
            merge_increment(
                table,
                increment_df,
                {name: F.sum(name) for name in count_exprs},
                micro_batch,
            )

    return LiveTable(store, "send_event_counts", group_cols, new_events_df, apply_batch)


def lane_progress(batches_df: DataFrame, max_streak: int) -> DataFrame:
    """Aggregate progress per lane from batch rows with a lane key, ``outcome`` and latest ``attempted_at``.

    Each lane is pre-aggregated by batch ID range, and the ranges' trailing failures are combined into its streak.
    """
    batch_id = F.col("batch_id")
    is_accepted = F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    is_failed = F.col("outcome").isin(*DROPPED_OUTCOMES)
    count_conditions = {
        "accepted_batches": is_accepted,
        "failed_batches": is_failed,
        "open_batches": ~is_accepted & ~is_failed,
    }
    ranges_df = batches_df.groupBy(*LANE_KEY, batch_range_id().alias("stretch")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max(F.when(is_accepted, batch_id)).alias("last_accepted"),
        F.collect_list(F.when(is_failed, batch_id)).alias("failed_ids"),
        F.max("attempted_at").alias("last_call_at"),
    )
    trailing_failures = F.size(
        F.filter(
            "failed_ids", lambda failed_id: ~is_true(failed_id < F.col("last_accepted"))
        )
    )
    accepted_range_id = F.when(F.col("accepted_batches") > 0, F.col("stretch"))
    failure_streak = sum_if(
        ~is_true(F.col("stretch") < F.col("last_good_stretch")), F.col("trailing")
    )
    return (
        ranges_df.withColumn("trailing", trailing_failures)
        .drop("failed_ids")
        .withColumn(
            "last_good_stretch",
            F.max(accepted_range_id).over(Window.partitionBy(LANE_KEY)),
        )
        .groupBy(LANE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            failure_streak.alias("failure_streak"),
            (failure_streak >= max_streak).alias("breaker_due"),
            F.max("last_call_at").alias("last_call_at"),
        )
    )
