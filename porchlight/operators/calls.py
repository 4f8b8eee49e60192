"""Call-level and batch-level analysis of the sender's call log.

Log shipping can duplicate or lose rows. Rows with the same batch and attempt are duplicates and count once; missing
rows are never inferred.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.responses import (
    EXCEPTION,
    PERMANENT_FAILURE,
    RATE_LIMITED,
    RETRYABLE,
    SUCCESS,
    TRANSIENT_ERROR,
    RetryPolicy,
    is_accepted,
    response_class,
)
from porchlight.functions.times import MICROSECOND, periods_between
from porchlight.functions.values import is_finite, sum_if
from porchlight.operators.audience import suppressed_renters
from porchlight.operators.skew import first_per_key, join_lookup
from porchlight.sources.schemas import (
    CALL_KEY,
    CAMPAIGN_DAY_KEY,
    LANE_KEY,
    LEDGER_KEY,
    RENTER_FIRST_LEDGER_KEY,
    RUN_KEY,
)

DEFAULT_POLICY = RetryPolicy()

# Batch outcomes, grouped by whether the messages were accepted or dropped. The only other outcome is 'unfinished'.
ACCEPTED_OUTCOMES = ("sent", "persist_failed")
DROPPED_OUTCOMES = ("rejected", "exhausted")

# Call columns copied to each derived event.
_EVENT_DETAILS = [*CAMPAIGN_DAY_KEY, "batch_size", "status_code", "latency_ms", "error"]


def call_response_class() -> Column:
    """Return the response class for a call's ``status_code``."""
    return response_class(F.col("status_code"))


def outcome(policy: RetryPolicy = DEFAULT_POLICY) -> Column:
    """Return the batch outcome if this call is its last. An error with a 2xx status means the ledger write failed."""
    call_class = call_response_class()
    return (
        F.when(
            call_class == SUCCESS,
            F.when(F.col("error").isNull(), "sent").otherwise("persist_failed"),
        )
        .when(call_class == PERMANENT_FAILURE, "rejected")
        .when(policy.is_last(F.col("attempt")), "exhausted")
        .otherwise("unfinished")
    )


def has_valid_latency() -> Column:
    """Check whether a call's ``latency_ms`` is finite and non-negative."""
    return (F.col("latency_ms") >= 0) & is_finite(F.col("latency_ms"))


def deduplicate_calls(attempts: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate calls, selecting only the call key and the given columns to minimize shuffle size."""
    return attempts.select(*CALL_KEY, *columns).distinct()


def get_latest_calls(attempts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the call key and the given columns for each batch's highest attempt."""
    return first_per_key(
        attempts.select(*CALL_KEY, *columns), ["batch_id"], [F.desc("attempt")]
    )


def get_latest_calls_where(
    attempts: DataFrame, condition: Column, *columns: str | Column
) -> DataFrame:
    """Filter :func:`get_latest_calls` by a highly selective condition, shuffling only the key of non-matching calls."""
    max_attempts = attempts.groupBy("batch_id").agg(F.max("attempt").alias("highest"))
    candidates = get_latest_calls(attempts.filter(condition), *columns).join(
        max_attempts, "batch_id"
    )
    # Use >= because an equality predicate would become part of the join key and reshuffle both sides.
    return candidates.filter(F.col("attempt") >= F.col("highest")).drop("highest")


def with_previous_call(attempts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated calls with their key, the given columns and a ``previous`` struct for the prior attempt.

    ``previous`` is null if that attempt is missing from the log. Requires one scan and one shuffle, by batch.
    """
    calls = attempts.select(*CALL_KEY, *columns)
    previous = F.lag(F.struct(*calls.drop("batch_id").columns)).over(
        Window.partitionBy("batch_id").orderBy("attempt")
    )
    attempt_gap = F.col("attempt").cast("bigint") - F.col("previous.attempt")
    deduplicated = calls.withColumn("previous", previous).filter(
        ~attempt_gap.eqNullSafe(0)
    )
    return deduplicated.withColumn(
        "previous", F.when(attempt_gap == 1, F.col("previous"))
    )


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Return the ``response_class`` of each distinct call."""
    return deduplicate_calls(attempts, "status_code").withColumn(
        "response_class", call_response_class()
    )


def retry_schedule(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return whether the policy retries each call, with the minimum and maximum delay in seconds."""
    call_class = F.col("response_class")
    min_delay, max_delay = policy.wait_bound_columns(
        F.col("attempt"), call_class, F.col("retry_after")
    )
    return deduplicate_calls(
        attempts, call_response_class().alias("response_class"), "retry_after"
    ).select(
        *CALL_KEY,
        call_class,
        (call_class.isin(*RETRYABLE) & ~policy.is_last(F.col("attempt"))).alias(
            "will_retry"
        ),
        min_delay.alias("min_delay"),
        max_delay.alias("max_delay"),
    )


def batch_outcomes(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per batch with its :func:`outcome`, logged call count, and first and last call timestamps."""
    batch_columns = [*LANE_KEY, "batch_size"]
    return (
        deduplicate_calls(
            attempts, *batch_columns, outcome(policy).alias("outcome"), "attempted_at"
        )
        .groupBy("batch_id")
        .agg(
            F.max_by(F.struct(*batch_columns, "outcome"), "attempt").alias("last"),
            F.count("*").alias("logged_calls"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
        )
        .select("batch_id", "last.*", "logged_calls", "first_at", "last_at")
    )


def logged_totals(attempts: DataFrame) -> DataFrame:
    """Count ``total_sent`` and ``total_failed`` recipients per run. Batches with 'persist_failed' count as failed."""
    was_sent = F.col("was_sent")
    batch_size = F.col("batch_size")
    return (
        get_latest_calls(
            attempts, *RUN_KEY, "batch_size", (outcome() == "sent").alias("was_sent")
        )
        .groupBy(RUN_KEY)
        .agg(
            sum_if(was_sent, batch_size).alias("total_sent"),
            sum_if(~was_sent, batch_size).alias("total_failed"),
        )
    )


def derive_call_events(
    calls: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive log events from each call row, without deduplicating. Supports streaming DataFrames."""
    call_class = F.col("kind")
    result = F.col("result")
    event_rules = [
        ("batch_attempt", "info", call_class != EXCEPTION),
        ("rate_limited", "warning", call_class == RATE_LIMITED),
        ("transient_error", "warning", call_class == TRANSIENT_ERROR),
        ("batch_exception", "warning", call_class == EXCEPTION),
        ("batch_permanent_failure", "error", result == "rejected"),
        ("batch_retries_exhausted", "error", result == "exhausted"),
        ("batch_dropped", "error", result.isin(*DROPPED_OUTCOMES)),
        ("persist_failed", "error", result == "persist_failed"),
    ]
    event_structs = (
        F.when(
            condition,
            F.struct(F.lit(event).alias("event"), F.lit(level).alias("level")),
        )
        for event, level, condition in event_rules
    )
    return (
        calls.withColumns({"kind": call_response_class(), "result": outcome(policy)})
        .select(*CALL_KEY, F.inline(F.array(*event_structs)), *_EVENT_DETAILS)
        .dropna(subset="event")
    )


def batches_to_resend(attempts: DataFrame) -> DataFrame:
    """Return batches whose latest call was not accepted and has logged recipients, formatted for dispatch."""
    is_unsent = ~is_accepted(F.col("status_code")) & (F.size("renter_ids") > 0)
    recipients = F.transform(
        "renter_ids", lambda renter_id: F.struct(renter_id.alias("renter_id"))
    )
    unsent = get_latest_calls_where(attempts, is_unsent, *LANE_KEY, "renter_ids")
    return unsent.select(*LANE_KEY, "batch_id", recipients.alias("recipients"))


def dropped_recipients(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the dropped batch count and latest failure timestamp per campaign, run date and renter."""
    return (
        get_latest_calls_where(
            attempts,
            outcome(policy).isin(*DROPPED_OUTCOMES),
            *CAMPAIGN_DAY_KEY,
            "attempted_at",
            "renter_ids",
        )
        .withColumn("renter_id", F.explode(F.array_distinct("renter_ids")))
        .dropna(subset="renter_id")
        .groupBy(RENTER_FIRST_LEDGER_KEY)
        .agg(
            F.count("*").alias("failed_batches"),
            F.max("attempted_at").alias("last_failed_at"),
        )
    )


def failed_recipient_backlog(
    attempts: DataFrame,
    ledger: DataFrame,
    suppressions: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return unsuppressed recipients of dropped batches who have no ledger entry for that campaign and run date."""
    unsent = dropped_recipients(attempts, policy).join(
        ledger, RENTER_FIRST_LEDGER_KEY, "left_anti"
    )
    unsuppressed = join_lookup(
        unsent, suppressed_renters(suppressions), ["renter_id"], "left_anti"
    )
    return unsuppressed.select(*LEDGER_KEY, "failed_batches", "last_failed_at")


def duplicate_risk_batches(attempts: DataFrame) -> DataFrame:
    """Return batches at risk of duplicate delivery: a call with no response was retried, or the ledger write failed."""
    batch_columns = [*CAMPAIGN_DAY_KEY, "batch_size"]
    flags = [
        F.col("status_code").isNull().alias("unanswered"),
        (outcome() == "persist_failed").alias("unrecorded"),
    ]
    batches = (
        deduplicate_calls(attempts, *batch_columns, *flags)
        .groupBy("batch_id")
        .agg(
            F.max_by(
                F.struct(*batch_columns, "unanswered", "unrecorded"), "attempt"
            ).alias("last"),
            F.count_if("unanswered").alias("unanswered_calls"),
        )
        .select("batch_id", "last.*", "unanswered_calls")
    )
    no_response_retries = F.col("unanswered_calls") - F.col("unanswered").cast("int")
    potential_duplicates = no_response_retries + F.col("unrecorded").cast("int")
    return batches.filter(potential_duplicates > 0).select(
        "batch_id",
        *batch_columns,
        no_response_retries.alias("repeated_unanswered"),
        "unrecorded",
        (potential_duplicates * F.col("batch_size")).alias("messages_at_risk"),
    )


def retry_policy_audit(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY, grace_ms: int = 1000
) -> DataFrame:
    """Return retries that violate the policy: ``not_allowed``, ``too_early``, or ``too_late`` by over ``grace_ms``."""
    latency = (
        F.when(has_valid_latency(), F.col("latency_ms"))
        .otherwise(0.0)
        .alias("latency_ms")
    )
    calls = with_previous_call(
        attempts, "campaign_id", "attempted_at", "status_code", "retry_after", latency
    )
    previous = F.col("previous")
    waited_ms = F.col("waited_ms")
    min_delay, max_delay = policy.wait_bound_columns(
        previous["attempt"],
        response_class(previous["status_code"]),
        previous["retry_after"],
    )
    elapsed_ms = (
        periods_between(previous["attempted_at"], F.col("attempted_at"), MICROSECOND)
        / 1000
    )
    violation = (
        F.when(policy.is_last(previous["attempt"]) | min_delay.isNull(), "not_allowed")
        .when(waited_ms < min_delay * 1000, "too_early")
        .when(waited_ms > max_delay * 1000 + grace_ms, "too_late")
    )
    return (
        calls.filter(previous.isNotNull())
        .withColumn("waited_ms", F.floor(elapsed_ms - previous["latency_ms"]))
        .select(*CALL_KEY, "campaign_id", "waited_ms", violation.alias("verdict"))
        .dropna(subset="verdict")
    )
