"""Provider health metrics derived from the call log."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.responses import (
    EXCEPTION,
    PERMANENT_FAILURE,
    RATE_LIMITED,
    SUCCESS,
    TRANSIENT_ERROR,
    RetryPolicy,
    is_accepted,
    response_class,
)
from porchlight.functions.times import MINUTE, period_number, period_start
from porchlight.functions.values import is_true, sum_if
from porchlight.operators.calls import (
    ACCEPTED_OUTCOMES,
    DEFAULT_POLICY,
    DROPPED_OUTCOMES,
    call_response_class,
    deduplicate_calls,
    has_valid_latency,
    get_latest_calls,
    outcome,
    with_previous_call,
)
from porchlight.operators.skew import join_lookup, running
from porchlight.sources.folders import stage
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY, LANE_KEY, RUN_KEY

# Lower bounds of the latency histogram buckets, in milliseconds.
LATENCY_BUCKETS_MS = (0, 50, 100, 250, 500, 1000, 2500, 5000, 10000)
# Number of consecutive batches from one lane processed by a single task.
BATCH_RANGE_SIZE = 65_536


@dataclass(frozen=True)
class BreakerRule:
    """Circuit breaker rule: trip when ``failures`` of the last ``window`` batches fail. Requires a full window."""

    failures: int
    window: int

    def __post_init__(self) -> None:
        if not 1 <= self.failures <= self.window:
            raise ValueError("A breaker needs 1 <= failures <= window")


CONSECUTIVE_FAILURES_RULE = BreakerRule(failures=3, window=3)
BREAKER_RULES = {
    "consecutive": CONSECUTIVE_FAILURES_RULE,
    "rate": BreakerRule(failures=10, window=20),
}


def esp_status_metrics(attempts: DataFrame) -> DataFrame:
    """Count each run's batches, calls by response class, and retries by the response that triggered them."""
    classes = {
        "status_2xx": SUCCESS,
        "status_429": RATE_LIMITED,
        "status_5xx": TRANSIENT_ERROR,
        "no_reply": EXCEPTION,
        "status_other": PERMANENT_FAILURE,
    }
    reasons = {
        "retries_429": RATE_LIMITED,
        "retries_5xx": TRANSIENT_ERROR,
        "retries_timeout": EXCEPTION,
    }
    is_retry = F.col("attempt") > 0
    return (
        with_previous_call(attempts, *RUN_KEY, "status_code")
        .withColumns({"kind": call_response_class(), "reason": _retry_reason()})
        .groupBy(RUN_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("batch_id").alias("batches"),
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in classes.items()
            ),
            F.count_if(is_retry).alias("retries"),
            *(
                F.count_if(is_retry & (F.col("reason") == kind)).alias(name)
                for name, kind in reasons.items()
            ),
        )
    )


def _retry_reason() -> Column:
    """Return the previous call's response class, or null if that call is not in the log."""
    return F.when(
        F.col("previous").isNotNull(), response_class(F.col("previous.status_code"))
    )


def latency_histogram(
    attempts: DataFrame, buckets_ms: Sequence[int] = LATENCY_BUCKETS_MS
) -> DataFrame:
    """Compute call count, mean latency and cumulative share of calls per run date, status and latency bucket."""
    bucket = F.coalesce(
        *(
            F.when(F.col("latency_ms") >= bound, bound)
            for bound in sorted(buckets_ms, reverse=True)
        )
    )
    status_window = Window.partitionBy("run_date", "status_code")
    share = F.sum("calls").over(status_window.orderBy("bucket_from_ms")) / F.sum(
        "calls"
    ).over(status_window)
    return (
        deduplicate_calls(
            attempts.filter(has_valid_latency()),
            "run_date",
            "status_code",
            "latency_ms",
        )
        .groupBy("run_date", "status_code", bucket.alias("bucket_from_ms"))
        .agg(F.count("*").alias("calls"), F.avg("latency_ms").alias("mean_ms"))
        .withColumn("cumulative_share", share)
    )


def approx_latency_percentiles(attempts: DataFrame, accuracy: int) -> DataFrame:
    """Estimate latency percentiles per campaign, per run date and overall, using mergeable sketches."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "latency_ms", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        deduplicate_calls(
            attempts.filter(has_valid_latency()), *CAMPAIGN_DAY_KEY, "latency_ms"
        )
        .groupingSets([["campaign_id"], ["run_date"], []], *CAMPAIGN_DAY_KEY)
        .agg(
            F.count("*").alias("calls"),
            *(estimates[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)),
        )
    )


def batch_range_id(range_size: int = BATCH_RANGE_SIZE) -> Column:
    """Bucket a lane's batch IDs into contiguous ranges. IDs are unique, so ``range_size`` bounds the rows per range."""
    return F.call_function("div", F.col("batch_id"), F.lit(range_size))


def judged_batches(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each batch with its lane and a ``failed`` flag: 1 if dropped, 0 if accepted, null if unfinished."""
    batch_outcome = outcome(policy)
    failed = F.when(batch_outcome.isin(*DROPPED_OUTCOMES), 1).when(
        batch_outcome.isin(*ACCEPTED_OUTCOMES), 0
    )
    return stage(
        get_latest_calls(attempts, *LANE_KEY, failed.alias("failed")).drop("attempt"),
        "judged-batches",
    )


def breaker_trips(
    batches: DataFrame,
    rules: Mapping[str, BreakerRule] = BREAKER_RULES,
    stretch_batches: int = BATCH_RANGE_SIZE,
) -> DataFrame:
    """Find where each circuit breaker rule would first trip per lane, and count subsequent batches and successes.

    Takes :func:`judged_batches` output. Long lanes are numbered and scanned in ranges, so no task holds one in full.
    """
    candidate_lanes = (
        batches.filter(F.col("failed") == 1)
        .groupBy(LANE_KEY)
        .count()
        .filter(F.col("count") >= min(rule.failures for rule in rules.values()))
    )
    numbered = running(
        join_lookup(
            batches.dropna(subset="failed"), candidate_lanes, LANE_KEY, "left_semi"
        ),
        LANE_KEY,
        order=["batch_id"],
        block=batch_range_id(stretch_batches),
        sums={"batches": F.lit(1), "successes": 1 - F.col("failed")},
    )

    # Copy each range's trailing rows into the next. Windows ending on a copy may undercount failures, never overcount.
    overlap = max(rule.window for rule in rules.values()) - 1
    first_range, last_range = (
        F.floor((F.col("batches") + offset) / stretch_batches)
        for offset in (0, overlap)
    )
    range_window = Window.partitionBy("stretch", *LANE_KEY).orderBy("batches")
    flagged = numbered.withColumn(
        "stretch", F.explode(F.sequence(first_range, last_range))
    ).withColumns(
        {
            f"trips_{index}": (F.col("batches") >= rule.window)
            & (
                F.sum("failed").over(range_window.rowsBetween(1 - rule.window, 0))
                >= rule.failures
            )
            for index, rule in enumerate(rules.values())
        }
    )

    def find_first_trip(index: int, name: str) -> Column:
        is_tripped = F.col(f"trips_{index}")
        remaining_counts = (
            F.max(
                F.when(is_tripped, F.col(f"{count_col}_total") - F.col(count_col))
            ).alias(f"{count_col}_after")
            for count_col in ("batches", "successes")
        )
        batch_id = F.min(F.when(is_tripped, F.col("batch_id")))
        return F.struct(
            F.lit(name).alias("rule"), batch_id.alias("batch_id"), *remaining_counts
        )

    return (
        flagged.groupBy(LANE_KEY)
        .agg(
            F.array(
                *(find_first_trip(index, name) for index, name in enumerate(rules))
            ).alias("trips")
        )
        .select(*LANE_KEY, F.inline("trips"))
        .dropna(subset="batch_id")
    )


def breaker_tradeoffs(trips: DataFrame) -> DataFrame:
    """Summarize failures avoided and successes lost per run date and rule, from :func:`breaker_trips` output."""
    successes = F.col("successes_after")
    return trips.groupBy("run_date", "rule").agg(
        F.count("*").alias("lanes_stopped"),
        F.count_if(successes > 0).alias("lanes_recovered"),
        F.sum(F.col("batches_after") - successes).alias("failures_avoided"),
        F.sum(successes).alias("successes_lost"),
    )


def retry_yield(attempts: DataFrame) -> DataFrame:
    """Compute the retry success rate by attempt number and ``reason``, the previous call's response class."""
    accepted = is_accepted(F.col("status_code"))
    return (
        with_previous_call(attempts, "batch_size", "status_code")
        .dropna(subset="previous")
        .groupBy("attempt", _retry_reason().alias("reason"))
        .agg(
            F.count("*").alias("retries"),
            F.count_if(accepted).alias("successes"),
            sum_if(accepted, F.col("batch_size")).alias("recipients_rescued"),
        )
        .withColumn("success_rate", F.col("successes") / F.col("retries"))
    )


def retry_spikes(
    attempts: DataFrame, history_days: int, allowed_excess_pct: int
) -> DataFrame:
    """Flag spikes in each campaign's daily retry count, relative to its trailing mean over days with calls."""
    lookback = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-history_days, -1)
    )
    prior_days = F.count("*").over(lookback)
    prior_retries = F.sum("retries").over(lookback)
    # Use integer arithmetic so that a day exactly at the threshold is not flagged.
    is_spike = (prior_retries > 0) & (
        F.col("retries") * prior_days * 100 > prior_retries * (100 + allowed_excess_pct)
    )
    return (
        deduplicate_calls(attempts, *CAMPAIGN_DAY_KEY)
        .groupBy(CAMPAIGN_DAY_KEY)
        .agg(F.count_if(F.col("attempt") > 0).alias("retries"))
        .withColumns(
            {
                "baseline": F.try_divide(prior_retries, prior_days),
                "spike": is_true(is_spike),
            }
        )
        .withColumn("severity", F.when(F.col("spike"), "P3"))
    )


def provider_outages(
    attempts: DataFrame, min_failures: int, min_failed_pct: int
) -> DataFrame:
    """Find periods of consecutive minutes where failures (5xx or no response) across campaigns meet both thresholds."""
    calls = deduplicate_calls(
        attempts,
        period_number(F.col("attempted_at"), MINUTE).alias("minute"),
        F.when(
            call_response_class().isin(TRANSIENT_ERROR, EXCEPTION), F.col("campaign_id")
        ).alias("failed_campaign"),
    )
    counts = [
        F.count("*").alias("calls"),
        F.count("failed_campaign").alias("failed_calls"),
    ]
    minute_counts = stage(
        calls.groupBy("minute", "failed_campaign").agg(*counts), "calls-per-minute"
    )
    totals = [
        F.sum("calls").alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
    ]
    failed_calls = F.col("failed_calls")
    # The session window gets one row per outage minute, so its input is bounded by the time range, not the log size.
    outages = (
        minute_counts.groupBy("minute")
        .agg(*totals)
        .filter(
            (failed_calls >= min_failures)
            & (failed_calls * 100 >= F.col("calls") * min_failed_pct)
        )
        .groupBy(
            F.session_window(period_start(F.col("minute"), MINUTE), "1 minute").alias(
                "outage"
            )
        )
        .agg(F.sequence(F.min("minute"), F.max("minute")).alias("minutes"))
        .select("outage", F.explode("minutes").alias("minute"))
    )
    return (
        join_lookup(minute_counts, outages, ["minute"])
        .groupBy(
            F.col("outage.start").alias("started_at"),
            F.col("outage.end").alias("ended_at"),
        )
        .agg(*totals, F.count_distinct("failed_campaign").alias("campaigns"))
    )
