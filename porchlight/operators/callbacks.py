"""Derive delivery outcomes and suppressions from provider callbacks, and reconcile them with internal tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import seconds_between
from porchlight.functions.values import sum_if
from porchlight.operators.percentiles import interpolated_percentile, with_ranks
from porchlight.sources.folders import stage
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY, LEDGER_KEY

# Terminal callback statuses in order of precedence, followed by the statuses that indicate an opt-out.
TERMINAL_STATUSES = ("delivered", "bounced", "failed")
OPT_OUT_STATUSES = ("unsubscribed", "complained")
SUPPRESSION_STATUSES = ("bounced", *OPT_OUT_STATUSES)
MISMATCH_TYPES = ("ledger_only", "provider_only", "duplicated")


def has_status(*statuses: str) -> Column:
    """Check whether a callback has one of the given statuses."""
    return F.col("status").isin(*statuses)


def first_status_time(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest timestamp among callbacks with the given statuses."""
    return F.min(F.when(has_status(*statuses), F.col("occurred_at")))


def is_attributable() -> Column:
    """Check whether a callback has a non-null ``run_date`` and ``renter_id``."""
    return F.col("run_date").isNotNull() & F.col("renter_id").isNotNull()


def accepted_entries(callbacks: DataFrame) -> DataFrame:
    """Return the ledger keys that the provider accepted, including duplicates."""
    return callbacks.filter(has_status("accepted") & is_attributable()).select(
        LEDGER_KEY
    )


def new_suppressions(callbacks: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Return suppression rows for bounces, complaints and opt-outs not yet recorded for that renter and reason.

    ``newly_suppressed`` is true if the renter has no existing row in ``suppressions``.
    """
    reason = F.col("suppression_reason")
    reported = (
        callbacks.filter(
            has_status(*SUPPRESSION_STATUSES) & F.col("renter_id").isNotNull()
        )
        .groupBy("renter_id", F.col("status").alias("suppression_reason"))
        .agg(F.min("occurred_at").alias("suppressed_at"))
    )
    existing = suppressions.groupBy("renter_id").agg(
        F.collect_set(F.when(reason.isin(*SUPPRESSION_STATUSES), reason)).alias(
            "known_reasons"
        )
    )
    is_new_renter = F.col("known_reasons").isNull()
    return (
        reported.join(existing, "renter_id", "left")
        .filter(is_new_renter | ~F.array_contains("known_reasons", reason))
        .select(*reported.columns, is_new_renter.alias("newly_suppressed"))
    )


def find_duplicate_sends(callbacks: DataFrame) -> DataFrame:
    """Return renters with more than one provider message for the same campaign and run date."""
    return (
        callbacks.filter(is_attributable())
        .groupBy(*LEDGER_KEY, "message_id")
        .agg(
            F.min("occurred_at").alias("sent_at"),
            F.bool_or(has_status("delivered")).alias("delivered"),
        )
        .groupBy(LEDGER_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.count_if("delivered").alias("delivered_messages"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
        .filter(F.col("messages") > 1)
    )


def reconcile_ledger_entries(ledger: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Label each entry in the ledger or the provider callbacks as 'matched' or one of ``MISMATCH_TYPES``.

    Each mismatch keeps its own row. Matches, the vast majority, are aggregated into one ``entries`` count per
    campaign and run date, with a null ``renter_id``.
    """
    provider_messages = (
        callbacks.filter(is_attributable()).select(*LEDGER_KEY, "message_id").distinct()
    )
    # Only ledger rows have a null message id, so a union and one aggregation replace a full outer join.
    message_count = F.count("message_id")
    in_ledger = F.bool_or(F.col("message_id").isNull())
    label = (
        F.when(message_count > 1, "duplicated")
        .when(message_count == 0, "ledger_only")
        .when(in_ledger, "matched")
    )
    return (
        provider_messages.unionByName(ledger, allowMissingColumns=True)
        .groupBy(LEDGER_KEY)
        .agg(label.otherwise("provider_only").alias("label"))
        .groupBy(
            *CAMPAIGN_DAY_KEY,
            F.when(F.col("label") != "matched", F.col("renter_id")).alias("renter_id"),
            "label",
        )
        .agg(F.count("*").alias("entries"))
    )


def reconciliation_summary(reconciled: DataFrame, tolerance: int) -> DataFrame:
    """Sum :func:`reconcile_ledger_entries` output by label for each campaign and run date.

    ``alert`` is true when the number of mismatches exceeds ``tolerance``.
    """
    label, entries = F.col("label"), F.col("entries")
    return (
        reconciled.groupBy(CAMPAIGN_DAY_KEY)
        .agg(
            *(
                sum_if(label == name, entries).alias(name)
                for name in ("matched", *MISMATCH_TYPES)
            ),
            sum_if(label != "matched", entries).alias("differences"),
        )
        .withColumn("alert", F.col("differences") > tolerance)
    )


def delivery_rates(callbacks: DataFrame) -> DataFrame:
    """Compute outcome counts, opt-outs, delivery rate and median delivery latency per campaign and run date."""
    outcomes = [*TERMINAL_STATUSES, "pending"]
    outcome = F.coalesce(
        *(
            F.when(F.bool_or(has_status(status)), status)
            for status in TERMINAL_STATUSES
        ),
        F.lit("pending"),
    )
    latency_seconds = seconds_between(
        first_status_time("accepted"), first_status_time("delivered")
    )
    messages = callbacks.groupBy(*CAMPAIGN_DAY_KEY, "message_id").agg(
        outcome.alias("fate"),
        F.bool_or(has_status(*OPT_OUT_STATUSES)).alias("opted_out"),
        F.when(latency_seconds >= 0, latency_seconds).alias("seconds"),
    )
    histogram = messages.groupBy(*CAMPAIGN_DAY_KEY, "seconds").agg(
        F.count("*").alias("messages"),
        *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
        F.count_if("opted_out").alias("opted_out"),
    )
    return (
        with_ranks(
            stage(histogram, "delivery-histogram"),
            CAMPAIGN_DAY_KEY,
            "seconds",
            "messages",
        )
        .groupBy(CAMPAIGN_DAY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("messages", *outcomes, "opted_out")),
            (F.sum("delivered") / F.sum("messages")).alias("delivery_rate"),
            interpolated_percentile("seconds", 50).alias("median_seconds"),
        )
    )


def reconcile_receipts(receipts: DataFrame, queued: DataFrame) -> DataFrame:
    """Reconcile receipts with the provider's queued messages in both directions, by ``response_id`` and renter.

    Returns ``receipts`` and ``messages`` counts per ledger key and response id. Unequal counts indicate a mismatch.
    """
    key = [*LEDGER_KEY, "response_id"]
    combined = receipts.select(*key, F.lit(True).alias("is_receipt")).union(
        queued.select(*key, F.lit(False))
    )
    counts = F.count_if("is_receipt").alias("receipts"), F.count_if(
        ~F.col("is_receipt")
    ).alias("messages")
    return combined.groupBy(key).agg(*counts)
