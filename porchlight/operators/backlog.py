"""Determine resend eligibility and current contact details for recipients of dropped batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    get_latest_profiles,
    profile_conditions,
    suppressed_renters,
)
from porchlight.operators.skew import join_lookup
from porchlight.sources.appendable import Scope
from porchlight.sources.schemas import LEDGER_KEY, RECIPIENT_KEY


def backlog_decisions(
    dropped: DataFrame,
    ledger: DataFrame,
    suppressions: DataFrame,
    profiles: DataFrame,
    as_of: date,
    scope: Scope = "run_date",
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return a ``decision`` for each dropped ledger key, with the renter's current ``phone`` and ``email``.

    The decision is the first that applies: 'already_sent' within ``scope``; 'suppressed'; 'superseded' by a later
    sent or dropped message in the same campaign; 'unreachable' if no profile row has consent, a contact and no
    active do-not-disturb on ``as_of``. Otherwise the decision is 'send'.
    """
    # Both collected sets are bounded in size, with at most one element per calendar date.
    dropped_dates = dropped.groupBy(RECIPIENT_KEY).agg(
        F.collect_set("run_date").alias("owed")
    )
    history = (
        dropped_dates.join(ledger, RECIPIENT_KEY, "left")
        .groupBy(*RECIPIENT_KEY, "owed")
        .agg(F.collect_set("run_date").alias("sent"))
        .withColumn("run_date", F.explode("owed"))
    )
    conditions = profile_conditions(as_of, rules)
    contactable = profiles.filter(
        conditions["profile"]
        & conditions["consent"]
        & conditions["contact"]
        & conditions["dnd"]
    )
    contacts = get_latest_profiles(contactable, rules).select(
        "renter_id", "phone", "email"
    )
    suppressed = suppressed_renters(suppressions).withColumn(
        "is_suppressed", F.lit(True)
    )
    renters = contacts.join(suppressed, "renter_id", "full")

    was_sent = (
        F.array_contains("sent", F.col("run_date"))
        if scope == "run_date"
        else F.size("sent") > 0
    )
    decision = (
        F.when(was_sent, "already_sent")
        .when(F.col("is_suppressed"), "suppressed")
        .when(F.array_max(F.concat("owed", "sent")) > F.col("run_date"), "superseded")
        .when(F.col(rules.contact).isNull(), "unreachable")
        .otherwise("send")
    )
    enriched = join_lookup(history, renters, ["renter_id"], "left")
    return enriched.select(*LEDGER_KEY, decision.alias("decision"), "phone", "email")
