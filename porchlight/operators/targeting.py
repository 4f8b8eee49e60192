"""Build audiences for all configured campaigns in one pass, each with its own segment, model and threshold."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.values import sum_if
from porchlight.operators.audience import (
    AUDIENCE_COLUMNS,
    REACTIVATION,
    AudienceRules,
    count_searches,
    exclude_suppressed,
    filter_activity_window,
    filter_profiles,
    join_profiles_activity,
    get_latest_profiles,
    project_audience,
)
from porchlight.operators.percentiles import interpolated_percentile, with_ranks
from porchlight.operators.scores import SCORE_KEY, filter_scores_for_run, latest_scores
from porchlight.operators.skew import broadcast_if_small
from porchlight.sources.folders import stage


@dataclass(frozen=True)
class ConfidenceTier:
    """Settings for raising the threshold when a model scores under ``min_coverage_pct`` of a campaign's candidates."""

    min_coverage_pct: int = 90
    partial_threshold: float = 0.6


def campaign_candidates(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    scores: DataFrame,
    config: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Return each campaign's audience before the model filter, with its config and each renter's probability.

    The campaign's segment, a subscription status suffixed with ``_renters``, replaces the status rule.
    ``probability`` is null for renters without a valid score on the run date.
    """
    latest_scores_df = latest_scores(filter_scores_for_run(scores, run_date))
    return scored_candidates(
        activity, profiles, suppressions, latest_scores_df, config, run_date, rules
    )


def scored_candidates(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    latest_scores_df: DataFrame,
    config: DataFrame,
    run_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Compute :func:`campaign_candidates` from scores already deduplicated to the latest, such as a snapshot."""
    segment = F.concat("subscription_status", F.lit("_renters"))
    qualifying = filter_profiles(
        profiles, run_date, rules, without="status"
    ).withColumn("segment", segment)
    eligible = exclude_suppressed(
        get_latest_profiles(qualifying, rules, ["renter_id", "segment"]), suppressions
    )
    search_counts = count_searches(
        filter_activity_window(activity, run_date, rules), rules.min_searches
    )
    return (
        project_audience(
            join_profiles_activity(eligible, search_counts), run_date, "segment"
        )
        .join(broadcast_if_small(config), "segment")
        .join(latest_scores_df, SCORE_KEY, "left")
        .select(*config.columns, *AUDIENCE_COLUMNS, "probability")
    )


def passes_threshold() -> Column:
    """Return a predicate for whether a candidate's probability meets the campaign's threshold."""
    return F.col("probability") >= F.col("score_threshold")


def high_confidence_fallback(
    candidates: DataFrame, config: DataFrame, tier: ConfidenceTier
) -> DataFrame:
    """Filter candidates by score, using a higher threshold for campaigns with low score coverage."""
    scored = candidates.select(
        "campaign_id", "renter_id", "probability", "score_threshold"
    )
    passing = with_tiers(scored, config, tier).filter(passes_threshold())
    return passing.select(
        *scored.columns[:3], "tier", F.col("score_threshold").alias("threshold_used")
    )


def with_tiers(
    candidates: DataFrame, config: DataFrame, tier: ConfidenceTier
) -> DataFrame:
    """Add each campaign's ``tier`` ('full' or 'partial') and raise ``score_threshold`` for the 'partial' tier."""
    staged = stage(candidates, "candidates")
    meets_coverage = (
        F.count("probability") * 100 >= F.count("*") * tier.min_coverage_pct
    )
    tiers = staged.groupBy("campaign_id").agg(
        F.when(meets_coverage, "full").otherwise("partial").alias("tier")
    )
    min_threshold = F.when(F.col("tier") == "partial", tier.partial_threshold)
    tiered = staged.join(
        broadcast_if_small(tiers, no_larger_than=config), "campaign_id"
    )
    return tiered.withColumn(
        "score_threshold", F.greatest("score_threshold", min_threshold)
    )


def score_impact(candidates: DataFrame, config: DataFrame) -> DataFrame:
    """Compute each configured campaign's size before and after the model filter, with exact score percentiles."""
    campaign_columns = ["campaign_id", "model_version", "score_threshold"]
    histogram = (
        candidates.groupBy(*campaign_columns, "probability")
        .agg(F.count("*").alias("renters"))
        .unionByName(
            config.select(*campaign_columns, F.lit(0).alias("renters")),
            allowMissingColumns=True,
        )
    )
    renter_count = F.col("renters")
    size_after = sum_if(passes_threshold(), renter_count)
    return (
        with_ranks(
            stage(histogram, "score-histogram"),
            ["campaign_id"],
            "probability",
            "renters",
        )
        .groupBy("campaign_id", "model_version")
        .agg(
            F.sum(renter_count).alias("size_before"),
            F.max("rank_total").alias("scored"),
            size_after.alias("size_after"),
            F.try_divide(size_after, F.sum(renter_count)).alias("filter_ratio"),
            interpolated_percentile("probability", 50).alias("score_p50"),
            interpolated_percentile("probability", 95).alias("score_p95"),
        )
    )
