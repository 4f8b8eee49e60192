"""Model and threshold evaluation: threshold sweeps, rescoring analysis, backtests and calibration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from porchlight.functions.times import DAY, EPOCH, midnight
from porchlight.functions.values import is_true, sum_if
from porchlight.operators.scores import (
    DAILY_SCORE_KEY,
    SCORE_KEY,
    latest_scores,
    probability,
    score_date,
)
from porchlight.operators.skew import broadcast_if_small
from porchlight.sources.schemas import CONVERSION_EVENTS

CALIBRATION_BANDS = 100


def score_threshold_sweep(
    audience: DataFrame, latest: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute the retained audience and expected conversions for each model in ``latest`` at each threshold."""
    members = audience.select("renter_id", F.lit(True).alias("member"))
    member_scores = latest.join(members, "renter_id", "left").withColumn(
        "probability", F.when(F.col("member"), F.col("probability"))
    )
    aggregates = {"renters": F.count("probability"), "expected": F.sum("probability")}
    return (
        _group_by_threshold(member_scores, thresholds_pct, aggregates)
        .agg(
            sum_if(F.col("passes"), F.col("renters")).alias("audience_size"),
            sum_if(F.col("passes"), F.col("expected")).alias("expected_conversions"),
        )
        .withColumn(
            "kept_share",
            F.try_divide("audience_size", members.agg(F.count("*")).scalar()),
        )
    )


def rescoring_flips(scores: DataFrame, config: DataFrame) -> DataFrame:
    """Count the renters who crossed the score threshold in each direction after rescoring, per campaign and day."""
    value = probability().alias("value")
    negated_time = midnight(EPOCH) - F.col("scored_at")
    renter_scores = (
        scores.dropna(subset=[*SCORE_KEY, "scored_at"])
        .groupBy(*SCORE_KEY, score_date().alias("score_date"))
        .agg(
            F.max(F.struct(negated_time, value))["value"].alias("first"),
            F.max(F.struct("scored_at", value))["value"].alias("last"),
            (F.min("scored_at") < F.max("scored_at")).alias("was_rescored"),
        )
    )
    # Renters scored once cannot flip, so collapse them to one row per model and day before the campaign join fans out.
    was_rescored = F.col("was_rescored")
    transitions = renter_scores.groupBy(
        "model_version",
        "score_date",
        "was_rescored",
        F.when(was_rescored, F.col("first")).alias("first"),
        F.when(was_rescored, F.col("last")).alias("last"),
    ).agg(F.count("*").alias("moved"))
    first_passes, last_passes = (
        is_true(F.col(score) >= F.col("score_threshold")) for score in ("first", "last")
    )
    renter_count = F.col("moved")
    return (
        transitions.join(broadcast_if_small(config), "model_version")
        .groupBy("campaign_id", "score_date")
        .agg(
            F.sum(renter_count).alias("renters"),
            sum_if(was_rescored, renter_count).alias("rescored"),
            sum_if(last_passes & ~first_passes, renter_count).alias("gained"),
            sum_if(first_passes & ~last_passes, renter_count).alias("lost"),
        )
    )


def labelled_scores(
    scores: DataFrame, activity: DataFrame, observed_until: date, horizon_days: int
) -> DataFrame:
    """Label each day's latest scores, if valid, with whether the renter ``converted`` 1 to ``horizon_days`` days later.

    Days whose horizon extends past ``observed_until`` are excluded because their labels are incomplete.
    """
    last_score_date = observed_until - horizon_days * DAY
    examples = latest_scores(
        scores.filter(F.col("scored_at") < midnight(last_score_date + DAY)),
        DAILY_SCORE_KEY,
    )
    # Each renter's set is bounded at one entry per calendar day, regardless of event volume.
    conversions = (
        activity.filter(F.col("event_type").isin(*CONVERSION_EVENTS))
        .filter(F.col("event_timestamp") < midnight(observed_until + DAY))
        .groupBy("renter_id")
        .agg(
            F.collect_set(F.col("event_timestamp").cast("date")).alias(
                "conversion_dates"
            )
        )
    )
    converted = F.exists(
        "conversion_dates",
        lambda day: F.datediff(day, "score_date").between(1, horizon_days),
    )
    return (
        examples.filter(F.col("probability").between(0, 1))
        .join(conversions, "renter_id", "left")
        .select(*DAILY_SCORE_KEY, "probability", is_true(converted).alias("converted"))
    )


def score_threshold_backtest(
    examples: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute counts, precision (``hit_rate``) and recall per model and threshold from :func:`labelled_scores`."""
    aggregates = {"examples": F.count("*"), "conversions": F.count_if("converted")}
    return (
        _group_by_threshold(examples, thresholds_pct, aggregates)
        .agg(
            sum_if(F.col("passes"), F.col("examples")).alias("selected"),
            sum_if(F.col("passes"), F.col("conversions")).alias("converted"),
            sum_if(~F.col("passes"), F.col("conversions")).alias("missed"),
        )
        .withColumn("hit_rate", F.try_divide("converted", "selected"))
        .withColumn(
            "recall", F.try_divide("converted", F.col("converted") + F.col("missed"))
        )
    )


def calibrate_scores(examples: DataFrame) -> DataFrame:
    """Fit an isotonic regression of conversion rate on score band for each model, from :func:`labelled_scores` output.

    Uses the max-min formula: the fit for band ``i`` is the maximum over ``start <= i`` of the minimum over ``end >= i``
    of the pooled rate of ``start..end``. Each model has at most ``CALIBRATION_BANDS`` bands, so the arrays stay small.
    """
    band = F.least(
        F.floor(F.col("probability") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)
    ).cast("int")
    bands = examples.groupBy("model_version", band.alias("band")).agg(
        F.count("*").alias("examples"), F.count_if("converted").alias("converted")
    )
    window = Window.partitionBy("model_version").orderBy("band")
    forward_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    count_cols = ("examples", "converted")
    cumulative = bands.withColumns(
        {
            "before": F.struct(
                *(
                    (F.sum(name).over(window) - F.col(name)).alias(name)
                    for name in count_cols
                )
            ),
            "through": F.struct(
                *(F.sum(name).over(window).alias(name) for name in count_cols)
            ),
        }
    ).withColumns(
        {
            "starts": F.collect_list("before").over(window),
            "ends": F.collect_list("through").over(forward_window),
        }
    )

    def min_pooled_rate(start: Column) -> Column:
        return F.array_min(
            F.transform(
                "ends",
                lambda end: (end.converted - start.converted)
                / (end.examples - start.examples),
            )
        )

    fitted = F.array_max(F.transform("starts", min_pooled_rate))
    return cumulative.select(*bands.columns, fitted.alias("calibrated_probability"))


def approx_score_percentiles(scores: DataFrame, accuracy: int) -> DataFrame:
    """Estimate the p50 and p95 of each model's valid scores, per day and overall (null ``score_date``)."""
    valid_scores = scores.dropna(subset=["model_version", "scored_at"]).filter(
        F.col("predicted_conversion_probability").between(0, 1)
    )
    estimates = F.percentile_approx(
        "predicted_conversion_probability", [0.5, 0.95], accuracy
    )
    return (
        valid_scores.withColumn("score_date", score_date())
        .groupingSets(
            [["model_version", "score_date"], ["model_version"]],
            "model_version",
            "score_date",
        )
        .agg(
            F.count("*").alias("scores"),
            estimates[0].alias("score_p50"),
            estimates[1].alias("score_p95"),
        )
    )


def _group_by_threshold(
    scores: DataFrame, thresholds_pct: Sequence[int], aggregates: dict[str, Column]
) -> GroupedData:
    """Group partial ``aggregates`` by model and threshold, with a ``passes`` flag on each row.

    Rows are pre-aggregated by the highest threshold they meet, so only the partial results are exploded.
    """
    highest_met = F.array_max(
        F.array(
            *(F.when(F.col("probability") >= pct / 100, pct) for pct in thresholds_pct)
        )
    )
    return (
        scores.groupBy("model_version", highest_met.alias("reached"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .withColumn("passes", is_true(F.col("reached") >= F.col("threshold_pct")))
        .groupBy("model_version", "threshold_pct")
    )
