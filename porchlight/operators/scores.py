"""External model scores: deduplication, threshold filtering, freshness checks and timeout fallbacks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.times import in_date_range, timestamp_at
from porchlight.functions.values import nan_to_null
from porchlight.settings import RUN_START

SCORE_KEY = ["renter_id", "model_version"]
DAILY_SCORE_KEY = [*SCORE_KEY, "score_date"]


@dataclass(frozen=True)
class ScoreWaitPolicy:
    """Polling schedule for daily scores: one check at the start of the run, then up to ``max_retries`` retries."""

    first_check: timedelta = RUN_START
    retry_delay: timedelta = timedelta(minutes=15)
    max_retries: int = 4

    def check_time(self, day: date | Column, retry: int | Column) -> Column:
        """Return the timestamp of the check on ``day`` after ``retry`` retries."""
        return timestamp_at(day, self.first_check) + F.lit(self.retry_delay) * F.lit(
            retry
        )


DEFAULT_WAIT_POLICY = ScoreWaitPolicy()


def probability() -> Column:
    """Return the predicted conversion probability, with NaN converted to null."""
    return nan_to_null(F.col("predicted_conversion_probability"))


def score_date() -> Column:
    """Return the UTC date on which a score became available."""
    return F.col("scored_at").cast("date")


def filter_scores_for_run(
    scores: DataFrame, run_date: date, model_version: str | None = None
) -> DataFrame:
    """The scores dated on the run date, of one model or of all."""
    daily_scores = scores.filter(in_date_range(F.col("scored_at"), run_date, run_date))
    return (
        daily_scores
        if model_version is None
        else daily_scores.filter(F.col("model_version") == model_version)
    )


def latest_scores(
    scores: DataFrame, keys: Sequence[str] = tuple(SCORE_KEY), **aggregates: Column
) -> DataFrame:
    """Return the latest ``probability`` per renter and model, or per renter, model and day with ``DAILY_SCORE_KEY``.

    Ties are broken by the highest value. If the latest score is null or NaN, the result is null regardless of history.
    Additional ``aggregates`` over the same groups become columns. Also supports streaming DataFrames.
    """
    aggregates = {"score_rows": F.count("*"), **aggregates}
    latest = F.max(F.struct("scored_at", probability().alias("probability")))
    return (
        scores.dropna(subset=[*SCORE_KEY, "scored_at"])
        .withColumn("score_date", score_date())
        .groupBy(*keys)
        .agg(
            latest.alias("newest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "newest.probability", "newest.scored_at", *aggregates)
    )


def filter_score_threshold(latest: DataFrame, threshold: float | Column) -> DataFrame:
    """Filter the latest scores to those at or above the threshold."""
    return latest.filter(F.col("probability") >= threshold)


def passing_scores(
    scores: DataFrame, run_date: date, model_version: str, threshold: float
) -> DataFrame:
    """Return one row per renter whose latest score for the run date and model meets the threshold."""
    return filter_score_threshold(
        latest_scores(filter_scores_for_run(scores, run_date, model_version)), threshold
    )


def join_scores(audience: DataFrame, passing: DataFrame) -> DataFrame:
    """Filter the audience to renters with a passing score, without adding columns. Unscored renters are dropped."""
    return audience.join(passing, "renter_id", "left_semi")


def score_date_range(scores: DataFrame) -> Column:
    """Return an array of every date from the earliest score to the latest, including dates with no scores."""
    return scores.agg(
        F.sequence(F.min("scored_at").cast("date"), F.max("scored_at").cast("date"))
    ).scalar()


def score_freshness(
    scores: DataFrame, config: DataFrame, min_rows: int = 1
) -> DataFrame:
    """Compute score counts, first arrival time and staleness for each configured model and day."""
    date_spine = (
        config.select("model_version")
        .distinct()
        .withColumn("days", score_date_range(scores))
        .select("model_version", F.explode("days").alias("score_date"))
    )
    arrivals = scores.groupBy("model_version", score_date().alias("score_date")).agg(
        F.count("*").alias("score_rows"),
        F.count_distinct("renter_id").alias("renters"),
        F.min("scored_at").alias("first_scored_at"),
    )
    model_window = Window.partitionBy("model_version").orderBy("score_date")
    last_ready_date = F.max(F.when(F.col("ready"), F.col("score_date"))).over(
        model_window
    )
    return (
        date_spine.join(arrivals, ["model_version", "score_date"], "left")
        .fillna(0, ["score_rows", "renters"])
        .withColumn("ready", F.col("score_rows") >= min_rows)
        .withColumn("days_stale", F.datediff("score_date", last_ready_date))
    )


def fallback_decisions(
    scores: DataFrame,
    config: DataFrame,
    run_date: date | None = None,
    policy: ScoreWaitPolicy = DEFAULT_WAIT_POLICY,
) -> DataFrame:
    """Return the retry count, decision and decision time for each config row and ``run_date``.

    ``decision`` is ``use_scores`` if any score for the model arrived by the last check, and otherwise the campaign's
    ``timeout_action``, with unknown actions treated as ``skip``. Without a run date, covers the full score date range.
    """
    run_dates = (
        score_date_range(scores) if run_date is None else F.array(F.lit(run_date))
    )
    run_scores = scores if run_date is None else filter_scores_for_run(scores, run_date)
    arrivals = run_scores.groupBy("model_version", score_date().alias("run_date")).agg(
        F.min("scored_at").alias("first_scored_at")
    )
    found_at_retry = F.coalesce(
        *(
            F.when(
                F.col("first_scored_at") <= policy.check_time(F.col("run_date"), retry),
                retry,
            )
            for retry in range(policy.max_retries + 1)
        )
    )
    on_timeout = F.when(
        F.col("timeout_action").isin("send_unfiltered", "fail"), F.col("timeout_action")
    )
    return (
        config.withColumn("days", run_dates)
        .withColumn("run_date", F.explode("days"))
        .join(arrivals, ["model_version", "run_date"], "left")
        .select(
            *config.columns,
            "run_date",
            F.coalesce(found_at_retry, F.lit(policy.max_retries)).alias("retries"),
            F.when(found_at_retry.isNotNull(), "use_scores")
            .otherwise(on_timeout.otherwise("skip"))
            .alias("decision"),
            found_at_retry.isNotNull().alias("ml_filtered"),
        )
        .withColumn(
            "decided_at", policy.check_time(F.col("run_date"), F.col("retries"))
        )
    )
