"""Jobs that filter audiences by model score and handle late or incomplete scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.campaign import collect_campaign_configs
from porchlight.functions.messages import notice
from porchlight.operators import scores, targeting
from porchlight.operators.audience import AUDIENCE_COLUMNS, select_audience
from porchlight.operators.reports import to_notices
from porchlight.settings import (
    DEFAULT_CAMPAIGN,
    DEFAULT_MODEL,
    DEFAULT_RUN_DATE,
    DEFAULT_SCORE_THRESHOLD,
)
from porchlight.sources.store import Store
from porchlight.sources.tables import (
    read_audience_sources,
    read_table,
    read_tables,
    read_targeting_sources,
)


def filter_scores_for_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    model_version: str = DEFAULT_MODEL,
) -> DataFrame:
    """Return one model's scores for the run date, including rescored and duplicate rows."""
    return scores.filter_scores_for_run(
        read_table(spark, data_dir, "renter_send_scores"), run_date, model_version
    )


def latest_score(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Store the score that counts on the run date for each renter and model.

    Models may rescore during the day, so a retry that read the live table could target other people. The newest score
    wins, and the highest among equally new ones. If that score is null or NaN the probability is null. A store keeps
    the first snapshot of each date, and scored runs that freeze their scores use it.
    """
    daily_scores = scores.filter_scores_for_run(
        read_table(spark, data_dir, "renter_send_scores"), run_date
    )
    return Store(spark, store_dir).freeze(
        f"score_snapshots/{run_date}", lambda: scores.latest_scores(daily_scores)
    )


def filter_score_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    model_version: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return renters whose latest score on the run date is at or above the threshold."""
    return scores.passing_scores(
        read_table(spark, data_dir, "renter_send_scores"),
        run_date,
        model_version,
        threshold,
    )


def join_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    model_version: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the audience filtered to renters with a passing score, without saving a snapshot."""
    passing_scores = scores.passing_scores(
        read_table(spark, data_dir, "renter_send_scores"),
        run_date,
        model_version,
        threshold,
    )
    return scores.join_scores(
        select_audience(*read_audience_sources(spark, data_dir), run_date),
        passing_scores,
    )


def build_scored_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    model_version: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
    campaign_id: str = DEFAULT_CAMPAIGN,
    store_dir: str | None = None,
) -> DataFrame:
    """Save a snapshot of the run date's audience members who score at or above ``threshold``.

    Targeting likely converters limits SMS costs. Only the latest score on the run date is used, and unscored renters
    are excluded. Later rescoring cannot change the saved snapshot.
    """
    audience = join_scores(
        spark,
        data_dir,
        run_date=run_date,
        model_version=model_version,
        threshold=threshold,
    )
    return Store(spark, store_dir).snapshots.save(audience, campaign_id, run_date)


def multi_model_targeting(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and save a snapshot for every campaign in ``campaign_config`` in a single pass over the sources.

    Each campaign's segment replaces the churned-renter filter, and its model and threshold filter the remaining
    candidates. A renter can be in several campaigns. A campaign without scores gets an empty snapshot.
    """
    *sources, config = read_targeting_sources(spark, data_dir)
    audiences = targeting.campaign_candidates(*sources, config, run_date).filter(
        targeting.passes_threshold()
    )
    campaign_ids = [row.campaign_id for row in collect_campaign_configs(config)]
    snapshots = Store(spark, store_dir).snapshots
    snapshot_df = audiences.select(
        "campaign_id",
        F.lit(run_date).alias("run_date"),
        *AUDIENCE_COLUMNS,
        "probability",
    )
    snapshots.save_all(snapshot_df, campaign_ids, [run_date])
    stored_df = snapshots.read(campaign_ids, [run_date])
    return stored_df.select(
        "campaign_id", "renter_id", "phone", "search_count", "probability"
    )


def high_confidence_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_coverage_pct: int = 90,
    partial_threshold: float = 0.6,
) -> DataFrame:
    """Filter candidates by score, using a stricter threshold when score coverage is low.

    This is a compromise between skipping the day and sending unfiltered. A campaign with less than
    ``min_coverage_pct`` of its candidates scored is assigned tier 'partial', and its threshold is raised to at least
    ``partial_threshold``.
    """
    *sources, config = read_targeting_sources(spark, data_dir)
    candidates = targeting.campaign_candidates(*sources, config, run_date)
    tier = targeting.ConfidenceTier(min_coverage_pct, partial_threshold)
    return targeting.high_confidence_fallback(candidates, config, tier)


def score_impact(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how much of each configured campaign's audience the score filter removes.

    Compare ``scored`` with ``size_before`` to distinguish missing scores from low ones. The median and 95th percentile
    are exact and are computed before the threshold is applied.
    """
    *sources, config = read_targeting_sources(spark, data_dir)
    return targeting.score_impact(
        targeting.campaign_candidates(*sources, config, run_date), config
    )


def score_freshness(
    spark: SparkSession, data_dir: str, *, min_rows: int = 1
) -> DataFrame:
    """Report daily score freshness for each configured model.

    Every date in the score table's range has a row, so a model that stopped producing scores appears as not ``ready``,
    with ``days_stale`` counting the days since its last delivery.
    """
    return scores.score_freshness(
        *read_tables(spark, data_dir, "renter_send_scores", "campaign_config"), min_rows
    )


def score_fallback(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Determine whether scores arrived on time for each campaign and date, and which fallback applies if not.

    A run polls at 05:00 and then every 15 minutes until 06:00, which leaves time to meet its deadline. On timeout, its
    ``timeout_action`` applies and a notice is written to the outbox. Polling is simulated from the score timestamps;
    the job does not sleep.
    """
    store = Store(spark, store_dir)
    fallback_df = scores.fallback_decisions(
        *read_tables(spark, data_dir, "renter_send_scores", "campaign_config")
    )
    decisions = store.replace("score_decisions", fallback_df)
    late_notice = notice("scores_late", ~F.col("ml_filtered"))
    store.outbox.insert_absent(
        to_notices(decisions.withColumn("dag_run_id", F.lit("")), late_notice)
    )
    return decisions.select(
        "campaign_id", "run_date", "retries", "decision", "ml_filtered", "decided_at"
    )
