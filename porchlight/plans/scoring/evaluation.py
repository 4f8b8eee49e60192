"""Jobs that evaluate models and score thresholds, and train a baseline conversion model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.times import DAY
from porchlight.operators import score_quality
from porchlight.operators.audience import select_audience
from porchlight.operators.conversion_model import ConversionModel
from porchlight.operators.scores import filter_scores_for_run, latest_scores
from porchlight.settings import DEFAULT_RUN_DATE
from porchlight.sources.folders import stage
from porchlight.sources.schemas import TABLE_SCHEMAS
from porchlight.sources.store import Store
from porchlight.sources.tables import (
    create_parameter_df,
    read_audience_sources,
    read_table,
    read_tables,
)
from porchlight.sources.versions import VersionedFolder

HORIZON_DAYS = ConversionModel.horizon_days


def score_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    thresholds_pct: Sequence[int] = range(0, 101, 5),
) -> DataFrame:
    """Compute the audience size at each threshold for every model with scores on the run date.

    ``expected_conversions`` sums the probabilities of the retained renters, showing how many conversions each
    threshold increase costs in exchange for sending fewer messages.
    """
    audience = select_audience(*read_audience_sources(spark, data_dir), run_date)
    latest = latest_scores(
        filter_scores_for_run(
            read_table(spark, data_dir, "renter_send_scores"), run_date
        )
    )
    return score_quality.score_threshold_sweep(
        stage(audience.select("renter_id"), "audience"), latest, thresholds_pct
    )


def rescoring_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count renters whose first and last scores of a day fall on opposite sides of a threshold.

    These renters are ``gained`` or ``lost`` if a campaign's audience is rebuilt later that day, so the counts measure
    how much a retry depends on the frozen snapshot.
    """
    return score_quality.rescoring_flips(
        *read_tables(spark, data_dir, "renter_send_scores", "campaign_config")
    )


def score_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    observed_until: date = DEFAULT_RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
    thresholds_pct: Sequence[int] = range(0, 100, 10),
) -> DataFrame:
    """Backtest historical scores against observed conversions, per model and threshold.

    A renter converted if they completed an application or signed a lease within ``horizon_days`` after the score date.
    Wasted messages lower ``hit_rate`` and missed conversions lower ``recall``. Dates too recent to have a full horizon
    are excluded.
    """
    scores, activity = read_tables(
        spark, data_dir, "renter_send_scores", "renter_activity"
    )
    examples = score_quality.labelled_scores(
        scores, activity, observed_until, horizon_days
    )
    return score_quality.score_threshold_backtest(examples, thresholds_pct)


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    observed_until: date = DEFAULT_RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit and store a calibrated conversion rate per model and 0.01-wide score bucket.

    Raw scores are not comparable across models, so a threshold cannot be reused directly. The fit uses isotonic
    regression: the closest match to the observed rates that is non-decreasing in the score.
    """
    scores, activity = read_tables(
        spark, data_dir, "renter_send_scores", "renter_activity"
    )
    examples = score_quality.labelled_scores(
        scores, activity, observed_until, horizon_days
    )
    return Store(spark, store_dir).replace(
        "score_calibration", score_quality.calibrate_scores(examples)
    )


def approx_score_percentiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute the approximate daily median and upper percentiles of each model's scores.

    Score drift changes audience sizes even when thresholds are unchanged. The row with a null date aggregates all of a
    model's dates. Only scores from 0 to 1 are included, and the rank error is about ``1 / accuracy``.
    """
    return score_quality.approx_score_percentiles(
        read_table(spark, data_dir, "renter_send_scores"), accuracy
    )


def conversion_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    score_date: date = DEFAULT_RUN_DATE - (HORIZON_DAYS - 1) * DAY,
    model_version: str = ConversionModel.version,
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save a baseline conversion model, and score every renter with it.

    The model serves campaigns with no external model, so the output matches the ``renter_send_scores`` schema. It is
    trained only on activity before ``score_date`` and predicts an application or lease in the 14 days from that date.
    """
    store = Store(spark, store_dir)
    model = ConversionModel(model_version)
    activity, profiles = read_tables(
        spark, data_dir, "renter_activity", "renter_profiles"
    )
    examples = stage(model.examples(activity, profiles, score_date), "examples")
    if examples.isEmpty():
        return store.replace(
            "learned_scores",
            create_parameter_df(spark, [], TABLE_SCHEMAS["renter_send_scores"]),
        )

    draft = VersionedFolder(store.root / "models").draft()
    model.train(examples, draft.folder.path)
    draft.publish(model_version=model_version, score_date=score_date.isoformat())
    return store.replace(
        "learned_scores", model.score(examples, draft.folder.path, score_date)
    )
