"""Baseline conversion model for campaigns without scores from an external model."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import DAY, in_date_range, midnight
from porchlight.sources.schemas import CONVERSION_EVENTS, ALLOWED_VALUES

_SCORE_DECIMALS = 6


@dataclass(frozen=True)
class ConversionModel:
    """Logistic regression on a renter's log-transformed event counts, by event type and recency.

    Training mirrors inference: features are computed as of ``horizon_days`` before the scoring date, and labels come
    from the conversions observed since. Events on or after the scoring date are never read.
    """

    version: str = "learned-1"
    horizon_days: int = 14
    lookback_days: int = 84
    recent_days: tuple[int, ...] = (7, 28)
    regularization: float = 0.001

    def examples(
        self, activity: DataFrame, profiles: DataFrame, score_date: date
    ) -> DataFrame:
        """Build one row per renter with a profile: ``past_features`` and ``label`` to train, ``features`` to score."""
        cutoff_date = score_date - self.horizon_days * DAY
        events = activity.filter(
            in_date_range(
                F.col("event_timestamp"),
                cutoff_date - self.lookback_days * DAY,
                score_date - DAY,
            )
        )
        converted = F.col("event_type").isin(*CONVERSION_EVENTS) & (
            F.col("event_timestamp") >= midnight(cutoff_date)
        )
        features = {
            "past_features": self._features(cutoff_date),
            "features": self._features(score_date),
        }
        active_renters = events.groupBy("renter_id").agg(
            *(F.array(*values).alias(name) for name, values in features.items()),
            F.bool_or(converted).cast("double").alias("label"),
        )
        zero_filled = {
            name: F.coalesce(name, F.array_repeat(F.lit(0.0), len(values)))
            for name, values in features.items()
        }
        renters = profiles.select("renter_id").dropna().distinct()
        return (
            renters.join(active_renters, "renter_id", "left")
            .withColumns(zero_filled)
            .fillna({"label": 0.0})
        )

    def train(self, examples: DataFrame, model_path: str) -> None:
        """Fit the model and save it to ``model_path``, which must not already exist.

        Features come from small counts, so many renters have identical examples. Each distinct example is weighted
        by its renter count, so the optimizer iterates over a small dataset instead of one row per renter.
        """
        weighted = examples.groupBy("past_features", "label").agg(
            F.count("*").alias("renters")
        )
        estimator = LogisticRegression(
            family="binomial", regParam=self.regularization, weightCol="renters"
        )
        estimator.fit(
            weighted.withColumn("features", array_to_vector("past_features"))
        ).save(model_path)

    def score(
        self, examples: DataFrame, model_path: str, score_date: date
    ) -> DataFrame:
        """Apply the saved model and return predictions in the score table schema."""
        model = LogisticRegressionModel.load(model_path)
        predictions = model.transform(
            examples.select("renter_id", array_to_vector("features").alias("features"))
        )
        return predictions.select(
            "renter_id",
            F.round(vector_to_array("probability")[1], _SCORE_DECIMALS).alias(
                "predicted_conversion_probability"
            ),
            F.lit(self.version).alias("model_version"),
            midnight(score_date).alias("scored_at"),
        )

    def _features(self, as_of: date) -> list[Column]:
        def in_window(days: int) -> Column:
            return in_date_range(
                F.col("event_timestamp"), as_of - days * DAY, as_of - DAY
            )

        in_lookback = in_window(self.lookback_days)
        by_type = (
            in_lookback & (F.col("event_type") == event_type)
            for event_type in ALLOWED_VALUES["event_type"]
        )
        return [
            F.log1p(F.count_if(condition))
            for condition in (in_lookback, *map(in_window, self.recent_days), *by_type)
        ]
