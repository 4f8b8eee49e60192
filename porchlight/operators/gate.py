"""Validate audience size before sending to the provider."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.messages import notice
from porchlight.functions.times import DAY


@dataclass(frozen=True)
class SizeGate:
    """Size check that allows up to ``max_growth`` times the recent average. Only an empty audience is too small."""

    history_days: int = 14
    max_growth: float = 2

    def is_history(self, run_date: date) -> Column:
        """Check whether a report is included in the historical average.

        There is no upper date bound, so a rerun also includes reports from its own run date.
        """
        return (F.col("status") == "success") & (
            F.col("run_date") >= run_date - self.history_days * DAY
        )

    def is_exceeded(self, average: Column) -> Column:
        """Check whether ``audience_count`` exceeds the growth limit, which applies only if ``average`` is positive."""
        return (average > 0) & (F.col("audience_count") > average * self.max_growth)

    def anomaly_notice(self, condition: Column, average: Column) -> Column:
        """Build the notice for a failed size check, with the average rounded half to even."""
        return notice(
            "anomaly",
            condition,
            average=F.rint(average).cast("bigint"),
            max_growth=F.lit(f"{self.max_growth:g}"),
        )


DEFAULT_GATE = SizeGate()


def historical_average(
    reports: DataFrame, run_date: date, gate: SizeGate = DEFAULT_GATE
) -> DataFrame:
    """Compute each campaign's average audience size over recent successful reports, and its maximum allowed size."""
    historical_count = F.when(gate.is_history(run_date), F.col("audience_count"))
    average = F.col("historical_avg")
    return (
        reports.groupBy("campaign_id")
        .agg(
            F.count(historical_count).alias("history_rows"),
            F.avg(historical_count).alias("historical_avg"),
        )
        .fillna({"historical_avg": 0.0})
        .withColumn(
            "max_audience", F.when(average > 0, F.floor(average * gate.max_growth))
        )
    )


def gate_decisions(
    sizes: DataFrame, reports: DataFrame, run_date: date, gate: SizeGate = DEFAULT_GATE
) -> DataFrame:
    """Decide ``skip``, ``fail`` or ``pass`` for each campaign's ``audience_count`` on one run date."""
    averages = historical_average(
        reports.filter(gate.is_history(run_date)), run_date, gate
    )
    decision = F.when(F.col("audience_count") == 0, "skip").when(
        gate.is_exceeded(F.col("historical_avg")), "fail"
    )
    return (
        sizes.join(averages, "campaign_id", "left")
        .fillna({"historical_avg": 0.0})
        .withColumn("decision", decision.otherwise("pass"))
        .select(
            "campaign_id", "run_date", "audience_count", "historical_avg", "decision"
        )
    )
