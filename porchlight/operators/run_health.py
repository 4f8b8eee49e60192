"""Per-run metrics, alerts and SLA misses, derived from run reports and the scheduler's task records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.times import (
    MINUTE,
    seconds_between,
    timestamp_at,
    periods_between,
)
from porchlight.operators.provider_health import (
    CONSECUTIVE_FAILURES_RULE,
    breaker_trips,
    judged_batches,
)
from porchlight.operators.reports import is_successful
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY, RUN_KEY, TRY_KEY

# Maps each metric name to its source report column.
REPORT_METRICS = {
    "audience_size": "audience_count",
    "sent": "total_sent",
    "failed": "total_failed",
    "skipped": "total_skipped",
    "elapsed_seconds": "elapsed_seconds",
}
# Notification channel for each alert severity.
ALERT_ROUTES = {"P1": "page", "P2": "chat"}


def run_metrics(
    reports: DataFrame, task_runs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return one ``(metric, value)`` row per run and metric, omitting metrics whose source table lacks the run."""
    sent, failed = F.col("sent"), F.col("failed")
    reported = (
        reports.groupBy(RUN_KEY)
        .agg(
            *(
                F.max(column).cast("double").alias(metric)
                for metric, column in REPORT_METRICS.items()
            )
        )
        .withColumn("completion_of_audience", F.try_divide(sent, "audience_size"))
        .withColumn("completion_of_tried", F.try_divide(sent, sent + failed))
    )
    task_seconds = F.sum(seconds_between(F.col("started_at"), F.col("ended_at")))
    durations = (
        task_runs.dropna(subset=["started_at", "ended_at"])
        .select(*TRY_KEY, "started_at", "ended_at")
        .distinct()
        .groupingSets([RUN_KEY, [*RUN_KEY, "task_id"]], *RUN_KEY, "task_id")
        .agg(
            F.when(F.grouping("task_id") == 0, task_seconds)
            .otherwise(_run_seconds())
            .alias("value")
        )
        .withColumn(
            "metric",
            F.coalesce(
                F.concat(F.lit("task_seconds:"), "task_id"), F.lit("run_seconds")
            ),
        )
        .select(*RUN_KEY, "metric", "value")
    )
    batches = judged_batches(attempts)
    tripped_lanes = breaker_trips(
        batches, {"consecutive": CONSECUTIVE_FAILURES_RULE}
    ).select(*RUN_KEY, "lane")
    trip_counts = (
        tripped_lanes.unionByName(batches.select(RUN_KEY), allowMissingColumns=True)
        .groupBy(RUN_KEY)
        .agg(F.count("lane").cast("double").alias("breaker_trips"))
    )
    report_metrics, trip_metrics = (
        df.unpivot(RUN_KEY, None, "metric", "value") for df in (reported, trip_counts)
    )
    return (
        report_metrics.filter(F.col("value").isNotNull())
        .unionByName(durations)
        .unionByName(trip_metrics)
    )


def run_alerts(
    reports: DataFrame,
    task_runs: DataFrame,
    min_completion: float,
    time_limit: timedelta,
) -> DataFrame:
    """Return each run's triggered alerts, at most once each: ``low_completion``, ``sla_breach`` and ``run_failed``.

    Completion is sent count divided by audience size, so a clean rerun that skips every recipient also alerts.
    """

    def build_alert(
        name: str, severity: str, condition: Column, value: Column
    ) -> Column:
        labels = {"alert": name, "severity": severity, "route": ALERT_ROUTES[severity]}
        return F.when(
            condition,
            F.struct(
                *(F.lit(v).alias(k) for k, v in labels.items()), value.alias("value")
            ),
        )

    ratio = F.when(
        F.col("audience_count") > 0, F.col("total_sent") / F.col("audience_count")
    )
    records = reports.select(*RUN_KEY, "status", ratio.alias("completion")).unionByName(
        task_runs.select(*RUN_KEY, "status", "started_at", "ended_at"),
        allowMissingColumns=True,
    )
    completion = F.min("completion")
    run_seconds = _run_seconds()
    alerts = F.array(
        build_alert("low_completion", "P2", completion < min_completion, completion),
        build_alert(
            "sla_breach", "P1", run_seconds > time_limit.total_seconds(), run_seconds
        ),
        build_alert(
            "run_failed", "P1", F.bool_or(F.col("status") == "failed"), F.lit(1.0)
        ),
    )
    alerts_per_run = records.groupBy(RUN_KEY).agg(alerts.alias("alerts"))
    return alerts_per_run.select(*RUN_KEY, F.inline("alerts")).dropna(subset="alert")


def sla_misses(task_runs: DataFrame, deadline: timedelta) -> DataFrame:
    """Return daily SLA misses (``late``, ``unfinished`` or ``no_run``) between each campaign's first and last run.

    A day is complete once a report task first succeeds or validation is skipped because of an empty audience.
    """
    task = F.col("task_id")
    is_complete = ((task == "report") & is_successful()) | (
        (task == "validate") & (F.col("status") == "skipped")
    )
    next_run = F.lead("ran_on").over(
        Window.partitionBy("campaign_id").orderBy("ran_on")
    )
    campaign_days = (
        task_runs.groupBy("campaign_id", F.col("run_date").alias("ran_on"))
        .agg(F.min(F.when(is_complete, F.col("ended_at"))).alias("finished_at"))
        .withColumn("idle_until", F.coalesce(F.date_sub(next_run, 1), "ran_on"))
        .withColumn("run_date", F.explode(F.sequence("ran_on", "idle_until")))
    )
    has_run = F.col("run_date") == F.col("ran_on")
    finished_at = F.col("finished_at")
    due_at = timestamp_at(F.col("run_date"), deadline)
    reason = (
        F.when(~has_run, "no_run")
        .when(finished_at.isNull(), "unfinished")
        .when(finished_at > due_at, "late")
    )
    return (
        campaign_days.withColumn("finished_at", F.when(has_run, finished_at))
        .select(
            *CAMPAIGN_DAY_KEY,
            reason.alias("reason"),
            finished_at,
            periods_between(due_at, finished_at, MINUTE).alias("minutes_late"),
        )
        .dropna(subset="reason")
    )


def _run_seconds() -> Column:
    """Aggregate the seconds from earliest start to latest end, over task attempts that have both timestamps."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    has_timestamps = started_at.isNotNull() & ended_at.isNotNull()
    return seconds_between(
        F.min(F.when(has_timestamps, started_at)),
        F.max(F.when(has_timestamps, ended_at)),
    )
