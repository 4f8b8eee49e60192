"""Run reports: schema normalization, reconciliation, notifications and trends."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.messages import notice
from porchlight.functions.times import seconds_between, week_start
from porchlight.functions.values import sum_if
from porchlight.operators.calls import logged_totals
from porchlight.operators.gate import DEFAULT_GATE, SizeGate
from porchlight.operators.skew import join_lookup
from porchlight.sources.schemas import CAMPAIGN_DAY_KEY, RUN_KEY, TABLE_SCHEMAS

# Default values for missing or null report columns.
REPORT_DEFAULTS = {
    "total_sent": 0,
    "total_failed": 0,
    "total_skipped": 0,
    "elapsed_seconds": 0.0,
    "dag_run_id": "",
    "status": "success",
}


def is_successful() -> Column:
    """Check whether a run or task completed. A run can succeed even if sending failed for every recipient."""
    return F.col("status") == "success"


def to_reports(runs: DataFrame) -> DataFrame:
    """Conform runs to the nine-column report schema, filling missing columns and nulls with defaults."""
    missing_cols = {
        name: F.lit(value)
        for name, value in REPORT_DEFAULTS.items()
        if name not in runs.columns
    }
    filled = runs.withColumns(missing_cols).fillna(REPORT_DEFAULTS)
    return filled.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in TABLE_SCHEMAS["campaign_runs"]
        )
    )


def to_notices(runs: DataFrame, *candidates: Column) -> DataFrame:
    """Return one outbox row per run and applicable notification. Build ``candidates`` with ``messages.notice``."""
    return runs.select(*RUN_KEY, F.inline(F.array(*candidates))).dropna(subset="kind")


def rebuild_missing_reports(
    task_runs: DataFrame, attempts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Backfill reports from the call log for runs that have a successful send task but no report.

    A report without a run ID could belong to any run of its campaign and day, so it counts for all of them.
    """
    duration = seconds_between(F.col("started_at"), F.col("ended_at"))
    completed_sends = (
        task_runs.filter((F.col("task_id") == "send") & is_successful())
        .groupBy(RUN_KEY)
        .agg(F.max_by(duration, "try_number").alias("elapsed_seconds"))
    )
    no_run_id = (
        reports.filter(F.col("dag_run_id") == "").select(CAMPAIGN_DAY_KEY).distinct()
    )
    unreported = completed_sends.join(
        reports.select(RUN_KEY).distinct(), RUN_KEY, "left_anti"
    )
    backfill = join_lookup(
        unreported.join(logged_totals(attempts), RUN_KEY),
        no_run_id,
        CAMPAIGN_DAY_KEY,
        "left_anti",
    )
    return to_reports(
        backfill.withColumn(
            "audience_count", F.col("total_sent") + F.col("total_failed")
        )
    )


def reconcile_run_reports(attempts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return logged runs whose report is missing (``no_report``) or does not match the call log (``differs``)."""
    logged = logged_totals(attempts).withColumnsRenamed(
        {"total_sent": "logged_sent", "total_failed": "logged_failed"}
    )
    reported = reports.groupBy(RUN_KEY).agg(
        F.max("total_sent").alias("reported_sent"),
        F.max("total_failed").alias("reported_failed"),
    )
    mismatch = (F.col("reported_sent") != F.col("logged_sent")) | (
        F.col("reported_failed") != F.col("logged_failed")
    )
    problem = F.when(F.col("reported_sent").isNull(), "no_report").when(
        mismatch, "differs"
    )
    return (
        logged.join(reported, RUN_KEY, "left")
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def with_baseline(runs: DataFrame, reports: DataFrame, history_days: int) -> DataFrame:
    """Add ``baseline``: the campaign's trailing mean audience size over successful reports, excluding the run date."""
    audience = F.when(is_successful(), F.col("audience_count").cast("double"))
    lookback = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-history_days, -1)
    )
    mean = F.try_divide(
        F.sum("audience").over(lookback), F.sum("reports").over(lookback)
    )
    baselines = (
        reports.groupBy(CAMPAIGN_DAY_KEY)
        .agg(F.sum(audience).alias("audience"), F.count(audience).alias("reports"))
        .select(*CAMPAIGN_DAY_KEY, mean.alias("baseline"))
    )
    return join_lookup(runs, baselines, CAMPAIGN_DAY_KEY, "left")


def audience_anomalies(
    reports: DataFrame, history_days: int, max_ratio: float, min_ratio: float
) -> DataFrame:
    """Compare each audience size to its baseline. Unlike the size gate, this also flags low counts and never blocks."""
    ratio = F.col("ratio")
    flag = (
        F.when(ratio.isNull(), "no_baseline")
        .when(ratio > max_ratio, "high")
        .when(ratio < min_ratio, "low")
    )
    return (
        with_baseline(
            reports.select(*RUN_KEY, "audience_count").distinct(), reports, history_days
        )
        .withColumn(
            "ratio",
            F.when(F.col("baseline") > 0, F.col("audience_count") / F.col("baseline")),
        )
        .withColumn("flag", flag.otherwise("normal"))
        .withColumn("severity", F.when(F.col("flag").isin("high", "low"), "P2"))
    )


def gate_backtest(
    reports: DataFrame, growth_limits: Sequence[float], gate: SizeGate = DEFAULT_GATE
) -> DataFrame:
    """Count the past runs and recipients that the size gate would have blocked, per campaign and growth limit.

    Only runs with a non-empty audience and a positive baseline are evaluated, since no others can be blocked.
    """

    def evaluate_limit(limit: float) -> Column:
        is_blocked = replace(gate, max_growth=limit).is_exceeded(F.col("baseline"))
        return F.struct(
            F.lit(float(limit)).alias("max_growth"),
            F.count("*").alias("runs"),
            F.count_if(is_blocked).alias("runs_blocked"),
            sum_if(is_blocked, F.col("audience_count")).alias("recipients_blocked"),
        )

    runs = (
        reports.filter(F.col("audience_count") > 0)
        .select(*RUN_KEY, "audience_count")
        .distinct()
    )
    return (
        with_baseline(runs, reports, gate.history_days)
        .filter(F.col("baseline") > 0)
        .groupBy("campaign_id")
        .agg(F.array(*map(evaluate_limit, growth_limits)).alias("limits"))
        .select("campaign_id", F.inline("limits"))
    )


def render_notifications(
    reports: DataFrame, gate: SizeGate = DEFAULT_GATE
) -> DataFrame:
    """Render at most one notification per distinct report, in priority order: ``empty``, ``completed``, ``anomaly``."""
    baseline = F.col("baseline")
    notification = F.coalesce(
        notice("empty", F.col("audience_count") == 0),
        notice("completed", is_successful()),
        gate.anomaly_notice(
            (F.col("status") == "failed") & gate.is_exceeded(baseline), baseline
        ),
    )
    return to_notices(
        with_baseline(reports.distinct(), reports, gate.history_days), notification
    )


def duplicate_runs(reports: DataFrame) -> DataFrame:
    """Find campaign days with multiple successful reports, counting their distinct runs and those with any sends."""
    return (
        reports.filter(is_successful())
        .groupBy(RUN_KEY)
        .agg(F.count("*").alias("reports"), F.max("total_sent").alias("sent"))
        .groupBy(CAMPAIGN_DAY_KEY)
        .agg(
            F.sum("reports").alias("success_rows"),
            F.count("*").alias("run_ids"),
            F.count_if(F.col("sent") > 0).alias("sending_runs"),
        )
        .filter(F.col("success_rows") > 1)
    )


def campaign_trend(reports: DataFrame) -> DataFrame:
    """Compute weekly totals per campaign and the relative change in ``sent`` from the previous calendar week."""
    previous_week = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        reports.filter(is_successful())
        .distinct()
        .groupBy("campaign_id", week_start(F.col("run_date")).alias("week_start"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("audience_count").alias("audience"),
            *(
                F.sum(f"total_{name}").alias(name)
                for name in ("sent", "failed", "skipped")
            ),
        )
        .withColumn("previous_sent", F.max("sent").over(previous_week))
        .withColumn(
            "sent_change",
            F.try_divide(F.col("sent") - F.col("previous_sent"), "previous_sent"),
        )
    )
