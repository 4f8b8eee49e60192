"""Reports, notifications, metrics and alerts for campaign runs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.messages import notice
from porchlight.operators import gate, reports, run_health
from porchlight.settings import DEFAULT_RUN_DATE, RUN_START, RUN_TIME_LIMIT
from porchlight.sources.schemas import RUN_KEY
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table, read_tables


def append_run_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing reports for runs that crashed after sending but before their final step.

    Totals are rebuilt from the call log so that the gate's average and the trends include those days. Each report
    gets a notification in the outbox. Returns the new reports; rerunning on the same store adds none.
    """
    task_runs, attempts, existing_reports = read_tables(
        spark, data_dir, "task_runs", "send_attempts", "campaign_runs"
    )
    store = Store(spark, store_dir)
    store.reports.seed(existing_reports)
    missing_reports = store.replace(
        "rebuilt_reports",
        reports.rebuild_missing_reports(task_runs, attempts, store.reports.read()),
    )
    # Write notifications first: runs with a report are skipped on retry, so a crash in between would lose them otherwise.
    store.outbox.insert_absent(
        reports.to_notices(
            missing_reports, notice("completed", reports.is_successful())
        )
    )
    store.reports.append(missing_reports)
    return missing_reports.select(
        *RUN_KEY,
        *(column for column in missing_reports.columns if column not in RUN_KEY),
    )


def render_notifications(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Render a chat notification for each run report and write it to an outbox.

    The message contains the totals of a completed run, a note about an empty audience, or the values that failed the
    gate. A separate relay posts the messages so that a chat outage cannot fail a run.
    """
    messages = reports.render_notifications(
        read_table(spark, data_dir, "campaign_runs")
    )
    return Store(spark, store_dir).replace("report_outbox", messages)


def historical_average(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each campaign's recent average audience size and the maximum size its gate allows.

    Check this before broadening a campaign's rules. A null ``max_audience`` means there is no history to set a limit.
    """
    return gate.historical_average(
        read_table(spark, data_dir, "campaign_runs"), run_date
    )


def audience_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 14,
    high: float = 2.0,
    low: float = 0.5,
) -> DataFrame:
    """Compare each run's audience size with its campaign's trailing average.

    The gate only blocks audiences that are too large. This also flags those below ``low`` times the baseline, which
    can indicate incomplete source data. It does not block any runs.
    """
    return reports.audience_anomalies(
        read_table(spark, data_dir, "campaign_runs"), history_days, high, low
    )


def gate_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    growth_limits: Sequence[float] = (1.25, 1.5, 2, 3, 5),
) -> DataFrame:
    """Count the past runs that the size gate would have blocked under other growth limits.

    A stable campaign can use a tight limit that would regularly block a volatile one. Each run is compared with the
    successful runs of the preceding 14 days, as originally reported.
    """
    return reports.gate_backtest(
        read_table(spark, data_dir, "campaign_runs"), growth_limits
    )


def campaign_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign's successful runs by calendar week.

    ``sent_change`` is the week-over-week growth, and is null after a gap. Duplicate reports are counted once.
    """
    return reports.campaign_trend(read_table(spark, data_dir, "campaign_runs"))


def run_metrics(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each run's metrics as ``(metric, value)`` rows for a dashboard.

    Sizes, totals and completion come from the reports, durations from the scheduler's records, and breaker trips from
    the call log. A run missing from one source still gets metrics from the others.
    """
    metrics = run_health.run_metrics(
        *read_tables(spark, data_dir, "campaign_runs", "task_runs", "send_attempts")
    )
    return Store(spark, store_dir).replace("run_metrics", metrics)


def run_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_completion: float = 0.9,
    time_limit: timedelta = RUN_TIME_LIMIT,
    store_dir: str | None = None,
) -> DataFrame:
    """Write an alert for each run that failed, exceeded its time limit or had a low completion rate.

    The first two are routed to the pager and the last to chat. Skipped recipients do not count toward completion, so
    a harmless rerun also raises a low-completion alert.
    """
    sources = read_tables(spark, data_dir, "campaign_runs", "task_runs")
    return Store(spark, store_dir).replace(
        "alert_outbox", run_health.run_alerts(*sources, min_completion, time_limit)
    )


def sla_misses(
    spark: SparkSession,
    data_dir: str,
    *,
    deadline: timedelta = RUN_START + RUN_TIME_LIMIT,
) -> DataFrame:
    """List the days on which a daily campaign missed its morning deadline.

    Each miss is 'late', 'unfinished' or 'no_run'; per-run alerts cannot detect the last case. A run skipped for an
    empty audience before the deadline meets the SLA.
    """
    return run_health.sla_misses(read_table(spark, data_dir, "task_runs"), deadline)
