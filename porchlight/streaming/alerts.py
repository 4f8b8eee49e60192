"""Sliding-window alerts for provider error rates and overloaded workers. Windows slide by one minute.

By default, late rows are always counted and state is never evicted. Long-running jobs should set ``max_lateness``
(e.g. "2 days") to add a watermark, which evicts old state and drops rows that exceed that delay.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.responses import RATE_LIMITED, TRANSIENT_ERROR
from porchlight.functions.times import MICROSECOND, MINUTE, period_number, period_start
from porchlight.functions.values import sum_if
from porchlight.operators.calls import call_response_class
from porchlight.operators.workers import (
    CPU,
    DISK,
    IO_WAIT,
    MEMORY_USABLE,
    filter_finite_samples,
)
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.schemas import CALL_KEY
from porchlight.sources.store import Store
from porchlight.streaming.live import (
    LiveTable,
    computed_once,
    merge_increment,
    aggregate_with_new_flag,
    time_range,
    with_event_time,
)


@dataclass(frozen=True)
class RateRule:
    """Fires when more than ``max_rate`` of a campaign's responses within ``minutes`` are in ``response_class``."""

    name: str
    response_class: str
    minutes: int
    max_rate: float
    severity: str


@dataclass(frozen=True)
class GaugeRule:
    """A metric threshold, breached by samples above ``limit``, or below it if ``floor`` is set."""

    metric: str
    limit: float
    severity: str
    floor: bool = False


RATE_RULES = (
    RateRule("5xx", TRANSIENT_ERROR, minutes=10, max_rate=0.05, severity="P1"),
    RateRule("429", RATE_LIMITED, minutes=5, max_rate=0.15, severity="P2"),
)
GAUGE_RULES = (
    GaugeRule(CPU, 85, "P3"),
    GaugeRule(MEMORY_USABLE, 15, "P2", floor=True),
    GaugeRule(DISK, 80, "P2"),
    GaugeRule(IO_WAIT, 200, "P3"),
)


def track_error_rates(
    attempts: DataFrame,
    store: Store,
    rules: Sequence[RateRule] = RATE_RULES,
    max_lateness: str | None = None,
) -> LiveTable:
    """Track the error rate per campaign, rule and window, setting ``severity`` where the rule fires.

    Calls without a response are excluded. New calls are pre-aggregated per minute, and those counts are then added to
    every window that contains the minute.
    """
    responses_df = attempts.dropna(subset="status_code").withColumn(
        "kind", call_response_class()
    )
    dedup_key = [*CALL_KEY, "campaign_id", "kind", "event_time"]
    calls_df = aggregate_with_new_flag(
        with_event_time(responses_df, "attempted_at", max_lateness), dedup_key
    ).filter("is_new")

    def build_window_entry(rule: RateRule, minute_offset: int) -> Column:
        is_hit = (F.col("kind") == rule.response_class).alias("is_hit")
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(minute_offset).alias("minutes_in"),
            is_hit,
        )

    windows = F.inline(
        F.array(
            *(
                build_window_entry(rule, offset)
                for rule in rules
                for offset in range(rule.minutes)
            )
        )
    )
    count_exprs = F.sum("count").alias("responses"), sum_if(
        F.col("is_hit"), F.col("count")
    ).alias("hits")
    rate = F.sum("hits") / F.sum("responses")
    severities = (
        F.when((F.col("rule") == rule.name) & (rate > rule.max_rate), rule.severity)
        for rule in rules
    )
    merge_exprs = {
        "responses": F.sum("responses"),
        "hits": F.sum("hits"),
        "rate": rate,
        "severity": F.coalesce(*severities),
    }

    def apply_batch(
        table: KeyedTable, new_calls_df: DataFrame, micro_batch: int
    ) -> None:
        minute_counts_df = new_calls_df.groupBy(
            "campaign_id", _minute(), "kind"
        ).count()
        increment_df = (
            minute_counts_df.select("*", windows)
            .groupBy("campaign_id", "rule", _window_start())
            .agg(*count_exprs)
        )
        with computed_once(increment_df):
            merge_increment(
                table, increment_df, merge_exprs, micro_batch, time="window_start"
            )

    return LiveTable(
        store,
        "error_rates",
        ["campaign_id", "rule", "window_start"],
        calls_df,
        apply_batch,
    )


def track_sustained_breaches(
    metrics: DataFrame,
    store: Store,
    rules: Sequence[GaugeRule] = GAUGE_RULES,
    minutes: int = 5,
    worker_pool: str = "campaign",
    max_lateness: str | None = None,
) -> LiveTable:
    """Track windows in which a host has a sample in every minute and all samples breach the threshold.

    Supports one rule per metric. A late non-breaching sample retracts the alert.
    """
    if minutes < 1:
        raise ValueError("A sustained window lasts at least a minute")

    def case_by_metric(rule_expr: Callable[[GaugeRule], Column | str]) -> Column:
        return F.coalesce(
            *(F.when(F.col("metric") == rule.metric, rule_expr(rule)) for rule in rules)
        )

    value = F.col("value")
    is_breach = F.col("breaches")
    pool_metrics_df = metrics.filter(F.col("worker_pool") == worker_pool)
    samples_df = filter_finite_samples(
        pool_metrics_df, *(rule.metric for rule in rules)
    ).withColumn(
        "breaches",
        case_by_metric(
            lambda rule: value < rule.limit if rule.floor else value > rule.limit
        ),
    )
    # Only breaches are counted, so truncate non-breaching samples to the minute to share one state entry.
    minute_start = period_start(period_number(F.col("sampled_at"), MINUTE), MINUTE)
    truncated_df = samples_df.withColumn(
        "sampled_at", F.when(is_breach, F.col("sampled_at")).otherwise(minute_start)
    )
    dedup_key = ["host", "metric", "event_time", "breaches"]
    deduped_df = aggregate_with_new_flag(
        with_event_time(truncated_df, "sampled_at", max_lateness),
        dedup_key,
        F.min(value).alias("value"),
    )

    gauge_minutes = store.keyed("gauge_minutes", ["host", "metric", "minute"])
    merge_exprs = {
        "samples": F.sum("samples"),
        "calm": F.bool_or("calm"),
        "low": F.min("low"),
        "high": F.max("high"),
    }
    agg_exprs = [expr.alias(name) for name, expr in merge_exprs.items()]
    partial_cols = {
        "samples": is_breach.cast("bigint"),
        "calm": ~is_breach,
        "low": value,
        "high": value,
    }

    def find_breached_windows(first_minute: Column, last_minute: Column) -> DataFrame:
        """Return the windows that overlap the given range and have a breach in every minute."""
        max_offset = F.lit((minutes - 1) * MINUTE)
        return (
            gauge_minutes.read()
            .filter(
                F.col("minute").between(
                    first_minute - max_offset, last_minute + max_offset
                )
                & (F.col("samples") > 0)
            )
            .withColumn(
                "minutes_in", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
            )
            .groupBy("host", "metric", _window_start())
            .agg(F.count("*").alias("breached_minutes"), *agg_exprs)
            .filter(F.col("breached_minutes") == minutes)
            .select(
                "host",
                "metric",
                "window_start",
                case_by_metric(lambda rule: rule.severity).alias("severity"),
                F.when(~F.col("calm"), F.col("samples")).alias("samples"),
                case_by_metric(
                    lambda rule: F.col("low" if rule.floor else "high")
                ).alias("worst_value"),
            )
        )

    def apply_batch(
        alerts_table: KeyedTable, new_samples_df: DataFrame, micro_batch: int
    ) -> None:
        increment_df = (
            new_samples_df.withColumns(partial_cols)
            .groupBy("host", "metric", _minute())
            .agg(*agg_exprs)
        )
        with computed_once(increment_df):
            merge_increment(
                gauge_minutes, increment_df, merge_exprs, micro_batch, time="minute"
            )
            alerts_table.upsert(
                find_breached_windows(*time_range(increment_df, "minute")),
                keep=F.col("samples").isNotNull(),
            )

    return LiveTable(
        store,
        "sustained_breaches",
        ["host", "metric", "window_start"],
        deduped_df.filter("is_new"),
        apply_batch,
    )


def _minute() -> Column:
    micros = F.unix_micros("event_time")
    return period_start(
        micros - F.pmod(micros, F.lit(MINUTE // MICROSECOND)), MICROSECOND
    ).alias("minute")


def _window_start() -> Column:
    return (F.col("minute") - F.lit(MINUTE) * F.col("minutes_in")).alias("window_start")
