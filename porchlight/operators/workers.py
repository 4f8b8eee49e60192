"""Correlate host metrics with task runs for capacity planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import HOUR, period_number
from porchlight.functions.values import is_finite
from porchlight.operators.intervals import aggregate_over_intervals
from porchlight.operators.percentiles import nearest_rank_percentile, with_ranks
from porchlight.operators.skew import running
from porchlight.sources.folders import stage
from porchlight.sources.schemas import SAMPLE_KEY, TRY_KEY

CPU = "system.cpu.user"
MEMORY_USED = "system.mem.used"
MEMORY_USABLE = "system.mem.pct_usable"
MEMORY_REQUESTED = "kubernetes.memory.requests"
DISK = "system.disk.in_use"
IO_WAIT = "system.io.await"


def filter_finite_samples(metrics: DataFrame, *names: str) -> DataFrame:
    """Return the finite samples of the given metrics, without deduplicating."""
    return metrics.filter(
        F.col("metric").isin(*names) & is_finite(F.col("value"))
    ).select(*SAMPLE_KEY, "value")


def _metric_value(metric: str) -> Column:
    return F.when(F.col("metric") == metric, F.col("value"))


def task_resource_usage(task_runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate host metrics per task try. Overlapping tries share samples; tries without samples are dropped."""
    # Duplicate samples are identical, so max() deduplicates them while pivoting the three metrics into columns.
    gauges = {"cpu": CPU, "memory": MEMORY_USED, "io_wait": IO_WAIT}
    readings = (
        filter_finite_samples(metrics, *gauges.values())
        .groupBy("host", "sampled_at")
        .agg(
            *(
                F.max(_metric_value(metric)).alias(name)
                for name, metric in gauges.items()
            )
        )
        .withColumn(
            "samples", sum(F.col(name).isNotNull().cast("bigint") for name in gauges)
        )
        .withColumn("cpu_samples", F.col("cpu").isNotNull().cast("bigint"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("samples", "cpu_samples", "cpu")]
    agg_exprs += [F.max(name).alias(name) for name in ("memory", "io_wait")]
    task_intervals = task_runs.select(*TRY_KEY, "host", "started_at", "ended_at")
    return aggregate_over_intervals(
        task_intervals, stage(readings, "gauge-readings"), ["host"], agg_exprs
    ).select(
        *TRY_KEY,
        "host",
        "samples",
        F.try_divide("cpu", "cpu_samples").alias("mean_cpu"),
        F.col("memory").alias("peak_memory"),
        F.col("io_wait").alias("peak_io_wait"),
    )


def join_memory_requests_asof(metrics: DataFrame) -> DataFrame:
    """As-of join each memory sample to the host's latest positive request at or before it, with no lookback limit."""
    is_usage = F.col("metric") == MEMORY_USED
    samples = (
        filter_finite_samples(metrics, MEMORY_USED, MEMORY_REQUESTED)
        .filter(is_usage | (F.col("value") > 0))
        .select("host", "sampled_at", is_usage.alias("is_usage"), "value")
        .distinct()
    )
    forward_filled = running(
        samples,
        ["host"],
        order=["sampled_at", "is_usage"],
        block=period_number(F.col("sampled_at"), HOUR),
        maxima={"request": F.when(~F.col("is_usage"), F.struct("sampled_at", "value"))},
    )
    return forward_filled.filter(
        F.col("is_usage") & F.col("request").isNotNull()
    ).select(
        "host",
        "sampled_at",
        F.col("value").alias("used"),
        F.col("request.value").alias("requested"),
    )


def worker_rightsizing(metrics: DataFrame) -> DataFrame:
    """Compare each host's memory usage with the memory request in effect at the time."""
    utilisation = F.col("used") / F.col("requested")
    histogram = (
        join_memory_requests_asof(metrics)
        .groupBy("host", "used")
        .agg(
            F.count("*").alias("samples"),
            F.sum(utilisation).alias("utilisation"),
            F.max(utilisation).alias("peak"),
            F.count_if(F.col("used") > F.col("requested")).alias("over_request"),
            F.max_by("requested", "sampled_at").alias("requested"),
            F.max("sampled_at").alias("sampled_at"),
        )
    )
    return (
        with_ranks(stage(histogram, "memory-histogram"), ["host"], "used", "samples")
        .groupBy("host")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("utilisation") / F.sum("samples")).alias("mean_utilisation"),
            F.max("peak").alias("peak_utilisation"),
            F.sum("over_request").alias("over_request"),
            F.max_by("requested", "sampled_at").alias("last_request"),
            nearest_rank_percentile("used", 95).alias("used_p95"),
        )
    )
