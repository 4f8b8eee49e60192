"""Worker resource usage and capacity planning jobs."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import workers
from porchlight.sources.tables import read_table, read_tables


def task_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate host metrics over the duration of each task try.

    Mean CPU, peak memory and peak I/O wait show which campaign steps need a larger worker. Metrics are host-level,
    so overlapping tries share the same samples.
    """
    return workers.task_resource_usage(
        *read_tables(spark, data_dir, "task_runs", "worker_metrics")
    )


def worker_rightsizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used versus requested memory per host.

    Each sample is compared with the request in effect at the time. Low utilisation indicates overprovisioning,
    ``over_request`` indicates eviction risk, and the exact ``used_p95`` is a starting point for a new request.
    """
    return workers.worker_rightsizing(read_table(spark, data_dir, "worker_metrics"))
