"""Replay historical data through a streaming job to reproduce its output or backtest new rules."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators.skew import file_count
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table, table_folder
from porchlight.streaming.live import LiveTable

# The minimum avoids the overhead of tiny tasks; the maximum limits the state size per task.
MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 5_000_000


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_live_table: Callable[[DataFrame, Store], LiveTable],
    columns: Sequence[str] = ("*",),
    *,
    in_place: bool,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a source table through a streaming job in a temporary store and return the final output table.

    Rows are processed in about ``num_batches`` micro-batches. ``in_place`` streams the table's own files, oldest
    first, which suits tables with many files. Otherwise the table is first copied into equally sized files, and rows
    arrive roughly in stored order. The job is stopped after its first micro-batch and resumed from its checkpoint, so
    every replay also exercises checkpoint recovery.
    """
    store = Store(spark)
    source_dir = table_folder(spark, data_dir, table_name)
    history_df = read_table(spark, data_dir, table_name).select(*columns)
    row_count = history_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(num_cores, ceil(row_count / MIN_ROWS_PER_TASK)),
        row_count // MAX_ROWS_PER_TASK,
    )

    if not in_place:
        source_dir = store.root / table_name
        history_df.write.option(
            "maxRecordsPerFile", ceil(row_count / num_batches / num_tasks)
        ).parquet(source_dir.path)
        history_df = spark.read.schema(history_df.schema).parquet(source_dir.path)

    stream_reader = spark.readStream.option(
        "maxFilesPerTrigger", ceil(file_count(history_df) / num_batches)
    )
    live_table = build_live_table(
        stream_reader.schema(history_df.schema)
        .parquet(source_dir.path)
        .select(history_df.columns),
        store,
    )
    _run_first_micro_batch(live_table, num_tasks)
    live_table.catch_up(num_tasks)
    return live_table.read()


def _run_first_micro_batch(live_table: LiveTable, state_partitions: int) -> None:
    # A processing-time trigger fires immediately and then sleeps. Unlike ``once``, it respects ``maxFilesPerTrigger``.
    query = live_table.start(state_partitions, processingTime="36500 days")
    try:
        while query.lastProgress is None and not query.awaitTermination(timeout=0.05):
            pass
    finally:
        query.stop()
