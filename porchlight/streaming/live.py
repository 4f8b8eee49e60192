"""Stored tables maintained incrementally by streaming aggregations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.times import MICROSECOND, period_number
from porchlight.operators.skew import broadcast_if_small
from porchlight.session import session_settings
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.store import Store

# State grows with key cardinality, so default to on-disk RocksDB state, upload only the changelog with each batch,
# and disable row counting, which costs an extra read per write. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """Passes each micro-batch's updated rows to ``apply_batch``, which upserts them unchanged by default.

    Writes must be idempotent, as a batch may be replayed after a crash. Rows with complete values can be rewritten.
    For increments, ``apply_batch`` also receives the ``micro_batch`` ID, which :func:`merge_increment` uses to detect
    replays. The table is therefore tied to its checkpoint: use a new store to start from scratch.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        updates_df: DataFrame,
        apply_batch: Callable[..., Any] = KeyedTable.upsert,
    ) -> None:
        self._table = store.keyed(name, key)
        self._checkpoint = store.root / "checkpoints" / name
        self._updates = updates_df
        self._apply = apply_batch

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        spark = self._updates.sparkSession
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self._updates.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint.path)
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(
                    self._table, batch_df, micro_batch=batch_id
                )
            )
        )
        # A query copies the session config at startup, so the overrides are only needed until then.
        with session_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def exists(self) -> bool:
        """Return whether any micro-batch has completed."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table.read()


def with_event_time(
    rows: DataFrame, time_column: str, max_lateness: str | None
) -> DataFrame:
    """Add ``event_time``: ``time_column`` as a timezone-aware timestamp, the only type that watermarks support.

    Without ``max_lateness`` no watermark is set, so late rows are always counted and state is never evicted.
    """
    event_time_df = rows.withColumn(
        "event_time", F.timestamp_micros(period_number(F.col(time_column), MICROSECOND))
    )
    return (
        event_time_df.withWatermark("event_time", max_lateness)
        if max_lateness
        else event_time_df
    )


def aggregate_with_new_flag(
    rows: DataFrame, dedup_key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key in each micro-batch, with running aggregates and an ``is_new`` flag for first-seen keys.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine, so all copies of a heavily duplicated
    row would be shuffled to one task. The micro-batch timestamp is checkpointed, so the flag is stable on replay.
    """
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    return (
        rows.withColumn("seen_at", F.current_timestamp())
        .groupBy(*dedup_key)
        .agg(is_new, *agg_exprs)
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def merge_partial_aggregates(
    partials_df: DataFrame,
    key: Sequence[str | Column],
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    """Group by ``key`` and compute each column in ``merge_exprs`` with its aggregate expression."""
    return partials_df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in merge_exprs.items())
    )


def merge_increment(
    table: KeyedTable,
    increment_df: DataFrame,
    merge_exprs: Mapping[str, Column],
    micro_batch: int,
    time: str | None = None,
) -> DataFrame:
    """Idempotently merge a micro-batch's partial aggregates into the table and return the rows for the affected keys.

    If ``time`` names a timestamp column in the key, stored files outside the increment's time range are skipped.
    """
    partials_df = increment_df
    if table.exists():
        existing_df = table.read(
            matching=broadcast_if_small(increment_df.select(table.key))
        )
        if time:
            existing_df = existing_df.filter(
                F.col(time).between(*time_range(increment_df, time))
            )
        if table.progress().get("micro_batch") == micro_batch:
            return existing_df
        partials_df = increment_df.unionByName(existing_df.select(increment_df.columns))
    return table.upsert(
        merge_partial_aggregates(partials_df, table.key, merge_exprs),
        micro_batch=micro_batch,
    )


def time_range(rows: DataFrame, time: str) -> list[Column]:
    """Return the min and max of ``time`` as literals for predicate pushdown, or null literals for empty input."""
    bounds = rows.agg(F.min(time).cast("string"), F.max(time).cast("string")).first()
    return [F.lit(bound).cast("timestamp_ntz") for bound in bounds]
