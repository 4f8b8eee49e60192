"""Provider call logs in the ``send_attempts`` schema, consumed by monitors and audits.

If a batch was not sent or failed to persist, its last call lists the recipients so they can be retried later.
"""

import logging
import time
import uuid
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from porchlight.delivery.journal import Receipt
from porchlight.functions.times import MICROSECOND, period_start
from porchlight.sources.schemas import TABLE_SCHEMAS
from porchlight.sources.task_files import TaskFolder

_SCHEMA = to_arrow_schema(TABLE_SCHEMAS["send_attempts"])


def extract_call_log(outcomes: DataFrame) -> DataFrame:
    """Explode a dispatch's persisted outcomes into one row per provider call."""
    calls = outcomes.withColumns(
        {"batch_size": F.size("recipients"), "last_attempt": F.size("calls") - 1}
    )
    needs_retry = (F.col("outcome") != "sent") & (
        F.col("attempt") == F.col("last_attempt")
    )
    return (
        calls.select("*", F.inline("calls"))
        .withColumn("attempted_at", period_start(F.col("attempted_at"), MICROSECOND))
        .withColumn("renter_ids", F.when(needs_retry, F.col("recipients.renter_id")))
        .select(TABLE_SCHEMAS["send_attempts"].names)
    )


class CallLogWriter:
    """Buffers a sender's calls and periodically flushes them to new Parquet files for streaming readers.

    A retried task logs its earlier calls again; readers deduplicate them.
    """

    def __init__(self, folder: TaskFolder, interval_seconds: float) -> None:
        self._folder = folder
        self._interval_seconds = interval_seconds
        self._shipped_at = time.monotonic()
        self._rows: list[dict[str, Any]] = []

    def add(
        self, labels: dict[str, Any], renter_ids: pa.Array, receipt: Receipt
    ) -> None:
        """Buffer a completed batch's calls and flush if the interval has elapsed."""
        self._rows += [
            labels | call | {"batch_size": len(renter_ids)} for call in receipt["calls"]
        ]
        if receipt["calls"] and receipt["outcome"] != "sent":
            self._rows[-1]["renter_ids"] = renter_ids.to_pylist()
        if time.monotonic() - self._shipped_at >= self._interval_seconds:
            self.ship()

    def ship(self) -> None:
        """Flush buffered rows. A write failure must not abort the send, so the rows stay buffered on error."""
        self._shipped_at = time.monotonic()
        if not self._rows:
            return
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(self._rows, _SCHEMA), buffer)
        try:
            self._folder.replace(
                f"calls-{uuid.uuid4().hex}.parquet", [buffer.getvalue()]
            )
            self._rows = []
        except OSError as exc:
            logging.getLogger(__name__).error(
                "Could not log %s calls: %s", len(self._rows), exc
            )
