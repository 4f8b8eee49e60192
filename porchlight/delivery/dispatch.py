"""Dispatch execution and recovery. A dispatch sends a fixed set of batches to the provider in one pass.

Each dispatch has a directory with the staged ``batches``, the senders' ``receipts`` and the ``outcomes``. It is
published once its accepted batches are in the ledger, so an unpublished directory indicates an interrupted dispatch.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from porchlight.delivery.call_log import extract_call_log
from porchlight.delivery.options import Delivery
from porchlight.delivery.sender import (
    HALT_MARKER,
    NOT_ATTEMPTED,
    SenderConfig,
    send_partition,
)
from porchlight.functions.values import sum_if
from porchlight.operators.calls import derive_call_events
from porchlight.operators.reports import to_reports
from porchlight.session import run_concurrently
from porchlight.sources.appendable import collect_run_dates
from porchlight.sources.folders import Folder
from porchlight.sources.lease import SupersededError
from porchlight.sources.schemas import LANE_KEY, RUN_KEY
from porchlight.sources.store import Store
from porchlight.sources.tables import create_parameter_df
from porchlight.sources.task_files import map_in_tasks

_BATCH_COLUMNS = [*LANE_KEY, "batch_id", "recipients"]
_BATCH_FIELDS = (
    "campaign_id string, run_date date, dag_run_id string, lane int, batch_id bigint, "
    "recipients array<struct<renter_id: string>>"
)
_RECEIPT_FIELDS = (
    "outcome string, opened_breaker boolean, response_id string, calls array<struct<attempt: int, "
    "attempted_at: bigint, status_code: int, retry_after: string, latency_ms: double, error: string, "
    "wait_seconds: double>>"
)
_BATCH_IDS_PER_DISPATCH = 1 << 36


class Dispatch:
    """Stages batches for :meth:`send` followed by :meth:`close`. The caller must hold the lease and have run recovery.

    ``batches`` must contain the lane key, a unique ``batch_id`` and ``recipients``, and may include ``wave``.
    ``run_dates`` lists every run date in it. With ``renumber``, ids are offset by :attr:`first_batch_id`: each
    dispatch takes its store's next id range, and each store's base offset is a hash of its URI.
    """

    def __init__(
        self,
        store: Store,
        batches: DataFrame,
        run_dates: Sequence[date],
        delivery: Delivery,
        renumber: bool = False,
    ) -> None:
        speculation_enabled = (
            store.spark.sparkContext.getConf().get("spark.speculation", "false").lower()
            == "true"
        )
        if speculation_enabled and not delivery.allow_speculation:
            raise RuntimeError(
                "Under spark.speculation every slow sender may repeat a batch; turn it off to send"
            )
        store.lease.check()
        self._store = store
        self._run_dates = run_dates
        self._delivery = replace(delivery, review=None)
        self._version = store.dispatches.draft()
        self._folder = self._version.folder.create()
        self.outcomes_folder = (self._folder / "outcomes").create()

        base_offset = (
            int.from_bytes(hashlib.sha256(store.root.uri.encode()).digest()[:8]) >> 2
        )
        self.first_batch_id = (
            base_offset + self._version.number * _BATCH_IDS_PER_DISPATCH
            if renumber
            else 0
        )
        partition_cols = ("wave",) if "wave" in batches.columns else ()
        numbered = batches.withColumn(
            "batch_id", F.col("batch_id") + self.first_batch_id
        )
        self.batches = (self._folder / "batches").write(
            numbered.select(*_BATCH_COLUMNS, *partition_cols), partition_cols
        )
        if delivery.review:
            delivery.review(self.batches)

    def send(
        self,
        batches: DataFrame | None = None,
        *,
        wave: int = 1,
        lanes: int | None = None,
        keep_lanes_together: bool = True,
        breaker_key: Sequence[str] = ("campaign_id",),
    ) -> DataFrame:
        """Send the staged batches, or a subset as one ``wave``, and return the persisted outcomes.

        Each batch is returned with its ``calls``, ``response_id``, ``opened_breaker`` and an ``outcome``: 'sent',
        'persist_failed', 'rejected', 'exhausted', 'missed', 'halted' or 'not_attempted'. Reading them never resends.
        A lane continued from an earlier wave carries ``recent_failures``, the failure flags of its latest batches.

        Args:
            lanes: Number of lanes, if known. Avoids starting idle senders.
            keep_lanes_together: Send each lane in order from one task. Otherwise batches are distributed evenly.
            breaker_key: Columns that scope a sender's circuit breaker state.
        """
        num_senders = (
            self._delivery.senders or self._store.spark.sparkContext.defaultParallelism
        )
        num_senders = min(num_senders, lanes or num_senders)
        # Assign each campaign's lanes to senders round-robin. Partitioning is deterministic and each partition is fully
        # sorted, so a retried task gets the same batches in the same order.
        partition_key = (
            F.hash("campaign_id").cast("bigint") + F.col("lane")
            if keep_lanes_together
            else F.hash("batch_id")
        )
        pending = self.batches if batches is None else batches
        partitioned = pending.repartitionById(
            num_senders, F.pmod(partition_key, F.lit(num_senders)).cast("int")
        )
        sorted_batches = partitioned.sortWithinPartitions(
            "campaign_id", "lane", "batch_id"
        )

        folders = (
            self._folder,
            self._folder / f"receipts/wave-{wave}",
            self._store.calls.folder,
        )
        sender_config = SenderConfig(
            self._delivery,
            num_senders,
            breaker_key,
            *(folder.create().uri for folder in folders),
        )
        schema = StructType(
            [*sorted_batches.schema, StructField("receipt", StringType())]
        )
        # Any job that acquires the lease after this check will find this dispatch and halt it.
        self._store.lease.check()
        batch_receipts = map_in_tasks(
            sorted_batches, partial(send_partition, sender_config), schema
        )
        return _store_outcomes(self.outcomes_folder / f"wave-{wave}", batch_receipts)

    def hold_back(self, batches: DataFrame) -> None:
        """Record the given batches as 'not_attempted' without starting a sender."""
        unsent = batches.withColumn("receipt", F.lit(json.dumps(NOT_ATTEMPTED)))
        _store_outcomes(self.outcomes_folder / "held-back", unsent)

    def outcomes(self) -> DataFrame:
        """Return the outcomes written so far, with recipients pruned to their ids."""
        return scan_outcomes(self._store, [self.outcomes_folder])

    def close(self) -> DataFrame:
        """Record accepted batches in the ledger, append call events, publish the dispatch and return all outcomes."""
        store, outcomes = self._store, self.outcomes()
        store.lease.check()
        if store.dispatches.numbered(self._version.number).note is not None:
            raise SupersededError("A later send has taken over this dispatch")
        run_concurrently(
            store.spark,
            lambda: store.ledger.record(
                _build_ledger_entries(outcomes), self._run_dates
            ),
            lambda: store.send_events.append(
                derive_call_events(extract_call_log(outcomes), self._delivery.retry)
            ),
        )
        self._version.publish(
            outcomes="outcomes", run_dates=list(map(str, self._run_dates))
        )
        return outcomes


def recover_dispatches(store: Store) -> None:
    """Halt interrupted dispatches and replay their receipts into the ledger, the logs and a 'failed' report."""
    interrupted = list(
        takewhile(lambda version: version.note is None, store.dispatches.newest_first())
    )
    for version in reversed(interrupted):
        # The job may only be stalled, and tasks can outlive it. The marker stops them before their next provider call.
        version.folder.put_text(HALT_MARKER, "A later send has taken over.")
        receipts_folder = version.folder / "receipts"
        output_name = f"recovered-{uuid.uuid4().hex}"
        if not receipts_folder.exists():
            version.publish(outcomes=None)
            continue
        files = store.spark.read.text(
            receipts_folder.path, wholetext=True, recursiveFileLookup=True
        )
        receipts = files.select(F.explode(F.split("value", "\n")).alias("receipt"))
        receipts = receipts.withColumn(
            "batch_id", F.from_json("receipt", "batch_id bigint")["batch_id"]
        )
        staged = store.spark.read.schema(_BATCH_FIELDS).parquet(
            (version.folder / "batches").path
        )
        outcomes = _store_outcomes(
            version.folder / output_name, staged.join(receipts, "batch_id")
        )
        if run_dates := collect_run_dates(outcomes):
            run_concurrently(
                store.spark,
                partial(
                    store.ledger.record, _build_ledger_entries(outcomes), run_dates
                ),
                partial(store.reports.append, build_stopped_run_reports(outcomes)),
                partial(store.calls.append, extract_call_log(outcomes)),
                partial(
                    store.send_events.record,
                    derive_call_events(extract_call_log(outcomes)),
                    run_dates,
                ),
            )
        version.publish(outcomes=output_name, run_dates=list(map(str, run_dates)))


def read_outcomes(store: Store, run_dates: Sequence[date] | None = None) -> DataFrame:
    """Read outcomes (recipient ids only) of completed and recovered dispatches, or those overlapping ``run_dates``."""
    versions = (
        version for version in store.dispatches.published() if version.note["outcomes"]
    )
    if run_dates is not None:
        days = set(map(str, run_dates))
        versions = (
            version
            for version in versions
            if days.intersection(version.note.get("run_dates", days))
        )
    return scan_outcomes(
        store, [version.folder / version.note["outcomes"] for version in versions]
    )


def scan_outcomes(store: Store, folders: Sequence[Folder]) -> DataFrame:
    """Read outcomes from the given dispatch directories in a single scan."""
    schema = f"{_BATCH_FIELDS}, {_RECEIPT_FIELDS}"
    if not folders:
        return create_parameter_df(store.spark, [], schema)
    return store.spark.read.schema(schema).parquet(
        *(folder.path for folder in folders), recursiveFileLookup=True
    )


def explode_recipient_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row per batch and recipient, with the batch's ``outcome``, ``response_id`` and number of ``calls``."""
    renter_id = F.explode("recipients.renter_id").alias("renter_id")
    return outcomes.select(
        *LANE_KEY,
        "batch_id",
        renter_id,
        "outcome",
        "response_id",
        F.size("calls").alias("calls"),
    )


def build_stopped_run_reports(
    outcomes: DataFrame, stop_condition: Column | None = None
) -> DataFrame:
    """Build a 'failed' report per run, limited to runs with a batch matching ``stop_condition`` if given."""
    runs = outcomes.groupBy(RUN_KEY).agg(
        F.sum(F.size("recipients")).alias("audience_count"),
        count_recipients_where(was_sent()).alias("total_sent"),
        count_recipients_where(~was_sent()).alias("total_failed"),
        (F.lit(True) if stop_condition is None else F.bool_or(stop_condition)).alias(
            "stopped"
        ),
    )
    return to_reports(runs.filter("stopped").withColumn("status", F.lit("failed")))


def count_recipients_where(condition: Column) -> Column:
    """Return an aggregate expression that counts recipients in batches matching ``condition``."""
    return sum_if(condition, F.size("recipients"))


def was_sent() -> Column:
    """Return a predicate for batches that were accepted and recorded."""
    return F.col("outcome") == "sent"


def _store_outcomes(folder: Folder, batch_receipts: DataFrame) -> DataFrame:
    """Write batches with their parsed receipts. This is the only Spark action run on a plan that sends messages."""
    parsed = batch_receipts.withColumn(
        "receipt", F.from_json("receipt", _RECEIPT_FIELDS)
    )
    return folder.write(parsed.select(*_BATCH_COLUMNS, "receipt.*"))


def _build_ledger_entries(outcomes: DataFrame) -> DataFrame:
    return explode_recipient_outcomes(outcomes.filter(was_sent())).dropna(
        subset="renter_id"
    )
