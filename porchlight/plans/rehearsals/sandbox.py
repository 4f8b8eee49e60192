"""Dry-run helpers: temporary store setup, a fake clock, and fake providers that log their calls."""

import json
import time
import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.provider import Batch, Response
from porchlight.delivery.send import read_recipients
from porchlight.operators.audience import select_audience
from porchlight.operators.batching import mark_already_sent
from porchlight.session import run_concurrently
from porchlight.sources.store import Store
from porchlight.sources.tables import read_audience_sources, read_table
from porchlight.sources.task_files import TaskFolder

CRASH_MARKER = "_CRASHED"
_RECORD_SCHEMA = (
    "campaign_id string, run_date date, caller string, called_at double, response_id string, "
    "queued array<struct<renter_id: string, phone: string, idempotency_key: string>>"
)


class SimulatedCrash(BaseException):
    """Simulates a sender process crash. Retry loops do not catch it, so the task and the job fail."""


class FakeClock:
    """A clock in epoch seconds that advances only on ``sleep``. Each task gets its own copy."""

    def __init__(self, start: datetime) -> None:
        self._seconds = start.replace(tzinfo=UTC).timestamp()

    def now(self) -> float:
        return self._seconds

    def sleep(self, seconds: float) -> None:
        self._seconds += seconds


class ProviderCallLog:
    """Log of the calls received and messages queued by fake providers, stored separately from the senders' output."""

    def __init__(self, store: Store) -> None:
        self.folder = (store.root / "provider_record").create()

    def calls(self) -> DataFrame:
        return self.folder.spark.read.schema(_RECORD_SCHEMA).json(self.folder.path)

    def messages(self) -> DataFrame:
        return self.calls().select("*", F.inline("queued")).drop("queued")


class RecordingProvider:
    """Accepts and logs every batch. With ``crash_after``, all senders crash once any has sent that many batches."""

    def __init__(
        self, log_uri: str, caller: str | None = None, crash_after: int | None = None
    ) -> None:
        self._record = TaskFolder(log_uri)
        self._caller = caller
        self._crash_after = crash_after
        self._accepted = 0

    def send_batch(self, campaign_id: str, recipients: Batch) -> Response:
        if self._crash_after and (
            self._accepted == self._crash_after or self._record.has(CRASH_MARKER)
        ):
            self._record.replace(CRASH_MARKER, [])
            raise SimulatedCrash
        self._accepted += 1
        return Response(
            200,
            response_id=self._note(
                campaign_id, recipients.run_date, recipients, time.time()
            ),
        )

    def _note(
        self, campaign_id: str, run_date: date, queued: list[dict], called_at: float
    ) -> str:
        """Log a call and its queued messages under a new response id, and return that id."""
        response_id = uuid.uuid4().hex
        call = {
            "campaign_id": campaign_id,
            "run_date": str(run_date),
            "caller": self._caller,
            "called_at": called_at,
        }
        self._record.replace(
            f"{response_id}.json",
            [json.dumps(call | {"response_id": response_id, "queued": queued})],
        )
        return response_id


class SlowProvider(RecordingProvider):
    """Takes ``call_seconds`` per call on a fake clock. Returns 429 with a two-minute Retry-After until ``busy_until``."""

    def __init__(
        self, log_uri: str, clock: FakeClock, call_seconds: float, busy_until: datetime
    ) -> None:
        super().__init__(log_uri)
        self._clock = clock
        self._call_seconds = call_seconds
        self._busy_until = FakeClock(busy_until).now()

    def send_batch(self, campaign_id: str, recipients: Batch) -> Response:
        is_throttled = self._clock.now() < self._busy_until
        response_id = self._note(
            campaign_id,
            recipients.run_date,
            [] if is_throttled else recipients,
            self._clock.now(),
        )
        self._clock.sleep(self._call_seconds)
        return (
            Response(429, {"Retry-After": "120"})
            if is_throttled
            else Response(200, response_id=response_id)
        )


class LostResponseProvider(RecordingProvider):
    """Queues messages but drops each batch's first response. Retries are deduplicated by idempotency key, if present."""

    def __init__(self, log_uri: str) -> None:
        super().__init__(log_uri)
        self._batch_id = None
        self._keys = None
        self._response_id = None

    def send_batch(self, campaign_id: str, recipients: Batch) -> Response:
        keys = [recipient.get("idempotency_key") for recipient in recipients]
        if not all(keys) or keys != self._keys:
            self._keys, self._response_id = (
                keys,
                super().send_batch(campaign_id, recipients).response_id,
            )
        if recipients.batch_id != self._batch_id:
            self._batch_id = recipients.batch_id
            raise TimeoutError("the reply was lost")
        return Response(200, response_id=self._response_id)


def copy_history(store: Store, data_dir: str) -> Store:
    """Seed a new store with exact copies of the ledger and run reports in ``data_dir``."""
    run_concurrently(
        store.spark,
        lambda: store.ledger.seed(read_table(store.spark, data_dir, "sent_ledger")),
        lambda: store.reports.seed(read_table(store.spark, data_dir, "campaign_runs")),
    )
    return store


def prepare_send(
    store: Store, data_dir: str, campaign_ids: list[str], run_date: date
) -> DataFrame:
    """Seed a new store with the ledger and each campaign's audience snapshot for the run date.

    Returns the recipients with an ``already_sent`` flag reflecting the ledger before the send.
    """
    spark = store.spark

    def save_audiences() -> None:
        audience = select_audience(*read_audience_sources(spark, data_dir), run_date)
        snapshot_keys = {
            "campaign_id": F.explode(F.lit(campaign_ids)),
            "run_date": F.lit(run_date),
        }
        store.snapshots.save_all(
            audience.withColumns(snapshot_keys), campaign_ids, [run_date]
        )

    def copy_ledger() -> None:
        # Only the run date's entries are counted, so deduplicate just those and avoid shuffling the other dates.
        ledger = read_table(spark, data_dir, "sent_ledger")
        is_run_date = F.col("run_date") == run_date
        store.ledger.seed(
            ledger.filter(~is_run_date).unionByName(
                ledger.filter(is_run_date).distinct()
            )
        )

    run_concurrently(spark, save_audiences, copy_ledger)
    recipients = read_recipients(store, campaign_ids, run_date)
    return mark_already_sent(
        recipients, store.ledger.already_sent(campaign_ids, run_date)
    )
