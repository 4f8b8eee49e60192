"""Executor-side delivery logic: each task sends its batches to the provider sequentially."""

import json
import logging
import random
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext

from porchlight.delivery.breaker import CircuitBreaker, SharedCircuitBreaker
from porchlight.delivery.call_log import CallLogWriter
from porchlight.delivery.journal import Receipt
from porchlight.delivery.options import Delivery
from porchlight.delivery.provider import Batch, ProviderClient
from porchlight.functions.responses import (
    PERMANENT_FAILURE,
    RETRYABLE,
    SUCCESS,
    classify_status_code,
)
from porchlight.sources.task_files import TaskFolder

# While this marker file exists in a dispatch's folder, no sender starts a new call.
HALT_MARKER = "_HALT"

# Receipt fields, excluding the batch ID, for a batch that was never submitted to the provider.
NOT_ATTEMPTED = {"outcome": "not_attempted", "opened_breaker": False, "calls": ()}

_OUTCOMES = {SUCCESS: "sent", PERMANENT_FAILURE: "rejected"} | dict.fromkeys(
    RETRYABLE, "exhausted"
)


class SenderConfig(NamedTuple):
    """Configuration shared by all senders in a wave. A breaker resets when the ``breaker_key`` values change."""

    delivery: Delivery
    senders: int
    breaker_key: Sequence[str]
    dispatch_uri: str
    receipts_uri: str
    call_log_uri: str


def send_partition(
    assignment: SenderConfig, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send a partition's batches, which arrive grouped by lane, and yield them with a JSON ``receipt`` column."""
    sender = Sender(assignment, TaskContext.get())
    log_writer = CallLogWriter(
        TaskFolder(assignment.call_log_uri), assignment.delivery.log_interval_seconds
    )
    try:
        for chunk in chunks:
            receipts = []
            for metadata, recipients in zip(
                chunk.drop_columns("recipients").to_pylist(), chunk["recipients"]
            ):
                receipt = sender.handle(metadata, recipients.values)
                log_writer.add(metadata, recipients.values.field("renter_id"), receipt)
                receipts.append(json.dumps(receipt))
            yield chunk.append_column("receipt", pa.array(receipts, pa.string()))
    finally:
        log_writer.ship()


class Sender:
    """One of a dispatch's parallel senders, with its own client, journal and rate limiter."""

    def __init__(self, assignment: SenderConfig, context: TaskContext) -> None:
        self._delivery = options = assignment.delivery
        self._dispatch = TaskFolder(assignment.dispatch_uri)
        receipts_folder = TaskFolder(assignment.receipts_uri)
        self._journal = options.journal(
            receipts_folder, context.partitionId(), context.taskAttemptId()
        )
        self._breaker_key = assignment.breaker_key
        self._sequence = None
        self._was_halted = False
        if options.probing:
            self._breaker = SharedCircuitBreaker(
                options.breaker,
                receipts_folder,
                context.partitionId(),
                assignment.senders,
            )
        else:
            self._breaker = CircuitBreaker(options.breaker)
        # Stagger the senders: each starts at its own offset and then uses an equal share of the rate limit.
        global_interval = (
            1 / options.calls_per_second if options.calls_per_second else 0.0
        )
        self._call_interval = global_interval * assignment.senders
        self._next_call_at = options.clock() + global_interval * context.partitionId()

    @cached_property
    def _client(self) -> ProviderClient:
        return self._delivery.provider()

    def handle(self, metadata: dict[str, Any], recipients: pa.StructArray) -> Receipt:
        """Send one batch unless a previous attempt already completed it or sending has been stopped."""
        key_values = [metadata[name] for name in self._breaker_key]
        if key_values != self._sequence and not self._delivery.probing:
            self._sequence, self._breaker = key_values, CircuitBreaker(
                self._delivery.breaker, metadata.get("recent_failures", ())
            )

        if receipt := self._journal.advance(metadata["batch_id"]):
            self._update_breaker(receipt)
            return receipt
        receipt = {"batch_id": metadata["batch_id"], **NOT_ATTEMPTED}
        if not self._breaker.is_open:
            rows = pa.RecordBatch.from_struct_array(recipients).to_pylist()
            batch = Batch(rows, metadata["batch_id"], metadata["run_date"])
            receipt |= self._call_until_final(metadata["campaign_id"], batch)
        if receipt["calls"]:
            self._update_breaker(receipt)
            receipt["opened_breaker"] = self._breaker.is_open
            self._record(receipt)
        return receipt

    def _call_until_final(self, campaign_id: str, batch: Batch) -> dict[str, Any]:
        """Send with retries until a response is final, the deadline is reached ('missed') or the dispatch is halted."""
        options, calls = self._delivery, []
        while not self._is_halted():
            client = self._client
            if not self._wait_for_turn():
                return {"outcome": "missed", "calls": calls}
            call, response_id = self._call(client, campaign_id, batch)
            calls.append({"attempt": len(calls), "wait_seconds": 0.0, **call})
            status_class = classify_status_code(call["status_code"])
            attempt = len(calls) - 1
            if status_class not in RETRYABLE or options.retry.is_last(attempt):
                return {
                    "outcome": _OUTCOMES[status_class],
                    "calls": calls,
                    "response_id": response_id,
                }
            delay = random.uniform(
                *options.retry.wait_bounds(attempt, status_class, call["retry_after"])
            )
            # If the delay overruns the deadline, still sleep until the deadline: the next batch must back off too.
            calls[-1]["wait_seconds"] = max(0.0, min(delay, options.seconds_left()))
            options.sleep(calls[-1]["wait_seconds"])
        return {"outcome": "halted" if calls else "not_attempted", "calls": calls}

    def _is_halted(self) -> bool:
        self._was_halted = self._was_halted or self._dispatch.has(HALT_MARKER)
        return self._was_halted

    def _call(
        self, client: ProviderClient, campaign_id: str, batch: Batch
    ) -> tuple[dict[str, Any], str | None]:
        call = {
            "attempted_at": round(self._delivery.now() * 1e6),
            "status_code": None,
            "retry_after": None,
        }
        start_time = self._delivery.clock()
        response_id = None
        try:
            response = client.send_batch(campaign_id, batch)
            call |= {
                "status_code": int(response.status_code),
                "retry_after": _get_retry_after(response),
            }
            response_id = _text_or_none(getattr(response, "response_id", None))
        except Exception as exc:
            call["error"] = _format_exception(exc)
        return (
            call | {"latency_ms": (self._delivery.clock() - start_time) * 1000},
            response_id,
        )

    def _wait_for_turn(self) -> bool:
        """Throttle to the rate limit, then return whether a call can still start before the deadline."""
        if self._call_interval and self._delivery.seconds_left() > 0:
            now = self._delivery.clock()
            if now < self._next_call_at:
                self._delivery.sleep(self._next_call_at - now)
            self._next_call_at = max(now, self._next_call_at) + self._call_interval
        return self._delivery.seconds_left() > 0

    def _update_breaker(self, receipt: Receipt) -> None:
        if receipt["outcome"] in _OUTCOMES.values():
            self._breaker.record(
                receipt["outcome"] != "sent", receipt["calls"][-1]["attempted_at"]
            )
        if self._breaker.is_open and self._delivery.probing:
            self._dispatch.replace(HALT_MARKER, ["The circuit breaker is open."])

    def _record(self, receipt: Receipt) -> None:
        try:
            self._journal.record(receipt)
        except OSError as exc:
            # If the provider accepted the batch but the receipt was not persisted, a rerun may send a duplicate.
            duplicate_risk = receipt["outcome"] == "sent"
            logging.getLogger(__name__).error(
                "No receipt for batch %s (duplicate risk: %s): %s",
                receipt["batch_id"],
                duplicate_risk,
                exc,
            )
            if duplicate_risk:
                receipt["outcome"] = "persist_failed"
                receipt["calls"][-1]["error"] = _format_exception(exc)


def _get_retry_after(response: Any) -> str | None:
    headers = getattr(response, "headers", None)
    return _text_or_none(
        headers.get("Retry-After") if hasattr(headers, "get") else None
    )


def _text_or_none(value: Any) -> str | None:
    return None if value is None else str(value)


def _format_exception(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"
