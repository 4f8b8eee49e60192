"""Configuration for message delivery."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from porchlight.delivery.journal import Journal
from porchlight.delivery.provider import (
    ScriptedResponse,
    Batch,
    ProviderClient,
    ScriptedProvider,
)
from porchlight.functions.responses import RetryPolicy
from porchlight.operators.batching import (
    BATCH_SIZE,
    BATCHES_PER_LANE,
    required_lane_count,
)
from porchlight.operators.provider_health import BreakerRule
from porchlight.sources.appendable import Scope
from porchlight.sources.task_files import TaskFolder


@dataclass(frozen=True)
class Probing:
    """Settings for a shared circuit breaker that, once open, pauses all senders until a probe batch succeeds.

    A send stops after ``max_probes`` consecutive failed probes. It can recover from any number of shorter outages.
    """

    cooldown_seconds: float = 60.0
    max_probes: int = 30
    wait: Callable[[float], None] = time.sleep


@dataclass(frozen=True)
class Delivery:
    """Configuration for a send.

    Attributes:
        provider: Client factory. It is pickled and called once in each sender task.
        scope: Deduplication scope: a renter receives the campaign once per ``run_date`` or once per ``campaign``.
        payload: Snapshot columns sent to the provider for each recipient, in addition to ``renter_id``.
        idempotency_keys: Whether to add an ``idempotency_key`` matching the scope to each recipient.
        batches_per_wave: Maximum batches per lane assigned to a task when resending with a circuit breaker.
        min_lanes: Minimum lanes per campaign, so that even a small audience is distributed across several senders.
        senders: Maximum number of tasks calling the provider concurrently. None means one per core and requires a
            rate limit, so that provider load never scales with cluster size.
        calls_per_second: Global rate limit across all senders, including retries.
        breaker: Circuit breaker rule. When too many batches fail, it stops a sender's share of a campaign, or all
            senders if ``probing`` is set.
        deadline: Cutoff for starting calls, measured by ``now``. A naive datetime is treated as UTC.
        review: Callback that receives the staged batches before their first call. It may block for approval, or
            raise to abort.
        log_interval_seconds: How often each sender flushes its recent calls to the store's call log.
        allow_speculation: Allow sending under ``spark.speculation``, where each speculative task may duplicate a batch.
        journal: Factory for a sender's receipt journal.
    """

    provider: Callable[[], ProviderClient]
    scope: Scope = "run_date"
    payload: tuple[str, ...] = ("phone",)
    idempotency_keys: bool = False
    batch_size: int = BATCH_SIZE
    batches_per_lane: int = BATCHES_PER_LANE
    batches_per_wave: int = 10_000
    min_lanes: int = 1
    senders: int | None = 4
    calls_per_second: float | None = None
    retry: RetryPolicy = RetryPolicy()
    breaker: BreakerRule | None = None
    probing: Probing | None = None
    deadline: datetime | None = None
    review: Callable[[DataFrame], None] | None = None
    log_interval_seconds: float = 10.0
    allow_speculation: bool = False
    journal: Callable[[TaskFolder, int, int], Journal] = Journal
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.monotonic
    now: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        if (
            min(
                self.batch_size,
                self.batches_per_lane,
                self.batches_per_wave,
                self.min_lanes,
            )
            < 1
        ):
            raise ValueError(
                "batch_size, batches_per_lane, batches_per_wave and min_lanes must be at least 1"
            )
        if any(
            limit is not None and limit <= 0
            for limit in (self.senders, self.calls_per_second)
        ):
            raise ValueError("senders and calls_per_second must be positive if given")
        if self.senders is None and self.calls_per_second is None:
            raise ValueError(
                "Limit the load on the provider by senders or calls_per_second"
            )
        if self.probing and not self.breaker:
            raise ValueError("Probing needs a breaker")

    def lanes_for(self, recipient_count: int) -> int:
        """Return the number of lanes for a campaign of the given size."""
        return max(
            self.min_lanes,
            required_lane_count(
                recipient_count, self.batch_size, self.batches_per_lane
            ),
        )

    def seconds_left(self) -> float:
        """Return the seconds remaining until the deadline, or infinity if none is set."""
        if self.deadline is None:
            return math.inf
        return (
            self.deadline.replace(tzinfo=self.deadline.tzinfo or UTC).timestamp()
            - self.now()
        )


def build_dry_run_options(
    script: (
        Callable[[str, Batch], Sequence[ScriptedResponse]] | Sequence[ScriptedResponse]
    ) = (200,),
    **overrides: Any,
) -> Delivery:
    """Build options that send to a :class:`ScriptedProvider` on all cores, logging waits without sleeping.

    ``script`` is either a function of campaign ID and batch, or a single list of responses used for every batch.
    """
    get_responses = script if callable(script) else lambda campaign_id, batch: script
    dry_run_defaults = {
        "provider": partial(ScriptedProvider, get_responses),
        "sleep": lambda _: None,
        "allow_speculation": True,
    }
    return Delivery(
        **(
            dry_run_defaults
            | {"senders": None, "calls_per_second": math.inf}
            | overrides
        )
    )
