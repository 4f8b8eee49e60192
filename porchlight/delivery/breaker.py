"""Circuit breakers used by sender tasks."""

import json
from collections import deque
from collections.abc import Iterable

from porchlight.operators.provider_health import BreakerRule
from porchlight.sources.task_files import TaskFolder


class CircuitBreaker:
    """Sliding-window circuit breaker over one sender's batch results. Never opens if ``rule`` is None."""

    def __init__(
        self, rule: BreakerRule | None, recent_failures: Iterable[bool] = ()
    ) -> None:
        self._rule = rule
        self._own = deque(
            ([0, failed] for failed in recent_failures), rule.window if rule else 0
        )
        self.is_open = False

    def record(self, failed: bool, timestamp: int) -> None:
        """Record a batch result and update the breaker state."""
        if self._rule:
            self._own.append([timestamp, failed])
            recent = self._recent_failures()
            self.is_open = (
                len(recent) == self._rule.window and sum(recent) >= self._rule.failures
            )

    def _recent_failures(self) -> list[bool]:
        return [failed for _, failed in self._own]


class SharedCircuitBreaker(CircuitBreaker):
    """Circuit breaker over the batch results of all senders, ordered by each batch's last call time.

    Each sender writes its recent results to its own file, and reads the other files only while its own window contains
    a failure. Three senders with one failure each can therefore trip a threshold of three consecutive failures.
    """

    def __init__(
        self, rule: BreakerRule, folder: TaskFolder, sender: int, senders: int
    ) -> None:
        super().__init__(rule)
        self._folder = folder
        self._others = [f"_recent-{sender_id:05}" for sender_id in range(senders)]
        self._name = self._others.pop(sender)

    def _recent_failures(self) -> list[bool]:
        results = list(self._own)
        self._folder.replace(self._name, [json.dumps(results)])
        if any(failed for _, failed in results):
            for name in filter(self._folder.has, self._others):
                results += json.loads(self._folder.read_text(name))
        return [failed for _, failed in sorted(results, key=lambda result: result[0])][
            -self._rule.window :
        ]
