"""The provider client interface and a fake implementation for dry runs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, Protocol


class Batch(list):
    """The recipients of one request, as plain dicts. Clients can identify it by ``batch_id`` and ``run_date``."""

    def __init__(
        self, recipients: Sequence[dict[str, Any]], batch_id: int, run_date: date
    ) -> None:
        super().__init__(recipients)
        self.batch_id = batch_id
        self.run_date = run_date


@dataclass(frozen=True)
class Response:
    """A provider response. Any object with a ``status_code`` also works, such as an HTTP library's response.

    ``response_id`` is the provider's identifier for the request and is stored in the receipt for reconciliation.
    """

    status_code: int
    headers: Mapping[str, str] = field(default_factory=dict)
    response_id: str | None = None


class ProviderClient(Protocol):
    """A connection to the provider. It accepts or rejects a batch atomically, or raises if there is no response."""

    def send_batch(
        self, campaign_id: str, recipients: list[dict[str, Any]]
    ) -> Response: ...


ScriptedResponse = int | Response | BaseException


class ScriptedProvider:
    """A fake provider that sends nothing. ``script`` returns a batch's responses in call order; the last repeats."""

    def __init__(
        self, script: Callable[[str, Batch], Sequence[ScriptedResponse]]
    ) -> None:
        self._script = script
        self._batch_id = None
        self._calls = 0

    def send_batch(self, campaign_id: str, recipients: Batch) -> Response:
        self._calls = self._calls + 1 if recipients.batch_id == self._batch_id else 1
        self._batch_id = recipients.batch_id
        response = self._script(campaign_id, recipients)[: self._calls][-1]
        if isinstance(response, BaseException):
            raise response.with_traceback(None)
        return Response(response) if isinstance(response, int) else response
