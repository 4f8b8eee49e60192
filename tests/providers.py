"""Test provider clients. Clients run in separate processes, so their calls are recorded in files."""

import json
import sys
import time
import uuid
from collections import Counter
from pathlib import Path

from pyspark import cloudpickle

from porchlight.delivery.options import Delivery, build_dry_run_options
from porchlight.delivery.provider import ScriptedProvider

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def accepting_provider() -> ScriptedProvider:
    return ScriptedProvider(lambda campaign_id, batch: [200])


class DeliverySpy:
    """Builds delivery options that record every provider call and sleep."""

    def __init__(self, base_dir: Path) -> None:
        self._folder = base_dir / f"witness-{uuid.uuid4().hex}"
        self._folder.mkdir()

    def delivery(self, script=(200,), **options) -> Delivery:
        def record_call(campaign_id, batch):
            self._note("call", {"campaign_id": campaign_id, "recipients": batch})
            return script(campaign_id, batch) if callable(script) else script

        return build_dry_run_options(
            record_call,
            **{"sleep": lambda seconds: self._note("wait", seconds), **options},
        )

    def _note(self, kind: str, value) -> None:
        (self._folder / f"{time.time_ns()}-{uuid.uuid4().hex}.{kind}").write_text(
            json.dumps(value)
        )

    def _notes(self, kind: str) -> list:
        return [
            json.loads(path.read_text())
            for path in sorted(self._folder.glob(f"*.{kind}"))
        ]

    @property
    def calls(self) -> list[dict]:
        return self._notes("call")

    @property
    def call_times(self) -> list[float]:
        return sorted(
            int(path.name.split("-")[0]) / 1e9 for path in self._folder.glob("*.call")
        )

    @property
    def waits(self) -> list[float]:
        return self._notes("wait")

    @property
    def calls_per_renter(self) -> Counter:
        return Counter(
            recipient["renter_id"]
            for call in self.calls
            for recipient in call["recipients"]
        )
