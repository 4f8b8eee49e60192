"""Durable receipt journal that preserves a sender's progress across task attempts."""

import json
from typing import Any

from porchlight.sources.task_files import TaskFolder

RECEIPTS_PER_FILE = 64

Receipt = dict[str, Any]


class Journal:
    """JSON Lines journal on shared storage, with one receipt per completed batch.

    Object stores do not support appends, so the current file is rewritten after every batch and rotated every
    ``RECEIPTS_PER_FILE`` batches. A sender always processes the same batches in the same order, so a retried task
    knows which file to read and holds only that file in memory.

    After an executor is lost, Spark may retry a task while the previous attempt is still running. ``task_id`` acts as a
    fencing token: each attempt claims the journal, and stops before its next batch if a newer attempt has claimed it.
    """

    def __init__(self, folder: TaskFolder, sender: int, task_id: int) -> None:
        self._folder = folder
        self._sender = sender
        self._task_id = task_id
        self._claim = f"_claim-{sender:05}"
        if not folder.has(self._claim) or self._claimant() < task_id:
            folder.replace(self._claim, [str(task_id)])
        self._batches_seen = 0
        self._name = ""
        self._lines: dict[int, str] = {}

    def advance(self, batch_id: int) -> Receipt | None:
        """Advance to the sender's next batch and return its receipt from a previous attempt, if any."""
        if self._claimant() != self._task_id:
            raise RuntimeError(f"Another try has taken over sender {self._sender}")
        file_index, offset = divmod(self._batches_seen, RECEIPTS_PER_FILE)
        self._batches_seen += 1
        if offset == 0:
            self._name = f"sender-{self._sender:05}-{file_index:06}.json"
            text = (
                self._folder.read_text(self._name)
                if self._folder.has(self._name)
                else ""
            )
            self._lines = {
                json.loads(line)["batch_id"]: line for line in text.splitlines()
            }
        return json.loads(self._lines.get(batch_id, "null"))

    def record(self, receipt: Receipt) -> None:
        """Persist the current batch's receipt, raising if the write fails."""
        line = json.dumps(receipt)
        self._folder.replace(self._name, ["\n".join([*self._lines.values(), line])])
        self._lines[receipt["batch_id"]] = line

    def _claimant(self) -> int:
        return int(self._folder.read_text(self._claim))
