"""A single-writer lease for storage that has no native locking.

A job writes a claim file, lists the folder, and acquires the lease only if there is no other active claim. If two jobs
race, at least one sees the other, provided the storage has list-after-write consistency. The holder rewrites its claim
as a heartbeat. A claim whose heartbeat expires is revoked, so a crashed job cannot block others indefinitely.
"""

import hashlib
import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from porchlight.sources.folders import Folder

_REVOKED_SUFFIX = ".revoked"


class SupersededError(RuntimeError):
    """Raised when another job is running the same work or has taken over this job's lease."""


class Lease:
    """An exclusive lease for sending from a store and updating its ledger. The expiry must exceed any clock skew."""

    def __init__(
        self,
        folder: Folder,
        heartbeat_seconds: float = 2.0,
        expiry_seconds: float = 120.0,
    ) -> None:
        self._folder = folder
        self._thread = threading.local()
        self.heartbeat_seconds = heartbeat_seconds
        self.expiry_seconds = expiry_seconds

    @contextmanager
    def held(self, work_keys: Sequence[object] = ()) -> Iterator[None]:
        """Hold the lease for the duration of a ``with`` block. Reentrant within a thread.

        Blocks until a holder with different ``work_keys`` releases the lease, or a dead holder's claim expires.
        Raises :class:`SupersededError` if a live holder has the same keys. Empty ``work_keys`` never match another job.
        """
        if self._claim:
            yield
            return
        work_hash = hashlib.sha256(
            repr(sorted(map(str, work_keys or [uuid.uuid4()]))).encode()
        ).hexdigest()[:32]
        while True:
            self._wait_until_free(work_hash)
            with self._folder.temporary_file(work_hash) as claim:
                if self._live_claims().keys() == {claim}:
                    with self._beating(claim):
                        yield
                    return
            time.sleep(random.uniform(0, self.heartbeat_seconds))

    def check(self) -> None:
        """Raise :class:`SupersededError` if this holder's claim has been revoked."""
        if self._claim and (self._folder / f"{self._claim}{_REVOKED_SUFFIX}").exists():
            raise SupersededError(
                "This job fell silent and another one has taken over its store"
            )

    @property
    def _claim(self) -> str | None:
        return getattr(self._thread, "claim", None)

    def _live_claims(self) -> dict[str, float]:
        """Revoke expired claims and return the last heartbeat time of each active claim."""
        mtimes = self._folder.modification_times()
        active_claims = {}
        for name, heartbeat in mtimes.items():
            if name.endswith(_REVOKED_SUFFIX) or f"{name}{_REVOKED_SUFFIX}" in mtimes:
                continue
            if time.time() - heartbeat > self.expiry_seconds:
                self._folder.put_text(f"{name}{_REVOKED_SUFFIX}", "")
            else:
                active_claims[name] = heartbeat
        return active_claims

    def _wait_until_free(self, work_hash: str) -> None:
        first_heartbeats: dict[str, float] = {}
        while claims := self._live_claims():
            for name, heartbeat in claims.items():
                if (
                    name.startswith(work_hash)
                    and first_heartbeats.setdefault(name, heartbeat) != heartbeat
                ):
                    raise SupersededError(
                        "Another job is doing the same work on this store"
                    )
            time.sleep(self.heartbeat_seconds / 4)

    @contextmanager
    def _beating(self, claim: str) -> Iterator[None]:
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(self.heartbeat_seconds):
                try:
                    self._folder.put_text(claim, "")
                except Py4JJavaError as exc:
                    logging.getLogger(__name__).warning("Missed a heartbeat: %s", exc)

        heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        self._thread.claim = claim
        try:
            yield
        finally:
            self._thread.claim = None
            stop_event.set()
            heartbeat_thread.join()
