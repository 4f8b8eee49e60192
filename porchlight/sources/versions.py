"""Atomic replacement of plain Parquet folders using a write-then-publish protocol."""

import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from porchlight.sources.folders import Folder

_PUBLISHED_MARKER = "_PUBLISHED"
# Records the latest version number to avoid a directory listing. A missing, partially written or stale hint is ignored.
_LATEST_VERSION_HINT = "_NEWEST"


class Version(NamedTuple):
    """A numbered version folder. ``note`` holds the writer's commit metadata, or None while it is unpublished."""

    number: int
    folder: Folder
    note: dict[str, Any] | None

    def publish(self, **note: Any) -> None:
        self.folder.add_text(_PUBLISHED_MARKER, json.dumps(note))

    def read(self) -> DataFrame:
        return read_versions([self])


class VersionedFolder:
    """Numbered folders under one root, each written once and visible only after it is published.

    A failed write leaves an unpublished folder that readers skip, so the previous data stays intact. Concurrent
    writers to one root are not supported. Cleanup of superseded folders is left to the storage's retention policy.
    """

    def __init__(self, root: Folder) -> None:
        self.root = root

    def _numbers(self) -> Iterator[int]:
        """Yield version numbers, descending. Lists the root only if the hint is unusable or a version has expired."""
        number = self._newest_by_hint()
        while number and self._exists(number):
            yield number
            number -= 1
        if number != 0:
            matches = (
                re.fullmatch(r"version=(\d+)", name) for name in self.root.names()
            )
            listed_numbers = sorted(
                (int(match[1]) for match in matches if match), reverse=True
            )
            yield from (n for n in listed_numbers if number is None or n < number)

    def _newest_by_hint(self) -> int | None:
        try:
            (number,) = json.loads(self.root.read_text(_LATEST_VERSION_HINT) or "")
        except (ValueError, Py4JJavaError):
            return None
        return number if self._exists(number) and not self._exists(number + 1) else None

    def _exists(self, number: int) -> bool:
        return (self.root / f"version={number}").exists()

    def numbered(self, number: int) -> Version:
        """Return the version with the given number, published or not."""
        folder = self.root / f"version={number}"
        return Version(
            number, folder, json.loads(folder.read_text(_PUBLISHED_MARKER) or "null")
        )

    def newest_first(self) -> Iterator[Version]:
        """Iterate over all versions, published or not, newest first. Metadata is read lazily."""
        return map(self.numbered, self._numbers())

    def published(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return (version for version in self.newest_first() if version.note is not None)

    def latest(self) -> Version | None:
        return next(self.published(), None)

    def draft(self) -> Version:
        """Allocate the next version number, update the hint and return the unpublished version."""
        number = next(self._numbers(), 0) + 1
        self.root.put_text(_LATEST_VERSION_HINT, json.dumps([number]))
        return Version(number, self.root / f"version={number}", None)

    def add(
        self, df: DataFrame, partition_by: tuple[str, ...] = (), **note: Any
    ) -> Version:
        """Write ``df`` as the next version and publish it with its schema and ``note`` as metadata."""
        version = self.draft()
        df.write.partitionBy(*partition_by).parquet(version.folder.path)
        note = {"schema": df.schema.jsonValue(), **note}
        version.publish(**note)
        return version._replace(note=note)


def read_versions(versions: list[Version], with_version: bool = False) -> DataFrame:
    """Read versions that share a root in a single scan, using the first version's schema."""
    first_folder = versions[0].folder
    schema = StructType.fromJson(versions[0].note["schema"])
    if with_version:
        schema = schema.add("version", "long")
    reader = first_folder.spark.read.schema(schema).option(
        "basePath", first_folder.path.rpartition("/")[0]
    )
    return reader.parquet(*(version.folder.path for version in versions)).select(
        schema.names
    )
