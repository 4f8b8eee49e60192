"""Folders on the cluster's shared storage, and scratch space under ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any Hadoop-compatible file system. It only ever deletes its own temporary files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, which resolves to the same location on every node."""
        filesystem, path = self._locate()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.exists(path)

    def is_directory(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()

    def create(self) -> "Folder":
        filesystem, path = self._locate()
        if not filesystem.mkdirs(path):
            raise OSError(f"Cannot create {self.path}")
        return self

    def _visible_names(self) -> Iterator[str]:
        filesystem, path = self._locate()
        listing = filesystem.listStatus(path) if filesystem.exists(path) else []
        names = (status.getPath().getName() for status in listing)
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        """List the entries visible to Spark (empty if the folder is missing). Intended for small directories."""
        return sorted(self._visible_names())

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds. Intended for small directories."""
        filesystem, path = self._locate()
        listing = filesystem.listStatus(path) if filesystem.exists(path) else []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in listing
        }

    def has_data(self) -> bool:
        """Return whether the folder contains any entry visible to Spark."""
        return any(self._visible_names())

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        filesystem, path = self._locate()
        return filesystem.getContentSummary(path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. Fails if the target already exists."""
        filesystem, path = self._locate()
        if target.exists() or not filesystem.rename(path, target._locate()[1]):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.put_text(temp_name, text)
        (self / temp_name).move_to(self / name)

    def put_text(self, name: str, text: str) -> None:
        """Write a small text file in place. The write is not atomic, so readers may see partial content."""
        filesystem, path = (self / name)._locate()
        stream = filesystem.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def temporary_file(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named empty file, yield its name, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.put_text(name, "")
        try:
            yield name
        finally:
            filesystem, path = (self / name)._locate()
            filesystem.delete(path, False)

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        filesystem, path = (self / name)._locate()
        if not filesystem.exists(path):
            return None
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as a new Parquet table at this path and read it back. Fails if the folder exists."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path).select(df.columns)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder under the cluster's checkpoint directory.

    Only local sessions may fall back to a temporary directory, which is deleted when the process exits.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[|-cluster\[)", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"file://{_local_scratch().name}"
    return Folder(spark, root) / "porchlight" / f"{prefix}-{uuid.uuid4().hex}"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="porchlight-", ignore_cleanup_errors=True)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise a DataFrame in shared scratch space.

    The result has truncated lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return create_scratch_folder(df.sparkSession, prefix).write(df)
