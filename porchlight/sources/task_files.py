"""Shared storage access from Python tasks on executors, where Spark's file system API is unavailable."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import porchlight


class TaskFolder:
    """An existing folder, opened by the ``uri`` of its :class:`~porchlight.sources.folders.Folder`."""

    def __init__(self, uri: str) -> None:
        self._filesystem, self._path = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]://", "s3://", uri)
        )

    def has(self, name: str) -> bool:
        return (
            self._filesystem.get_file_info(f"{self._path}/{name}").type
            != fs.FileType.NotFound
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads, without decompression."""
        return self._filesystem.open_input_file(f"{self._path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, without compression."""
        return self._filesystem.open_output_stream(
            f"{self._path}/{name}", compression=None
        )

    def read_text(self, name: str) -> str:
        with self.open(name) as stream:
            return stream.read().decode()

    def replace(self, name: str, chunks: Iterable[str | pa.Buffer]) -> None:
        """Atomically replace a file by writing the chunks to a hidden temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with self.create(temp_name) as stream:
            for chunk in chunks:
                stream.write(chunk.encode() if isinstance(chunk, str) else chunk)
        self._filesystem.move(f"{self._path}/{temp_name}", f"{self._path}/{name}")


def ship_package() -> None:
    """Register this package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(porchlight)


def map_in_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package's code to the executors."""
    ship_package()
    return df.mapInArrow(func, schema)
