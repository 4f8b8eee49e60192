"""Shuffle large volumes of 64-bit keys between tasks as compressed arrays, one per key range (shard).

One row per n-gram would make the shuffle several times larger than the text. Sorted and compressed, a key takes about
six bytes, and lookup responses omit the keys entirely because values are returned in request order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from porchlight.session import session_settings
from porchlight.sources.folders import Folder
from porchlight.sources.task_files import map_in_tasks

KEYS_PER_SHARD = 1 << 21
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def write_and_clean_shuffle(
    folder: Folder, df: DataFrame, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a DataFrame and have Spark delete its shuffle files immediately instead of in a later cleanup."""
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        return folder.write(df, partition_by)


def compress_arrays(*columns: np.ndarray) -> bytes:
    """Compress equal-length arrays of 8-byte values, split into byte planes so that unused bytes compress away."""
    planes = [
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T
        for column in columns
    ]
    return zstandard.compress(b"".join(plane.tobytes() for plane in planes), 1)


def decompress_arrays(data: pa.BinaryScalar, num_columns: int = 1) -> np.ndarray:
    """Decompress the output of :func:`compress_arrays` into a uint64 matrix with one row per array."""
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(
        num_columns, 8, -1
    )
    return np.stack(planes.transpose(1, 0, 2), axis=2).view(np.uint64)[:, :, 0]


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode ascending keys so that they compress better. Decode with ``cumsum``."""
    return np.diff(keys, prepend=np.uint64(0))


def split_by_shard(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Partition ascending hashes into equal-width ranges and yield ``(shard, slice)`` for each non-empty one."""
    shard_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in zip(starts, [*starts[1:], len(keys)])
    )


def ask(block: int, keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Build the :func:`lookup_keys` requests for a block's distinct, ascending keys."""
    shard_ids, parts = zip(
        *(
            (shard, compress_arrays(delta_encode(keys[part])))
            for shard, part in split_by_shard(keys, num_shards)
        )
    )
    return pa.record_batch(
        {"block": [block] * len(parts), "shard": shard_ids, "keys": parts}
    )


def lookup_keys(
    requests_df: DataFrame, lookup_df: DataFrame, num_shards: int
) -> DataFrame:
    """Look up keys in a table with a unique long key followed by 8-byte value columns. Missing keys return zeros.

    Each request (``block``, ``shard``, ``keys``) produces one response (``block``, ``shard``, ``values``). A task
    holds one shard in memory at a time, and each block requests a key only once, even if it is a hot key.
    """
    num_columns = len(lookup_df.columns)

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, KEYS_PER_SHARD):
            entries = np.stack(
                [column.to_numpy().view(np.uint64) for column in chunk.columns]
            )
            keys, *values = entries[:, np.argsort(entries[0])]
            for shard, part in split_by_shard(keys, num_shards):
                compressed = compress_arrays(
                    delta_encode(keys[part]), *(column[part] for column in values)
                )
                yield pa.record_batch({"shard": [shard], "entries": [compressed]})

    def lookup_in_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        parts = [
            decompress_arrays(entries, num_columns)
            for entries in shard_table["entries"]
        ]
        for part in parts:
            np.cumsum(part[0], out=part[0])
        # A sentinel with the maximum key and zero values keeps every searchsorted index in bounds.
        sentinel = np.array([[~np.uint64(0)], *[[0]] * (num_columns - 1)], np.uint64)
        entries = np.concatenate([*parts, sentinel], axis=1)
        entries = entries.take(np.argsort(entries[0], kind="stable"), axis=1)
        responses = []
        for request in requests["keys"]:
            keys = decompress_arrays(request)[0].cumsum()
            candidate_keys, *values = entries.take(
                np.searchsorted(entries[0], keys), axis=1
            )
            responses.append(
                compress_arrays(
                    *(column * (candidate_keys == keys) for column in values)
                )
            )
        return requests.select(["block", "shard"]).append_column(
            "values", pa.array(responses, pa.binary())
        )

    entries_by_shard = map_in_tasks(
        lookup_df, shard_entries, "shard long, entries binary"
    ).groupBy("shard")
    return (
        requests_df.groupBy("shard")
        .cogroup(entries_by_shard)
        .applyInArrow(lookup_in_shard, "block long, shard long, values binary")
    )


def decode_lookup_results(responses: pa.Table, num_columns: int) -> np.ndarray:
    """Decode one block's lookup responses into a matrix with one column per requested key."""
    return np.concatenate(
        [
            decompress_arrays(values, num_columns)
            for values in responses.sort_by("shard")["values"]
        ],
        axis=1,
    )


def _rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)
