"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.sources.task_files import ship_package


def arrow_column(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply a function to the batches of one column as an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it a second time for a filter.
    """
    ship_package()
    return F.arrow_udf(func, return_type).asNondeterministic()(column)


def to_valid_utf8(column_name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
