"""Skew-handling utilities that preserve parallelism when a hot key holds a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the limit before the shuffle, so each input task shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files for the DataFrame."""
    # Count on the JVM side: the Python method would fetch every file name one by one.
    return len(df._jdf.inputFiles())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, only if there are fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if file_count(df) < parallelism else df


def broadcast_if_small(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows.

    If given, ``no_larger_than`` is counted instead. It should be cheaper to count and have at least as many rows.
    """
    df_to_count = df if no_larger_than is None else no_larger_than
    return F.broadcast(df) if df_to_count.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row per key, allowing AQE skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream operator depends on
    the join's partitioning. A lookup just aggregated by the key, or a later ``groupBy`` on the key, would prevent
    that. Adding the key's hash to the join keys gives the join its own partitioning.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key without shuffling all of a key's rows to one task.

    ``block`` splits each key's rows into blocks and must be non-decreasing along ``order``. Blocks are processed
    in parallel, and only their one-row aggregates go through a window over the whole key. Each sum ``name`` also
    adds ``name_total``, the total for the key. Keys must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    # A non-nullable block avoids an inferred null filter from the join, so both branches can reuse their shuffles.
    blocked_df = df.withColumn("_block", F.coalesce(block, F.lit(0)))
    block_keys = ["_block", *keys]

    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggregates = blocked_df.groupBy(block_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offsets = block_aggregates.select(
        *block_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(f"_{name}")
            for name in sums
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sums),
        *(F.max(name).over(preceding_blocks).alias(f"_{name}") for name in maxima),
    )

    window = (
        Window.partitionBy(block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    results = {
        name: F.col(f"_{name}") + F.sum(value).over(window)
        for name, value in sums.items()
    }
    results |= {
        name: F.greatest(f"_{name}", F.max(value).over(window))
        for name, value in maxima.items()
    }
    return (
        blocked_df.join(offsets, block_keys)
        .withColumns(results)
        .drop("_block", *(f"_{name}" for name in results))
    )
