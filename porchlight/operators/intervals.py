"""Aggregate samples over many overlapping intervals without a range join.

A range join produces one row per interval and sample, which is quadratic for a hot key. This module uses a segment
tree instead: each key's samples are numbered in time order and pre-aggregated into aligned cells of 1, 2, 4, ...
samples. Any range decomposes into at most two cells per level, so each interval needs O(log n) equi-join lookups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import MINUTE, period_number
from porchlight.operators.skew import join_lookup, running
from porchlight.sources.folders import stage

# Time bucket width, which limits how much of one key's timeline a single task sorts.
_BUCKET_DURATION = 5 * MINUTE


def aggregate_over_intervals(
    intervals: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the samples in each distinct interval, matching on ``keys``. Intervals with no samples are dropped.

    Args:
        intervals: Rows with a half-open time range ``[started_at, ended_at)``.
        samples: Rows timestamped by ``sampled_at``. Scanned several times, so stage them if expensive to compute.
        aggregates: Sum, min or max expressions, each aliased to its input column so partial results can be merged.
    """
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")

    def overlaps(min_time: Column, max_time: Column) -> Column:
        return (
            (started_at < ended_at) & (started_at <= max_time) & (ended_at > min_time)
        )

    # The global sample time bounds are scalars, so out-of-range intervals are filtered out before any shuffle.
    bounds = F.min("sampled_at").alias("_first"), F.max("sampled_at").alias("_last")
    in_range = intervals.filter(
        overlaps(*(samples.agg(bound).scalar() for bound in bounds))
    )
    with_bounds = join_lookup(in_range, samples.groupBy(*keys).agg(*bounds), keys)
    candidates = with_bounds.filter(overlaps(F.col("_first"), F.col("_last"))).select(
        intervals.columns
    )
    endpoints = stage(candidates, "intervals").withColumn(
        "sampled_at", F.explode(F.array(started_at, ended_at))
    )

    # Endpoints sort before samples with the same timestamp, so they count only strictly earlier samples.
    is_sample = started_at.isNull()
    open_delta = (
        F.when(is_sample, 0).when(F.col("sampled_at") == started_at, 1).otherwise(-1)
    )
    timeline = running(
        samples.unionByName(endpoints, allowMissingColumns=True),
        keys,
        order=["sampled_at", is_sample],
        block=period_number(F.col("sampled_at"), _BUCKET_DURATION),
        sums={"seen": is_sample.cast("int"), "_open": open_delta},
    )
    timeline = stage(
        timeline.filter(~is_sample | (F.col("_open") > 0)).drop("_open", "_open_total"),
        "timeline",
    )

    # Samples outside every interval have already been filtered out, and incomplete cells are never looked up.
    cells = (
        timeline.filter(is_sample)
        .withColumn("level", _explode_levels(F.col("seen_total")))
        .groupBy(*keys, "level", _cell_index(F.col("seen") - 1).alias("cell"))
        .agg(*aggregates, (F.count("*") == F.pow(2, "level")).alias("_is_whole"))
        .filter("_is_whole")
    )
    start, stop = F.col("start"), F.col("stop")
    # Look up the first or last full cell only if its sibling extends past the interval; higher levels cover the rest.
    first_cell = _cell_index(start - 1) + 1
    last_cell = _cell_index(stop) - 1
    interval_cells = (
        timeline.filter(~is_sample)
        .groupBy(intervals.columns)
        .agg(F.min("seen").alias("start"), F.max("seen").alias("stop"))
        .filter(start < stop)
        .withColumn("level", _explode_levels(stop - start))
        .filter(first_cell <= last_cell)
        .withColumn(
            "cell",
            F.explode(
                F.array(
                    F.when(first_cell % 2 == 1, first_cell),
                    F.when(last_cell % 2 == 0, last_cell),
                )
            ),
        )
    )
    return (
        join_lookup(interval_cells, cells, [*keys, "level", "cell"])
        .groupBy(intervals.columns)
        .agg(*aggregates)
    )


def _explode_levels(sample_count: Column) -> Column:
    """Generate one row per tree level with ``2 ** level <= sample_count``. The count must be positive."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(sample_count)) - 1))


def _cell_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))
