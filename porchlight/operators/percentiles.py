"""Exact percentiles per group. Spark's built-in ``percentile`` holds all of a group's distinct values in one task.

Count the rows per group and value, pass that histogram through :func:`with_ranks`, and use the aggregates below
alongside any others in the final ``groupBy``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.skew import running

_BUCKETS_PER_EXPONENT = 256
# Exceeds -log2 of the smallest positive double, so a bucket ID has the same sign as its value.
_EXPONENT_OFFSET = 1100


def with_ranks(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``rank``, the group's cumulative count up to and including each value, and ``rank_total``.

    Null values are retained but not counted; NaN must be removed first. Grouping columns may be null.
    """
    value = F.col(value_col)
    log_bucket = F.rint(
        (F.log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_EXPONENT
    )
    return running(
        histogram.withColumn("_group", F.struct(*group_cols)),
        ["_group"],
        order=[value_col],
        block=F.when(value == 0, 0.0).otherwise(F.signum(value) * log_bucket),
        sums={"rank": F.when(value.isNotNull(), F.col(count_col)).otherwise(0)},
    ).drop("_group")


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Return the linearly interpolated value at zero-based position ``percent / 100 * (n - 1)``."""
    position = (F.col("rank_total") - 1) * percent / 100
    lower = F.min(F.when(F.col("rank") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col(value_col)))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("rank_total") * percent, F.col(value_col))
    )
