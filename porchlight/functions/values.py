"""Data quality checks for string and numeric columns, and small aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Return whether a string contains anything other than Unicode whitespace. ``trim`` would only handle spaces."""
    return text.rlike(r"\P{IsWhite_Space}")


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN would otherwise pass every ``>=`` comparison."""
    return F.when(~F.isnan(value), value)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
