"""Array column expressions whose cost scales near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _scan(values, lambda x, prev: x + F.coalesce(prev, F.lit(0)))


def running_max(values: Column) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _scan(values, F.greatest)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with offsets 1, 2, 4, ... Appending element by element would be quadratic."""

    def apply_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - offset)))

    def build_steps(items: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items) - 0.5, F.lit(1.0))).cast("int")
        )

    return let(values, lambda items: F.aggregate(build_steps(items), items, apply_step))


def split_array_before(
    items: Column, is_group_start: Callable[[Column], Column]
) -> Column:
    """Split an array, bound with :func:`let`, into contiguous groups.

    ``is_group_start`` is evaluated for every index except 0, which always starts a group.
    """
    indices = F.transform(items, lambda _, i: i)
    start_indices = F.filter(
        indices, lambda i: F.when(i == 0, True).otherwise(is_group_start(i))
    )

    def slice_group(start: Column, next_start: Column) -> Column:
        return F.transform(
            F.sequence(start, F.coalesce(next_start, F.size(items)) - 1),
            lambda i: items[i],
        )

    return let(
        start_indices,
        lambda starts: F.transform(
            starts, lambda start, i: slice_group(start, F.get(starts, i + 1))
        ),
    )
