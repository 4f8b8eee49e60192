"""Provider response classification and retry backoff.

Each rule has two implementations: a scalar version that the sender uses when calling the provider, and a column
expression for auditing the call log. Both are defined here and share the same constants.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.values import is_finite, is_true

SUCCESS = "success"
RATE_LIMITED = "rate_limited"
TRANSIENT_ERROR = "transient_error"
PERMANENT_FAILURE = "permanent_failure"
EXCEPTION = "exception"

# Inclusive HTTP status range per class. Any other status is a permanent failure; a missing status is an exception.
STATUS_RANGES = {
    SUCCESS: (200, 299),
    RATE_LIMITED: (429, 429),
    TRANSIENT_ERROR: (500, 599),
}
RETRYABLE = (RATE_LIMITED, TRANSIENT_ERROR, EXCEPTION)

# Matches a Retry-After header given in seconds. The HTTP-date format is not supported.
_DECIMAL_NUMBER = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def classify_status_code(status_code: int | None) -> str:
    """Return the response class for a status code."""
    if status_code is None:
        return EXCEPTION
    matches = (
        name
        for name, (low, high) in STATUS_RANGES.items()
        if low <= status_code <= high
    )
    return next(matches, PERMANENT_FAILURE)


def response_class(status_code: Column) -> Column:
    """Column equivalent of :func:`classify_status_code`."""
    result = F.when(status_code.isNull(), EXCEPTION)
    for name, (low, high) in STATUS_RANGES.items():
        result = result.when(status_code.between(low, high), name)
    return result.otherwise(PERMANENT_FAILURE)


def is_accepted(status_code: Column) -> Column:
    """Return whether the provider accepted the batch; false if the status code is null."""
    return is_true(status_code.between(*STATUS_RANGES[SUCCESS]))


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff with jitter. A valid Retry-After header on a 429 takes precedence.

    The delay after a retryable call is sampled uniformly between two bounds, in seconds. Attempts are zero-indexed.
    """

    max_attempts: int = 5
    base_delay: float = 1.0
    retry_after_jitter: float = 1.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def is_last(self, attempt: int | Column) -> bool | Column:
        """Return whether retries are exhausted after this attempt."""
        return attempt >= self.max_attempts - 1

    def wait_bounds(
        self, attempt: int, status_class: str, retry_after: str | None
    ) -> tuple[float, float]:
        """Return the minimum and maximum delay after a retryable call."""
        if status_class == RATE_LIMITED and re.fullmatch(
            _DECIMAL_NUMBER, retry_after or ""
        ):
            requested_delay = float(retry_after)
            if 0 <= requested_delay < math.inf:
                return abs(requested_delay), requested_delay + self.retry_after_jitter
        backoff = self.base_delay * 2**attempt
        return backoff, 2 * backoff

    def wait_bound_columns(
        self, attempt: Column, status_class: Column, retry_after: Column
    ) -> tuple[Column, Column]:
        """Column equivalent of :meth:`wait_bounds`; both bounds are null for a non-retryable call."""
        header = F.when(
            retry_after.rlike(rf"\A{_DECIMAL_NUMBER}\z"), retry_after.try_cast("double")
        )
        requested_delay = F.when(
            (status_class == RATE_LIMITED) & (header >= 0) & is_finite(header),
            F.abs(header),
        )
        backoff = F.when(
            status_class.isin(*RETRYABLE), F.pow(2.0, attempt) * self.base_delay
        )
        return F.coalesce(requested_delay, backoff), F.coalesce(
            requested_delay + self.retry_after_jitter, backoff * 2
        )
