"""Tests that the scalar and Column response rules match each other and the documented response classes."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from porchlight.functions.responses import (
    RETRYABLE,
    RetryPolicy,
    classify_status_code,
    response_class,
)
from porchlight.sources.tables import create_parameter_df
from tests.awkward_data import RETRY_AFTER_HEADERS


@pytest.mark.parametrize(
    ("codes", "expected"),
    [
        ([200, 201, 204, 299], "success"),
        ([429], "rate_limited"),
        ([500, 502, 503, 504, 599], "transient_error"),
        (
            [0, 199, 300, 400, 401, 403, 404, 422, 428, 430, 499, 600],
            "permanent_failure",
        ),
        ([None], "exception"),
    ],
)
def test_classifies_status_codes(codes, expected):
    assert {classify_status_code(code) for code in codes} == {expected}


def test_column_and_scalar_classifications_match(spark):
    codes_df = create_parameter_df(spark, zip([None, *range(-1, 701)]), "code int")
    assert all(
        class_name == classify_status_code(code)
        for code, class_name in codes_df.select(
            "code", response_class(F.col("code"))
        ).collect()
    )


def test_column_and_scalar_wait_bounds_match(spark):
    policy = RetryPolicy(base_delay=0.5)
    cases = product(
        range(6),
        [*RETRYABLE, "success", "permanent_failure"],
        [*RETRY_AFTER_HEADERS, "2\n", "\t2", "٢", "0x10"],
    )
    cases_df = create_parameter_df(
        spark, cases, "attempt int, kind string, header string"
    )
    bounds = policy.wait_bound_columns(F.col("attempt"), F.col("kind"), F.col("header"))
    for attempt, kind, header, *waits in cases_df.select("*", *bounds).collect():
        assert tuple(waits) == (
            policy.wait_bounds(attempt, kind, header)
            if kind in RETRYABLE
            else (None, None)
        )


@pytest.mark.parametrize(
    ("header", "bounds"),
    [
        (" 3 ", (3, 4)),
        ("0", (0, 1)),
        ("1e3", (1000, 1001)),
        ("-5", (4, 8)),
        ("inf", (4, 8)),
        ("1e999", (4, 8)),
    ],
)
def test_retry_after_overrides_backoff_only_if_finite_and_non_negative(header, bounds):
    assert RetryPolicy().wait_bounds(2, "rate_limited", header) == bounds
