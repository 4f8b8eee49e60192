"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from porchlight.sources.schemas import TABLE_SCHEMAS

RUN_DATE = date(2024, 4, 25)


def at(text: str) -> datetime:
    """Parse a string such as '04-25 05:00' as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


# A synthetic profile that meets every audience rule on the run date, and a search event within the lookback window.
DEFAULT_PROFILE = {
    "email": "a@example.com",
    "phone": "+9990000001",
    "last_login": at("02-01 12:00"),
    "subscription_status": "churned",
    "sms_consent": True,
}
DEFAULT_SEARCH = {"event_type": "search", "event_timestamp": at("04-01 12:00")}


def make_eligible_renters(count: int) -> dict[str, list[dict]]:
    """Build source rows for renters r0, r1, ... who all qualify for the audience."""
    renters = [{"renter_id": f"r{i}"} for i in range(count)]
    return {
        "renter_profiles": [renter | DEFAULT_PROFILE for renter in renters],
        "renter_activity": [renter | DEFAULT_SEARCH for renter in renters] * 3,
    }


def report(audience_count: int, **overrides) -> dict:
    """Build a report row for a successful 'spring' campaign run a few days before the run date."""
    totals = {
        "total_sent": audience_count,
        "total_failed": 0,
        "total_skipped": 0,
        "elapsed_seconds": 1.0,
    }
    run = {
        "campaign_id": "spring",
        "run_date": date(2024, 4, 20),
        "dag_run_id": "earlier",
        "status": "success",
    }
    return run | totals | {"audience_count": audience_count} | overrides


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the source table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every source table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.from_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL output, allowing for floating-point error from summation order."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(
        collect_rows(result), (tuple(row.values()) for row in expected.to_pylist())
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
