"""Source table readers that validate each table against its declared schema."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.session import run_concurrently
from porchlight.sources.folders import Folder
from porchlight.sources.schemas import TABLE_SCHEMAS

# (stored, declared) type pairs that Parquet reads losslessly. Zoned timestamps are read as UTC wall-clock time.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}
# Partition columns that are retained when present, to enable partition pruning.
_PRUNING_COLUMNS = {"renter_activity": ("event_date", "date")}
_AUDIENCE_SOURCES = ("renter_activity", "renter_profiles", "suppression_list")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def check_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` unless every expected column is present with a compatible type.

    Reading with the declared schema alone would fill a missing column with nulls, and a null ``dnd_until``
    silently disables the do-not-disturb rule.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{name} does not match its schema: {'; '.join(errors)}")


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of a source table: ``<data_dir>/<name>.parquet``."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from a file or folder, selecting its declared columns and any pruning column."""
    path = table_folder(spark, data_dir, name).path
    expected_schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(name, df.schema, expected_schema)
    columns = expected_schema.names + [
        column[0] for column in df.dtypes if column == _PRUNING_COLUMNS.get(name)
    ]
    if any(
        df.schema[field.name].dataType != field.dataType for field in expected_schema
    ):
        df = spark.read.schema(expected_schema).parquet(path)
    return df.select(columns)


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame for a missing table. An unreadable table still raises."""
    if table_folder(spark, data_dir, name).exists():
        return read_table(spark, data_dir, name)
    return create_parameter_df(spark, [], TABLE_SCHEMAS[name])


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a source table's schema, then stream existing and newly arriving files from its folder."""
    folder = table_folder(spark, data_dir, name)
    if not folder.is_directory():
        raise ValueError(f"{folder.path} must be a folder for new files to land in")
    schema = (
        read_table(spark, data_dir, name).schema
        if folder.has_data()
        else TABLE_SCHEMAS[name]
    )
    return spark.readStream.schema(schema).parquet(folder.path).select(schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_audience_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read activity, profiles and suppressions, in the argument order of the audience operators."""
    return read_tables(spark, data_dir, *_AUDIENCE_SOURCES)


def read_targeting_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the audience sources, followed by the scores and the campaign configuration."""
    return read_tables(
        spark, data_dir, *_AUDIENCE_SOURCES, "renter_send_scores", "campaign_config"
    )


def create_parameter_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters (e.g. one row per run) with exact size statistics for the planner."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
