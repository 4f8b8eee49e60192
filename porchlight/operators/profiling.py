"""Data quality profiling: null and invalid value counts per column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from porchlight.functions.values import has_text
from porchlight.sources.schemas import ALLOWED_VALUES


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its row, null and invalid value counts, computed in a single scan."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            F.count_if(_is_invalid(field)).alias("invalid_count"),
        )
        for field in df.schema
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _is_invalid(field: StructField) -> Column:
    value = F.col(field.name)
    if field.name in ALLOWED_VALUES:
        return ~value.isin(*ALLOWED_VALUES[field.name])
    if field.name == "predicted_conversion_probability":
        return ~value.between(0, 1)
    if isinstance(field.dataType, StringType):
        return ~has_text(value)
    return F.lit(False)
