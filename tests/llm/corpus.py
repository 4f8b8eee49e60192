"""Small DataFrames and shared helpers for the corpus tests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.sources.tables import create_parameter_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = "block cell count doc epoch fingerprint id identity key leaf length path rank row score start tokens".split()


def numbered(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs from 0, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_parameter_df(spark, enumerate(texts), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row["doc_id"]
        )
    ]
