"""Load the Silver table or its Portuguese export as the panel dataset used by Gold, analysis and models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.operators.reshape import nan_to_null
from soletra.schema import KEY
from soletra.sources.fallback import LoadedTable, load_first_non_empty
from soletra.sources.parquet import read_with_merged_schema
from soletra.sources.translation import ENGLISH_NAMES, translate

SILVER_TABLE = "literacy_indicator"
EXPORT_TABLE = "indicador_alfabetizacao"


def as_panel(df: DataFrame) -> DataFrame:
    """Add a `row_no` column if it is missing and the key columns are present.

    Without a stored `row_no` the load order is lost, so a hash of the key and literacy rate is used instead.
    Rows with the same key but different rates then have an arbitrary but deterministic order.
    """
    if "row_no" in df.columns or not set(KEY) <= set(df.columns):
        return df
    hash_columns = [
        column for column in (*KEY, "literacy_rate") if column in df.columns
    ]
    return df.selectExpr(f"xxhash64({', '.join(hash_columns)}) AS row_no", "*")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with English column names, NaN replaced by null, and a `row_no` column."""
    return as_panel(
        nan_to_null(translate(read_with_merged_schema(spark, path), ENGLISH_NAMES))
    )


def find_panel(spark: SparkSession, *locations: str) -> LoadedTable:
    """Load the first non-empty location. Each is a table path or a folder containing Silver or its export."""
    paths = []
    for location in locations:
        table_paths = [f"{location}/{name}" for name in (SILVER_TABLE, EXPORT_TABLE)]
        paths += [path for path in table_paths if storage.exists(spark, path)] or [
            location
        ]
    return load_first_non_empty(
        "Silver", {path: partial(read_panel, spark, path) for path in paths}
    )
