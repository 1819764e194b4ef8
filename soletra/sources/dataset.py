"""Readers for the dataset folder used by named queries, with one `<name>.parquet` file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.operators.reshape import nan_to_null
from soletra.schema import (
    DOWNLOAD_FILE_SCHEMA,
    EVENT_SCHEMA,
    LANDING_FILE_SCHEMA,
    PANEL_SCHEMA,
    STREAM_RECORD_SCHEMA,
)
from soletra.session import empty_frame
from soletra.sources import deliveries
from soletra.sources.parquet import read_with_schema

BATCH_TABLES = {
    "state_directory": deliveries.STATES,
    "municipality_directory": deliveries.MUNICIPALITIES,
    "national_targets": deliveries.NATIONAL_TARGETS,
    "state_targets": deliveries.STATE_TARGETS,
    "municipality_targets": deliveries.MUNICIPALITY_TARGETS,
    "municipality_results": deliveries.MUNICIPALITY_RESULTS,
    "state_results": deliveries.STATE_RESULTS,
}
SCHEMAS = {
    **{name: source.schema for name, source in BATCH_TABLES.items()},
    "measurement_events": EVENT_SCHEMA,
    "stream_records": STREAM_RECORD_SCHEMA,
    "landing_files": LANDING_FILE_SCHEMA,
    "download_files": DOWNLOAD_FILE_SCHEMA,
    "literacy_panel": PANEL_SCHEMA,
}


def path(folder: str, name: str) -> str:
    """Return the path of a table in the dataset folder."""
    return f"{folder}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema, without cleaning its values."""
    return read_with_schema(spark, path(folder, name), SCHEMAS[name])


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the literacy panel, replacing NaN with null."""
    return nan_to_null(table(spark, folder, "literacy_panel"))


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if the table does not exist."""
    table_exists = storage.exists(spark, path(folder, name))
    return (
        table(spark, folder, name)
        if table_exists
        else empty_frame(spark, SCHEMAS[name])
    )
