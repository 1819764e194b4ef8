"""Named data quality queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra import storage
from soletra.functions.parsing import padded_id
from soletra.operators.reshape import nan_to_null
from soletra.plans.cleaning import directory_ids
from soletra.quality.checks import (
    Check,
    KnownIds,
    NotNull,
    UniqueKey,
    ValidCategories,
    ValueRange,
    standard_checks,
)
from soletra.schema import KEY, LONG, PANEL_SCHEMA, TEXT, table_schema
from soletra.session import run_concurrently, small_frame
from soletra.sources import dataset
from soletra.sources.panel import read_panel
from soletra.sources.parquet import read_with_schema, read_with_merged_schema

_LOAD_VALIDATION_SCHEMA = table_schema(
    load_name=TEXT,
    total_rows=LONG,
    failed_checks=TEXT,
    status=TEXT,
    rows_published=LONG,
)


def _load_directory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory_ids(
        dataset.read_optional_table(spark, data_dir, "municipality_directory")
    )


def _build_checks(spark: SparkSession, data_dir: str) -> list[Check]:
    return standard_checks(_load_directory_ids(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(
        read_with_merged_schema(spark, dataset.path(data_dir, "measurement_events"))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a null municipality ID, year or rate, per column and overall."""
    return NotNull([*KEY, "literacy_percentage"]).findings(
        _load_events(spark, data_dir)
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the event feed. If `distinct_events` is 1, the duplicates are all redeliveries."""
    distinct_events = F.expr("count(DISTINCT event_id) AS distinct_events")
    return UniqueKey(KEY).findings(_load_events(spark, data_dir), distinct_events)


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reported rates outside 0..100, along with the minimum and maximum rate."""
    return ValueRange("literacy_percentage").findings(_load_events(spark, data_dir))


def check_valid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid state codes in the event feed."""
    return ValidCategories("state_code").findings(_load_events(spark, data_dir))


def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality IDs in the event feed that have no match in the directory after padding."""
    events = dataset.table(spark, data_dir, "measurement_events")
    ids = events.selectExpr(f"{padded_id('municipality_id')} AS municipality_id")
    return KnownIds("municipality_id", _load_directory_ids(spark, data_dir)).findings(
        ids
    )
